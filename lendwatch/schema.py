"""Column names and the declared schemas of the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MONTH = "snapshot_date"
CUSTOMER = "customer_id"
LOAN = "loan_id"
TRAINING_DATE = "training_date"

APPLICATION_KEY = (CUSTOMER, MONTH)
MODEL_KEY = ("model_name", TRAINING_DATE)

PII_COLUMNS = ("name", "ssn")

CLICK_MEASURES = tuple(f"fe_{number}" for number in range(1, 21))
CLICK_MEANS = tuple(f"avg_{measure}" for measure in CLICK_MEASURES)

LEDGER_AMOUNTS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")

# Target types for the financial feed's numeric columns, in feed order.
FINANCIAL_NUMERIC_TYPES = {
    "annual_income": DOUBLE,
    "monthly_inhand_salary": DOUBLE,
    "num_bank_accounts": INT,
    "num_credit_card": INT,
    "interest_rate": INT,
    "num_of_loan": INT,
    "delay_from_due_date": INT,
    "num_of_delayed_payment": INT,
    "changed_credit_limit": DOUBLE,
    "num_credit_inquiries": DOUBLE,
    "outstanding_debt": DOUBLE,
    "credit_utilization_ratio": DOUBLE,
    "total_emi_per_month": DOUBLE,
    "amount_invested_monthly": DOUBLE,
    "monthly_balance": DOUBLE,
}

# Integer columns prone to extreme outliers. They are capped and stored as doubles.
CAPPED_COLUMNS = (
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "num_of_delayed_payment",
)

# Categorical features to one-hot encode.
CATEGORICAL_COLUMNS = (
    "occupation",
    "payment_of_min_amount",
    "credit_mix",
    "payment_behaviour_spent",
    "payment_behaviour_value",
)

_STORED_FINANCIAL_NUMERIC_TYPES = FINANCIAL_NUMERIC_TYPES | dict.fromkeys(
    CAPPED_COLUMNS, DOUBLE
)

# Numeric application features. Missing values are imputed with monthly means.
APPLICATION_NUMERIC_TYPES = {
    "age": INT,
    **_STORED_FINANCIAL_NUMERIC_TYPES,
    "credit_history_age_months": INT,
}

QUALITY_METRICS = ("accuracy", "auc", "precision", "recall", "f1")
PERFORMANCE_METRICS = (
    *QUALITY_METRICS,
    "default_rate_actual",
    "default_rate_predicted",
)

SILVER_ATTRIBUTES = struct(
    customer_id=STRING, age=INT, occupation=STRING, snapshot_date=DATE
)

SILVER_CLICKSTREAM = struct(
    customer_id=STRING, snapshot_date=DATE, **dict.fromkeys(CLICK_MEASURES, INT)
)

SILVER_FINANCIALS = struct(
    customer_id=STRING,
    snapshot_date=DATE,
    **_STORED_FINANCIAL_NUMERIC_TYPES,
    credit_history_age_year=INT,
    credit_history_age_month=INT,
    payment_behaviour_spent=STRING,
    payment_behaviour_value=STRING,
    credit_mix=STRING,
    payment_of_min_amount=STRING,
)

# Each monthly partition adds one count column per loan type it contains.
SILVER_LOAN_TYPES = struct(customer_id=STRING, snapshot_date=DATE)

SILVER_LEDGER = struct(
    loan_id=STRING,
    customer_id=STRING,
    loan_start_date=DATE,
    tenure=INT,
    installment_num=INT,
    **dict.fromkeys(LEDGER_AMOUNTS, DOUBLE),
    snapshot_date=DATE,
    mob=INT,
    installments_missed=INT,
    first_missed_date=DATE,
    dpd=INT,
)

LABELS = struct(
    loan_id=STRING, customer_id=STRING, label=INT, label_def=STRING, snapshot_date=DATE
)

# Each monthly partition adds count columns for its loan types and one-hot columns for its categories.
FEATURES = struct(
    customer_id=STRING,
    snapshot_date=DATE,
    **APPLICATION_NUMERIC_TYPES,
    **dict.fromkeys(CLICK_MEANS, DOUBLE),
)

# Predictions also include loan_id if the input features have it.
PREDICTIONS = struct(
    customer_id=STRING,
    snapshot_date=DATE,
    prediction=INT,
    probability=DOUBLE,
    model_name=STRING,
    training_date=DATE,
)

MONITORING = struct(
    snapshot_date=DATE,
    model_name=STRING,
    training_date=DATE,
    n_predictions=LONG,
    predicted_default_rate=DOUBLE,
    psi=DOUBLE,
    psi_status=STRING,
    **dict.fromkeys(PERFORMANCE_METRICS, DOUBLE),
    labels_as_of=DATE,
    n_matched=LONG,
)

GOVERNANCE = struct(
    snapshot_date=DATE,
    model_name=STRING,
    training_date=DATE,
    n_predictions=LONG,
    n_outcomes=LONG,
    auc=DOUBLE,
    psi=DOUBLE,
    action=STRING,
    reason=STRING,
    retrained=BOOLEAN,
)

MODEL_REGISTRY = struct(
    training_date=DATE,
    model_name=STRING,
    n_features=INT,
    feature_cols=ArrayType(STRING),
    top_importances=ArrayType(struct(feature=STRING, importance=DOUBLE)),
    metrics=struct(**dict.fromkeys(QUALITY_METRICS, DOUBLE)),
    saved_at=TIMESTAMP,
    artifact=STRING,
)

SELECTED_FEATURES = struct(training_date=DATE, feature_cols=ArrayType(STRING))

VOCABULARY = struct(training_date=DATE, category=STRING, category_index=INT)
