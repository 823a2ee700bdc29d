"""Type casting and validation for the four feeds. Invalid values never drop a row or fail the job.

Inputs have string columns, except for `snapshot_date`, which is already a date. The `parse_`
functions work row by row and preserve unrelated columns; the `clean_` functions return exactly the
columns of a silver table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from lendwatch import schema
from lendwatch.functions import delinquency
from lendwatch.functions.parsing import (
    extract_or_null,
    castable_to_integers,
    embedded_number,
    iso_date,
    null_if,
    plain_integer,
    plain_number,
)
from lendwatch.operators.outliers import cap_outliers
from lendwatch.schema import MONTH

MAX_AGE = 120

# Placeholders that the feeds use for unknown values.
UNKNOWN_OCCUPATION = "_______"
UNKNOWN_CREDIT_MIX = "_"

# Financial columns in which a negative number is a recording error.
NON_NEGATIVE_COLUMNS = ("num_of_loan", "delay_from_due_date", "num_of_delayed_payment")

# Patterns for values like "17 Years and 8 Months" and "High_spent_Small_value_payments".
HISTORY_YEARS = r"([0-9]+)\s+Year"
HISTORY_MONTHS = r"([0-9]+)\s+Month"
PAYMENT_BEHAVIOUR = r"(Low|High)_spent_(Small|Medium|Large)_value"


class PersonalDataError(ValueError):
    """Raised when a table downstream of bronze contains PII columns."""


def require_no_personal_data(df: DataFrame) -> DataFrame:
    """Return `df` unchanged, or raise `PersonalDataError` if it has any PII columns."""
    pii_columns = [name for name in df.columns if name.lower() in schema.PII_COLUMNS]
    if pii_columns:
        raise PersonalDataError(
            f"personal data must stay in bronze: {', '.join(pii_columns)}"
        )
    return df


def parse_attributes(raw: DataFrame) -> DataFrame:
    """Parse the age, and set out-of-range ages and unknown occupations to null."""
    age = col("age")
    return raw.withColumn("age", plain_integer(embedded_number(age))).withColumns(
        {
            "age": when(age.between(0, MAX_AGE), age),
            "occupation": null_if(col("occupation"), UNKNOWN_OCCUPATION),
        }
    )


def clean_attributes(raw: DataFrame) -> DataFrame:
    """Validate attributes and drop the name and social security number."""
    return parse_attributes(raw).select(schema.SILVER_ATTRIBUTES.names)


def parse_clickstream(raw: DataFrame) -> DataFrame:
    """Cast the twenty click measures to integers. Anything but a plain number becomes null.

    As a fast path, a single regex match checks whether the whole row can be cast directly. Only
    rows that fail this check are parsed value by value.
    """

    def parse(text: Column) -> Column:
        return when(col("_castable"), text.try_cast("int")).otherwise(
            plain_integer(text)
        )

    flagged = raw.withColumn("_castable", castable_to_integers(*schema.CLICK_MEASURES))
    return _transform_columns(flagged, schema.CLICK_MEASURES, parse).drop("_castable")


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """Return clickstream rows with the twenty measures cast to integers."""
    return parse_clickstream(raw).select(schema.SILVER_CLICKSTREAM.names)


def parse_financials(raw: DataFrame) -> DataFrame:
    """Extract numbers from dirty strings, set invalid ones to null and split composite fields."""
    history = col("credit_history_age")
    behaviour = col("payment_behaviour")
    int_cols = [
        name
        for name, dtype in schema.FINANCIAL_NUMERIC_TYPES.items()
        if dtype == schema.INT
    ]
    double_cols = [
        name for name in schema.FINANCIAL_NUMERIC_TYPES if name not in int_cols
    ]
    typed = _transform_columns(raw, int_cols, embedded_number, plain_integer)
    typed = _transform_columns(
        typed, double_cols, embedded_number, lambda x: x.cast("double")
    )
    return _with_columns_split_codegen(
        typed,
        {
            **{name: when(col(name) >= 0, col(name)) for name in NON_NEGATIVE_COLUMNS},
            "credit_history_age_year": extract_or_null(history, HISTORY_YEARS).try_cast(
                "int"
            ),
            "credit_history_age_month": extract_or_null(
                history, HISTORY_MONTHS
            ).try_cast("int"),
            "payment_behaviour_spent": extract_or_null(behaviour, PAYMENT_BEHAVIOUR, 1),
            "payment_behaviour_value": extract_or_null(behaviour, PAYMENT_BEHAVIOUR, 2),
            "credit_mix": null_if(col("credit_mix"), UNKNOWN_CREDIT_MIX),
        },
    )


def clean_financials(raw: DataFrame) -> DataFrame:
    """Parse financials and cap outliers within each month."""
    return cap_outliers(parse_financials(raw)).select(schema.SILVER_FINANCIALS.names)


def with_months_on_book(raw_ledger: DataFrame) -> DataFrame:
    """Add `mob` from the installment number, defaulting to 0 (the loan start) when missing."""
    return raw_ledger.withColumn("mob", _count_or_zero("installment_num"))


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Parse loan statements and add months on book, missed installments and days past due.

    Missing or unparseable numbers default to 0.
    """
    amount_cols = schema.LEDGER_AMOUNTS
    month = col(MONTH)
    overdue = col("overdue_amt")
    with_mob = with_months_on_book(raw)
    parsed = with_mob.withColumns(
        {name: plain_number(col(name)) for name in amount_cols}
    )
    typed = parsed.withColumn(
        "installments_missed", delinquency.installments_missed(overdue, col("due_amt"))
    ).withColumns(
        {
            "tenure": _count_or_zero("tenure"),
            **{
                name: coalesce(col(name).cast("double"), lit(0.0))
                for name in amount_cols
            },
            "loan_start_date": iso_date(col("loan_start_date")),
            "first_missed_date": delinquency.first_missed_date(
                month, col("installments_missed")
            ),
        }
    )
    return typed.withColumns(
        {
            "installment_num": col("mob"),
            "dpd": delinquency.days_past_due(
                month, col("installments_missed"), overdue
            ),
        }
    ).select(schema.SILVER_LEDGER.names)


def _count_or_zero(name: str) -> Column:
    return coalesce(plain_integer(col(name)), lit(0))


def _transform_columns(
    df: DataFrame, columns: Sequence[str], *transforms: Callable[[Column], Column]
) -> DataFrame:
    """Apply `transforms` in order to each of the given columns."""
    for transform in transforms:
        df = _with_columns_split_codegen(
            df, {name: transform(col(name)) for name in columns}
        )
    return df


def _with_columns_split_codegen(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns, keeping the generated methods small enough for JIT compilation.

    Spark's codegen would put all expressions into one method, and the JVM only interprets methods
    over 8,000 bytes. Subexpression elimination moves a repeated expression into its own method,
    hence the `least(expr, expr)`.
    """
    return df.withColumns({name: least(expr, expr) for name, expr in columns.items()})
