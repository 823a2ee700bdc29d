"""Training queries for a loan book: datasets, individual candidate models and full jobs."""

from pyspark.sql import DataFrame, SparkSession

from lendwatch.frames import rebalance_by_month, create_local_df, get_distinct_months
from lendwatch.models import dataset
from lendwatch.models.bank import ModelRegistry
from lendwatch.models.classifiers import (
    DEFAULT_TRAINING_CONFIG,
    TrainingConfig,
    fit_classifier,
)
from lendwatch.plans import governance, training
from lendwatch.queries.inputs import (
    FIRST_MONTH,
    LAST_TRAINING_DATE,
    load_features_and_labels,
    get_output_mart,
)
from lendwatch.schedule import DEFAULT_SCHEDULE
from lendwatch.schema import APPLICATION_KEY, DATE, DOUBLE, INT, LOAN, STRING, struct

LAST_TRAINING_WINDOW = (FIRST_MONTH, LAST_TRAINING_DATE)

HOLDOUT_SCORES_SCHEMA = struct(
    customer_id=STRING,
    snapshot_date=DATE,
    loan_id=STRING,
    label=INT,
    probability=DOUBLE,
    prediction=INT,
)


def _load_last_window(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        dataset.filter_date_range(df, *LAST_TRAINING_WINDOW)
        for df in load_features_and_labels(spark, data_dir)
    ]


def load_last_training_split(
    spark: SparkSession, data_dir: str
) -> tuple[dataset.Examples, dataset.Examples]:
    """Return the training and holdout sets for the last training date."""
    return dataset.train_holdout_split(*_load_last_window(spark, data_dir))


def _score_holdout(spark: SparkSession, data_dir: str, candidate: str) -> DataFrame:
    train, holdout = load_last_training_split(spark, data_dir)
    if not train.has_both_classes:
        return create_local_df(spark, [], HOLDOUT_SCORES_SCHEMA)
    return (
        fit_classifier(candidate, train)
        .score_examples(holdout)
        .select(HOLDOUT_SCORES_SCHEMA.names)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled model matrix for the last training window, which must not be empty.

    Each feature row appears once per label of its customer, with its values in an array column.
    """
    window = dataset.select_training_window(
        *load_features_and_labels(spark, data_dir), *LAST_TRAINING_WINDOW
    )
    return dataset.build_model_matrix(*window)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application-label pair with its chronological position and assigned split.

    Holding out the latest 20% rather than a random sample matches how the model will be used.
    """
    features, labels = _load_last_window(spark, data_dir)
    labelled_df = dataset.join_labels(features.select(*APPLICATION_KEY), labels)
    return dataset.split_chronologically(labelled_df).select(
        "row_position", *APPLICATION_KEY, "label_date", LOAN, "label", "split"
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training set and score the holdout set."""
    return _score_holdout(spark, data_dir, "logistic_regression")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score the holdout set."""
    return _score_holdout(spark, data_dir, "random_forest")


def train_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training set and score the holdout set."""
    return _score_holdout(spark, data_dir, "gradient_boosting")


def train_best_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the training job for the last training date and return the candidate comparison.

    All three candidates are fitted on the selected features. The one with the highest holdout AUC
    is saved to the model registry with its inputs and metrics.
    """
    registry = ModelRegistry(spark, get_output_mart(spark, out_dir).model_bank_folder)
    return training.train_and_save(
        registry, *load_features_and_labels(spark, data_dir), *LAST_TRAINING_WINDOW
    )


def scheduled_retraining(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain every January and July; write and return scores from each month's active model."""
    mart = get_output_mart(spark, out_dir)
    registry = ModelRegistry(spark, mart.model_bank_folder)
    features, labels = load_features_and_labels(spark, data_dir)
    dates = DEFAULT_SCHEDULE.retraining_dates
    training.retrain_for_dates(
        registry, lambda _: (features, labels), FIRST_MONTH, dates
    )
    mart.predictions.upsert(
        rebalance_by_month(registry.predict(features, get_distinct_months(features)))
    )
    return mart.predictions.read()


def governed_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    book: str = "book",
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Score each month, retrain when AUC or PSI breaches its threshold and return the decisions.

    Reads the `<book>_features` and `<book>_labels` tables.
    """
    mart = get_output_mart(spark, out_dir)
    tables = load_features_and_labels(spark, data_dir, book)
    governance.run_governed_retraining(
        mart, *tables, DEFAULT_SCHEDULE.retraining_dates[0], recipe
    )
    return mart.governance.read()
