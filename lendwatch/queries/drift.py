"""Jobs that measure monthly drift in a loan book's scores and features."""

from pyspark.sql import DataFrame, SparkSession

from lendwatch.frames import repartition_to_cores
from lendwatch.operators import stability
from lendwatch.operators.concept_drift import correlation_shifts
from lendwatch.operators.performance import with_future_label
from lendwatch.operators.stability import DEFAULT_N_BINS
from lendwatch.plans.backtest import compute_monthly_auc_decay
from lendwatch.queries.inputs import (
    book_features,
    book_scores,
    load_features_and_labels,
)
from lendwatch.schedule import DEFAULT_SCHEDULE
from lendwatch.schema import MODEL_KEY, MONTH


def _compute_monthly_psi(spark: SparkSession, data_dir: str, n_bins: int) -> DataFrame:
    counts = stability.score_counts(book_scores(spark, data_dir))
    return stability.score_stability(counts, n_bins=n_bins)


def psi_by_month(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_N_BINS
) -> DataFrame:
    """Compute the PSI of each month's scores against the previous scored month.

    The population stability index (PSI) needs no labels, so it gives the earliest warning of
    drift. A value below 0.10 is stable, and 0.25 or above is a major shift.
    """
    psi_df = _compute_monthly_psi(spark, data_dir, n_bins)
    return psi_df.select(MONTH, "baseline_date", "psi", "psi_status")


def psi_buckets(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_N_BINS
) -> DataFrame:
    """Return the baseline and current month's score counts in each baseline decile."""
    return stability.explode_buckets(_compute_monthly_psi(spark, data_dir, n_bins))


def psi_since_deployment(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_N_BINS
) -> DataFrame:
    """Compute the PSI of each model's scores against its first month to detect gradual drift."""
    counts = stability.score_counts(book_scores(spark, data_dir), MODEL_KEY)
    psi_df = stability.score_stability(counts, MODEL_KEY, stability.FIRST_MONTH, n_bins)
    return psi_df.select(*MODEL_KEY, MONTH, "baseline_date", "psi", "psi_status")


def feature_drift_psi(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_N_BINS
) -> DataFrame:
    """Compute the month-on-month PSI of every feature to find the cause of score drift."""
    psi_df = stability.feature_stability(
        repartition_to_cores(book_features(spark, data_dir)), n_bins
    )
    return psi_df.select(MONTH, "feature", "psi", "psi_status")


def feature_drift_approx(
    spark: SparkSession, data_dir: str, n_bins: int = DEFAULT_N_BINS
) -> DataFrame:
    """Compute the month-on-month PSI of every feature using approximate deciles."""
    features = repartition_to_cores(book_features(spark, data_dir))
    psi_df = stability.approximate_feature_stability(features, n_bins)
    return psi_df.select(MONTH, "feature", "n_baseline", "n_current", "edges", "psi")


def concept_drift(spark: SparkSession, data_dir: str, book: str = "drift") -> DataFrame:
    """Find the application months in which a feature's correlation with default shifts.

    This explains a falling AUC when PSI shows no drift. Reads the tables
    `<book>_features` and `<book>_labels`.
    """
    return correlation_shifts(
        with_future_label(*load_features_and_labels(spark, data_dir, book))
    )


def model_decay(spark: SparkSession, data_dir: str, book: str = "drift") -> DataFrame:
    """Measure the monthly AUC decay of older models to show the benefit of scheduled retraining.

    Fits a logistic regression for each retraining date and evaluates it on all later outcomes.
    Reads the tables `<book>_features` and `<book>_labels`.
    """
    tables = load_features_and_labels(spark, data_dir, book)
    return compute_monthly_auc_decay(*tables, DEFAULT_SCHEDULE.retraining_dates)
