"""Jobs that evaluate a loan book's scores against its labels and maintain the monitoring store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendwatch.frames import filter_as_of
from lendwatch.operators import performance, records
from lendwatch.plans import monitoring
from lendwatch.queries.inputs import (
    RUN_MONTHS,
    book_scores,
    get_output_mart,
    load_scores_and_labels,
)
from lendwatch.schema import CUSTOMER, LOAN, MODEL_KEY, MONTH, PERFORMANCE_METRICS

# Monitoring store columns that describe the data behind a record's metrics.
PROVENANCE_COLUMNS = ("labels_as_of", "n_matched")


def _load_matched_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.match_labels(*load_scores_and_labels(spark, data_dir))


def _compute_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = performance.count_outcomes(_load_matched_scores(spark, data_dir), [MONTH])
    return performance.compute_metrics(counts, [MONTH])


def _build_monitoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.build_monthly_records(
        *load_scores_and_labels(spark, data_dir), lit(date.max)
    )


def score_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every score to its label: by loan if the month has loan IDs, otherwise by customer."""
    score_cols = (CUSTOMER, LOAN, MONTH, "prediction", "probability")
    return _load_matched_scores(spark, data_dir).select(
        *score_cols, "matched_on", "label", "label_date"
    )


def auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve (AUC) for each scored month.

    AUC is the probability that a defaulter scores higher than a non-defaulter, with ties counted
    as half. It is null until both classes are present.
    """
    return _compute_monthly_performance(spark, data_dir).select(
        MONTH, "n_positive", "n_negative", "auc"
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of each scored month to within 0.005."""
    return performance.approximate_auc(_load_matched_scores(spark, data_dir), [MONTH])


def auc_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly AUC with a 95% confidence interval to separate decay from sampling noise."""
    return performance.auc_confidence_interval(
        _load_matched_scores(spark, data_dir), [MONTH]
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics for each scored month."""
    return _compute_monthly_performance(spark, data_dir).select(
        MONTH,
        *performance.CONFUSION_CELLS,
        "n_unmatched",
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves for each deployed model.

    Each row uses one distinct score as the threshold, treating scores at or above it as positive.
    """
    return performance.threshold_curve(_load_matched_scores(spark, data_dir), MODEL_KEY)


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual default rates by month and risk band (low, medium, high)."""
    return performance.outcomes_by_risk_band(_load_matched_scores(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the class separation and calibration of each month's predicted probabilities."""
    return performance.separation_and_calibration(
        _load_matched_scores(spark, data_dir), [MONTH]
    )


def governance_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether the model needs retraining, review or no action for each scored month."""
    return records.governance_actions(_build_monitoring_records(spark, data_dir))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model, AUC and PSI of the latest month that has performance metrics."""
    return records.get_latest_status(_build_monitoring_records(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of the latest month's scores, with each bin's risk band."""
    return records.latest_score_histogram(book_scores(spark, data_dir))


def monitoring_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write and return one monitoring record per scored month, evaluated against all labels.

    A record holds the month's model, volume and PSI, plus performance metrics once both defaulters
    and non-defaulters have been matched. If `months` is given, only those months are rewritten.
    """
    mart = get_output_mart(spark, out_dir)
    scores, labels = load_scores_and_labels(spark, data_dir)
    monitoring.write_monitoring_records(
        mart, scores, labels, months, monitoring.get_latest_label_date(labels)
    )
    return mart.monitoring.read().drop(*PROVENANCE_COLUMNS)


def late_label_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monitoring store as monthly runs would, backfilling records as labels arrive.

    A record is final once it has an AUC. `labels_as_of` identifies the run that computed it.
    """
    mart = get_output_mart(spark, out_dir)
    scores, labels = load_scores_and_labels(spark, data_dir)
    monitoring.write_monitoring_records(mart, scores, labels, RUN_MONTHS)
    monitoring.backfill_late_labels(mart, scores, labels, RUN_MONTHS)
    records_df = mart.monitoring.read()
    return records_df.select(
        MONTH, "n_predictions", "psi", *PROVENANCE_COLUMNS, *PERFORMANCE_METRICS
    )


def monitoring_recompute(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recorded_on: date = date(2024, 10, 1),
) -> DataFrame:
    """Write the monitoring records as of `recorded_on`, then recompute them using all labels.

    Only performance metrics are overwritten. `changed` flags the months where they differ.
    """
    mart = get_output_mart(spark, out_dir)
    scores, labels = load_scores_and_labels(spark, data_dir)
    monitoring.write_monitoring_records(
        mart, filter_as_of(scores, recorded_on), labels, labels_as_of=recorded_on
    )
    return monitoring.recompute_performance(mart, scores, labels).drop(
        *PROVENANCE_COLUMNS
    )


def monitoring_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monitoring records and derived dashboard tables; return the monthly time series."""
    mart = get_output_mart(spark, out_dir)
    scores, labels = load_scores_and_labels(spark, data_dir)
    monitoring.write_monitoring_records(
        mart, scores, labels, labels_as_of=monitoring.get_latest_label_date(labels)
    )
    if not monitoring.write_dashboard(mart, scores):
        return records.dashboard_series(mart.monitoring.read())
    return spark.read.parquet(f"{mart.dashboard_folder}/series")
