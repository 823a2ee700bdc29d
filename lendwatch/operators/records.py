"""Monitoring records, one per scored month, and the dashboard tables derived from them.

Labels lag their scores by about six months, so performance is always reported as of a date,
`labels_as_of`. Only a customer's earliest label is used, and later labels cannot change it.
Joining once and masking labels after that date is therefore equivalent to a point-in-time join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bround,
    coalesce,
    col,
    collect_list,
    date_format,
    greatest,
    last,
    lit,
    size,
    struct,
    when,
)

from lendwatch import schema
from lendwatch.functions import policy
from lendwatch.functions.numeric import REPORTED_DECIMALS, reported
from lendwatch.operators.histogram import equal_width_histogram
from lendwatch.operators.performance import (
    match_labels,
    count_outcomes,
    compute_metrics,
    weight_if,
)
from lendwatch.operators.stability import score_counts, score_stability
from lendwatch.schema import MODEL_KEY, MONTH, PERFORMANCE_METRICS
from lendwatch.sources.scratch import materialize

SCORE_BINS = 20

PERFORMANCE_COLUMNS = (*PERFORMANCE_METRICS, "labels_as_of", "n_matched")


def build_monthly_records(
    scores: DataFrame, labels: DataFrame, as_of: Column
) -> DataFrame:
    """Build a monitoring record for each month of `scores`, using labels dated up to `as_of`.

    `as_of` is a date literal or an expression on the month column. Scores are aggregated to counts
    once, and the counts are reused for the volume, stability and performance metrics.
    """
    keys = [MONTH, *MODEL_KEY, "label_date"]
    counts = materialize(count_outcomes(match_labels(scores, labels), keys))
    latest_model = F.max(struct(schema.TRAINING_DATE, "model_name"))
    n_predicted_defaults = F.sum(weight_if(col("prediction") == 1))
    metrics = _performance_as_of(
        counts,
        as_of,
        *(latest_model[name].alias(name) for name in MODEL_KEY),
        F.sum("n").alias("n_predictions"),
        reported(n_predicted_defaults / F.sum("n")).alias("predicted_default_rate"),
    )
    stability = score_stability(score_counts(counts, weight="n"))
    return metrics.join(stability, MONTH).select(schema.MONITORING.names)


def compute_available_performance(
    scores: DataFrame, labels: DataFrame, as_of: Column
) -> DataFrame:
    """Compute `PERFORMANCE_COLUMNS` for months with matched labels of both classes by `as_of`."""
    counts = count_outcomes(match_labels(scores, labels), [MONTH, "label_date"])
    metrics = _performance_as_of(counts, as_of)
    return metrics.filter(col("auc").isNotNull()).select(MONTH, *PERFORMANCE_COLUMNS)


def first_evaluable_run_date(run_months: Sequence[date]) -> Column:
    """Return the first run date, on or after the scored month, with labels for both classes.

    Used as `as_of`, it gives in one pass the same result as re-evaluating the month in every run.
    """

    def get_first_label_date(label: int) -> Column:
        label_date = when(col("label") == label, col("label_date"))
        return coalesce(
            F.min(label_date).over(Window.partitionBy(MONTH)), lit(date.max)
        )

    evaluable_from = greatest(
        col(MONTH), get_first_label_date(0), get_first_label_date(1)
    )
    return coalesce(*(when(evaluable_from <= run, run) for run in sorted(run_months)))


def _performance_as_of(
    counts: DataFrame, as_of: Column, *extra_aggs: Column
) -> DataFrame:
    masked = counts.withColumn("labels_as_of", as_of).withColumn(
        "label", when(col("label_date") <= col("labels_as_of"), col("label"))
    )
    metrics = compute_metrics(
        masked, [MONTH], F.max("labels_as_of").alias("labels_as_of"), *extra_aggs
    )
    is_evaluable = col("auc").isNotNull()
    return metrics.withColumns(
        {
            **{name: bround(name, REPORTED_DECIMALS) for name in PERFORMANCE_METRICS},
            **{
                name: when(is_evaluable, col(name))
                for name in ("labels_as_of", "n_matched")
            },
        }
    )


def governance_actions(records: DataFrame) -> DataFrame:
    """Return the model governance action (retrain, review or none) and reason for each record."""
    decision_columns = policy.governance_decision(col("auc"), col("psi"))
    return records.select(MONTH, "auc", "psi").withColumns(decision_columns)


def dashboard_series(records: DataFrame) -> DataFrame:
    """Build the dashboard's monthly time series, forward-filling the actual default rate."""
    month = col(MONTH)
    auc = col("auc")
    psi = coalesce("psi", lit(0.0))
    latest_auc_month = F.max(when(auc.isNotNull(), month)).over(Window.partitionBy())
    last_known_rate = last("default_rate_actual", ignorenulls=True).over(
        Window.orderBy(MONTH)
    )
    return records.select(
        month,
        date_format(month, "yyyy-MM").alias("month_label"),
        auc,
        (auc < policy.AUC_TARGET).alias("below_target"),
        (auc < policy.AUC_ALERT).alias("below_alert"),
        month.eqNullSafe(latest_auc_month).alias("is_latest_auc"),
        psi.alias("psi"),
        policy.psi_status(psi, policy.PSI_DASHBOARD_BANDS).alias("psi_band"),
        "predicted_default_rate",
        last_known_rate.alias("actual_default_rate"),
    )


def get_latest_status(records: DataFrame) -> DataFrame:
    """Return the latest record with an AUC and the number of later months pending evaluation."""
    status_struct = struct(MONTH, *MODEL_KEY, "auc", "psi")
    summary = records.agg(
        F.max(when(col("auc").isNotNull(), status_struct)).alias("latest"),
        collect_list(MONTH).alias("months"),
    )
    pending_months = F.filter("months", lambda month: month > col("latest")[MONTH])
    return summary.filter(col("latest").isNotNull()).select(
        "latest.*",
        array_max("months").alias("latest_scored_date"),
        size(pending_months).alias("n_months_waiting"),
    )


def latest_score_histogram(scores: DataFrame) -> DataFrame:
    """Build the latest month's score histogram, with the risk band of each bin's lower edge."""
    latest_month = scores.agg(F.max(MONTH)).first()[0]
    latest_scores = scores.filter(col(MONTH) == lit(latest_month))
    probability = col("probability")
    bins = equal_width_histogram(
        latest_scores, MONTH, probability, SCORE_BINS, REPORTED_DECIMALS
    )
    band = policy.risk_band(col("lower_edge")).alias("risk_band")
    return bins.select("bin", MONTH, "lower_edge", "upper_edge", "n_rows", band)
