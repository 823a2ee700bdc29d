"""Maintain the monitoring records and the dashboard tables."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, struct

from lendwatch import schema
from lendwatch.frames import (
    rebalance_by_month,
    filter_months,
    get_distinct_months,
    materialize_small,
    filter_as_of,
)
from lendwatch.operators import records
from lendwatch.operators.records import PERFORMANCE_COLUMNS
from lendwatch.schema import MONTH, PERFORMANCE_METRICS
from lendwatch.session import map_concurrently
from lendwatch.sources.datamart import Datamart

logger = logging.getLogger(__name__)


def write_monitoring_records(
    mart: Datamart,
    scores: DataFrame,
    labels: DataFrame,
    months: Sequence[date] | None = None,
    labels_as_of: date | None = None,
) -> None:
    """Overwrite the records for `months` (default: all). Months without scores are left unchanged.

    Each record uses the labels available as of its own month, as a run in that month would, unless
    `labels_as_of` sets a single cutoff date. `scores` must include earlier months, but only those
    used as a baseline are read.
    """
    scored_months = get_distinct_months(scores)
    target_months = [
        month for month in scored_months if months is None or month in months
    ]
    if not target_months:
        return
    baseline_months = [
        previous
        for previous, month in pairwise(scored_months)
        if month in target_months
    ]
    as_of = col(MONTH) if labels_as_of is None else lit(labels_as_of)
    available_labels = filter_as_of(labels, labels_as_of or max(target_months))
    new_records = records.build_monthly_records(
        filter_months(scores, {*target_months, *baseline_months}),
        available_labels,
        as_of,
    )
    mart.monitoring.replace(new_records, target_months)


def get_latest_label_date(labels: DataFrame) -> date | None:
    """Return the latest label date, or None if there are no labels."""
    return labels.agg(F.max(MONTH)).first()[0]


def backfill_late_labels(
    mart: Datamart, scores: DataFrame, labels: DataFrame, run_months: Sequence[date]
) -> None:
    """Backfill stored records that have no AUC, as if each of `run_months` were run in order.

    A record takes its metrics from the first run in which its matched labels include both classes,
    and is not updated afterwards.
    """
    last_run = max(run_months)
    pending_df = mart.monitoring.read_up_to(last_run).filter(isnull("auc"))
    as_of = records.first_evaluable_run_date(run_months)
    _merge_performance(mart, pending_df, scores, filter_as_of(labels, last_run), as_of)


def recompute_performance(
    mart: Datamart, scores: DataFrame, labels: DataFrame
) -> DataFrame:
    """Recompute every stored record's performance from all labels and refresh the dashboard.

    No months are added or removed, and a month whose matched labels lack a class is left unchanged.
    Returns the stored records with `auc_before` and a `changed` flag marking the updated ones.
    """
    latest_label_date = get_latest_label_date(labels)
    as_of = lit(latest_label_date).cast("date")
    changes = _merge_performance(mart, mart.monitoring.read(), scores, labels, as_of)
    if latest_label_date is not None:
        write_dashboard(mart, scores)
    return mart.monitoring.read().join(changes, MONTH)


def write_dashboard(mart: Datamart, scores: DataFrame) -> bool:
    """Write `series`, `score_histogram` and `status`, or return False if there are no records."""
    stored_df = mart.monitoring.read()
    if stored_df.isEmpty():
        logger.info("no dashboard: there are no monitoring records")
        return False
    table_builders = {
        "series": lambda: records.dashboard_series(stored_df),
        "score_histogram": lambda: records.latest_score_histogram(scores),
        "status": lambda: records.get_latest_status(stored_df),
    }

    def write_table(name: str) -> None:
        table_builders[name]().write.parquet(
            f"{mart.dashboard_folder}/{name}", mode="overwrite"
        )

    map_concurrently(mart.spark, write_table, table_builders)
    return True


def _merge_performance(
    mart: Datamart,
    stored_df: DataFrame,
    scores: DataFrame,
    labels: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Overwrite the records whose metrics changed. Return `auc_before` and `changed` per month."""
    stored_df = materialize_small(stored_df, "monitoring records")
    metrics = records.compute_available_performance(
        filter_months(scores, get_distinct_months(stored_df)), labels, as_of
    )
    new_metrics = col("new")
    is_unchanged = array(*PERFORMANCE_METRICS) == array(
        *(new_metrics[name] for name in PERFORMANCE_METRICS)
    )
    comparison_df = materialize_small(
        stored_df.join(
            metrics.select(MONTH, struct("*").alias("new")), MONTH, "left"
        ).withColumn("changed", new_metrics.isNotNull() & ~is_unchanged),
        "monitoring records",
    )
    updates = {name: new_metrics[name] for name in PERFORMANCE_COLUMNS}
    updated_df = comparison_df.filter("changed").withColumns(updates)
    output_df = rebalance_by_month(updated_df.select(schema.MONITORING.names))
    mart.monitoring.replace(output_df, get_distinct_months(updated_df))
    return comparison_df.select(MONTH, col("auc").alias("auc_before"), "changed")
