"""Backfill downstream tables from a corrected ledger export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from lendwatch.frames import materialize_small
from lendwatch.models.scoring import Registry
from lendwatch.plans import monitoring, scoring
from lendwatch.plans.monthly import MonthlyRun
from lendwatch.schema import APPLICATION_KEY, CUSTOMER, MONTH
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.scratch import materialize


def restate_ledger(
    run: MonthlyRun, registry: Registry, export: str, months: Sequence[date]
) -> DataFrame:
    """Overwrite the given ledger months, rebuild downstream tables and report the changes.

    Loan starts affect the features and scores of later months, while labels affect the monitoring
    records of earlier months. Other feeds, earlier features and scores, and models are unchanged.

    Returns one row per monitoring record, with its metrics before and after the restatement and
    the number of customers whose probabilities changed in that month.
    """
    mart = run.mart
    affected_months = [
        month for month in mart.features.months() if month >= min(months)
    ]
    old_scores = materialize(_read_scores(mart, affected_months))
    old_records = materialize_small(
        mart.monitoring.read().selectExpr(
            MONTH,
            "psi as psi_before",
            "auc as auc_before",
            "default_rate_actual as default_rate_before",
        ),
        "monitoring records",
    )
    run.load_ledger(export, months)
    if affected_months:
        run.build_features(affected_months)
    score_and_monitor(mart, registry, affected_months)

    changed_counts = _changed_customers(old_scores, _read_scores(mart, affected_months))
    comparison_df = (
        mart.monitoring.read()
        .join(old_records, MONTH, "left")
        .join(changed_counts, MONTH, "left")
    )
    report = comparison_df.fillna(0, "n_customers_changed").select(
        MONTH,
        "n_predictions",
        "n_customers_changed",
        "psi_before",
        "psi",
        "auc_before",
        "auc",
        "default_rate_before",
        "default_rate_actual",
    )
    return materialize_small(report, "monitoring records")


def score_and_monitor(
    mart: Datamart, registry: Registry, months: Sequence[date]
) -> None:
    """Score `months`, rebuild every monitoring record using all labels and refresh the dashboard."""
    scoring.score_months(months, mart.features, registry, mart.predictions)
    scores = mart.predictions.read()
    labels = mart.labels.read()
    monitoring.write_monitoring_records(
        mart, scores, labels, labels_as_of=monitoring.get_latest_label_date(labels)
    )
    monitoring.write_dashboard(mart, scores)


def _read_scores(mart: Datamart, months: Sequence[date]) -> DataFrame:
    return mart.predictions.read(months).select(*APPLICATION_KEY, "probability")


def _changed_customers(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the customers per month whose probabilities differ, compared as multisets."""
    signed_df = before_df.withColumn("sign", lit(-1)).union(
        after_df.withColumn("sign", lit(1))
    )
    net_counts = signed_df.groupBy(before_df.columns).agg(
        F.sum("sign").alias("balance")
    )
    customer_count = count_distinct(CUSTOMER).alias("n_customers_changed")
    return net_counts.filter("balance != 0").groupBy(MONTH).agg(customer_count)
