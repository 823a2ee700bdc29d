"""Monthly summaries of a datamart's contents, for validating a load or backfill."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from lendwatch.frames import collect_small, create_local_df
from lendwatch.models.bank import ModelRegistry
from lendwatch.models.scoring import get_active_training_date
from lendwatch.operators.audits import monthly_totals
from lendwatch.operators.stability import DEFAULT_N_BINS, score_counts, score_stability
from lendwatch.plans.backfill import ProgressLog
from lendwatch.plans.monthly import DATA_STEPS
from lendwatch.schema import (
    BOOLEAN,
    CLICK_MEANS,
    DATE,
    MONTH,
    STRING,
    TRAINING_DATE,
    struct,
)
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.feeds import FEEDS
from lendwatch.sources.monthly import MonthlyTable

ACTIVE_MODELS_SCHEMA = struct(
    snapshot_date=DATE, retrained=BOOLEAN, training_date=DATE, model_name=STRING
)


def to_measures(df: DataFrame, count_col: str, **extra_measures: Column) -> DataFrame:
    """Select measures for `monthly_totals`: a row count as `count_col`, plus any extras to sum."""
    measures = {count_col: lit(1), **extra_measures}
    return df.select(MONTH, *(expr.alias(name) for name, expr in measures.items()))


def ledger_totals(mart: Datamart, months: Sequence[date]) -> DataFrame:
    """Return monthly totals of statements, overdue amounts, labels and defaults."""
    ledger = mart.silver("loan_ledger").read(months)
    return monthly_totals(
        _build_month_spine(mart, months),
        to_measures(ledger, "n_rows", overdue_total=col("overdue_amt")),
        to_measures(mart.labels.read(months), "n_labels", n_defaults=col("label")),
    )


def get_backfill_progress(mart: Datamart, months: Sequence[date]) -> DataFrame:
    """Return each month's row counts and the backfill attempt that completed its data stages."""
    finished_months = ProgressLog(mart.spark, mart.progress_folder).finished_months(
        DATA_STEPS
    )
    has_clicks = col(CLICK_MEANS[0]).isNotNull().cast("int")
    return monthly_totals(
        _build_month_spine(mart, months).join(finished_months, MONTH, "left"),
        *(
            to_measures(mart.bronze(feed).read(months), "n_bronze_rows")
            for feed in FEEDS.values()
        ),
        to_measures(mart.labels.read(months), "n_labels", n_defaults=col("label")),
        to_measures(
            mart.features.read(months), "n_feature_rows", n_with_clicks=has_clicks
        ),
    )


def model_history(mart: Datamart, months: Sequence[date]) -> DataFrame:
    """Return each month's row counts, active model, PSI and AUC."""
    registry = ModelRegistry(mart.spark, mart.model_bank_folder).registry.read()
    model_names_by_date = dict(
        collect_small(registry.select(TRAINING_DATE, "model_name"), "saved models")
    )
    active_models = (
        {
            MONTH: month,
            "retrained": month in model_names_by_date,
            TRAINING_DATE: get_active_training_date(model_names_by_date, month),
            "model_name": model_names_by_date.get(
                get_active_training_date(model_names_by_date, month)
            ),
        }
        for month in months
    )
    volumes = monthly_totals(
        create_local_df(mart.spark, active_models, ACTIVE_MODELS_SCHEMA),
        to_measures(mart.features.read(months), "n_feature_rows"),
        to_measures(mart.labels.read(months), "n_labels"),
        to_measures(mart.predictions.read(months), "n_predictions"),
    )
    metrics = mart.monitoring.read(months).select(MONTH, "psi", "auc")
    return volumes.join(metrics, MONTH, "left").select(
        MONTH,
        "n_feature_rows",
        "n_labels",
        "retrained",
        TRAINING_DATE,
        "model_name",
        "n_predictions",
        "psi",
        "auc",
    )


def rescoring_report(
    predictions: MonthlyTable,
    outcomes: Mapping[date, str],
    n_bins: int = DEFAULT_N_BINS,
) -> DataFrame:
    """Return `outcome`, row count, model, mean score and PSI for each requested or stored month."""
    requested_df = create_local_df(
        predictions.spark,
        ({MONTH: month, "outcome": outcome} for month, outcome in outcomes.items()),
        struct(snapshot_date=DATE, outcome=STRING),
    )
    stored_df = predictions.read()
    volumes = stored_df.groupBy(MONTH).agg(
        count("*").alias("n_predictions"),
        F.max(TRAINING_DATE).alias(TRAINING_DATE),
        avg("probability").alias("mean_probability"),
    )
    stability = score_stability(score_counts(stored_df), n_bins=n_bins).select(
        MONTH, "psi"
    )
    report_df = requested_df.join(volumes.join(stability, MONTH), MONTH, "full")
    return report_df.fillna({"outcome": "untouched", "n_predictions": 0})


def _build_month_spine(mart: Datamart, months: Sequence[date]) -> DataFrame:
    return create_local_df(
        mart.spark, ({MONTH: month} for month in months), struct(snapshot_date=DATE)
    )
