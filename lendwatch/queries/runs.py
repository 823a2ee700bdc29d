"""End-to-end pipeline runs over the raw feeds: monthly run, two-year backfill and reloads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendwatch.frames import create_local_df
from lendwatch.models.classifiers import DEFAULT_TRAINING_CONFIG, TrainingConfig
from lendwatch.models.linear import LinearModelRegistry
from lendwatch.models.scoring import get_active_training_date
from lendwatch.operators.audits import diff_ledgers, monthly_totals
from lendwatch.operators.cleaning import clean_ledger
from lendwatch.plans import overview, restatement
from lendwatch.plans.backfill import backfill
from lendwatch.plans.monthly import DATA_STEPS, MonthlyRun
from lendwatch.plans.overview import to_measures
from lendwatch.queries import inputs
from lendwatch.queries.inputs import (
    FIRST_MONTH,
    LAST_MONTH,
    LAST_TRAINING_DATE,
    RUN_MONTHS,
)
from lendwatch.schedule import DEFAULT_SCHEDULE
from lendwatch.schema import BOOLEAN, DATE, MONTH, struct
from lendwatch.sources.feeds import (
    LEDGER,
    Exports,
    find_export,
    read_export,
    filter_to_months,
)

CORRECTED_LEDGER = "loan_ledger_resend"
CORRECTED_MONTHS = (
    date(2023, 9, 1),
    date(2024, 3, 1),
    date(2024, 6, 1),
    date(2024, 10, 1),
)
RESTATED_MONTHS = (date(2023, 9, 1), date(2024, 3, 1), date(2024, 10, 1))

SCHEDULE_FLAGS_SCHEMA = struct(
    snapshot_date=DATE, build_labels=BOOLEAN, retrain=BOOLEAN, model_date=DATE
)


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = LAST_TRAINING_DATE,
) -> DataFrame:
    """Backfill data for prior months, run all stages for `month` and return its predictions."""
    run = MonthlyRun(inputs.get_output_mart(spark, out_dir), data_dir)
    prior_months = [run_month for run_month in RUN_MONTHS if run_month < month]
    if prior_months:
        backfill(run, prior_months[0], prior_months[-1], DATA_STEPS)
    run.run(month)
    return run.mart.predictions.read([month])


def full_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Backfill all stages for every run month and return a per-month summary."""
    run = MonthlyRun(inputs.get_output_mart(spark, out_dir), data_dir, recipe=recipe)
    backfill(run, FIRST_MONTH, LAST_MONTH)
    return overview.model_history(run.mart, RUN_MONTHS)


def month_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] = CORRECTED_MONTHS,
) -> DataFrame:
    """Load the ledger, replace some months from `loan_ledger_resend` and total every month.

    A reloaded month keeps none of its old statements or labels, even if the resend has no rows for
    it. Other months are not touched.
    """
    run = MonthlyRun(inputs.get_output_mart(spark, out_dir), data_dir)
    run.load_ledger(find_export(spark, data_dir, LEDGER.name), RUN_MONTHS)
    run.load_ledger(find_export(spark, data_dir, CORRECTED_LEDGER), months)
    return overview.ledger_totals(run.mart, RUN_MONTHS)


def ledger_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] = RESTATED_MONTHS,
    exports: Exports | None = None,
) -> DataFrame:
    """Build and score all run months, apply `loan_ledger_resend` throughout and show what moved.

    Scores come from the linear models in `model_bank`. `exports` may give the feeds other paths.
    """
    run = MonthlyRun(inputs.get_output_mart(spark, out_dir), exports or data_dir)
    registry = LinearModelRegistry(inputs.load_linear_models(spark, data_dir))
    backfill(run, FIRST_MONTH, LAST_MONTH, DATA_STEPS)
    restatement.score_and_monitor(run.mart, registry, RUN_MONTHS)
    correction_path = find_export(spark, data_dir, CORRECTED_LEDGER)
    return restatement.restate_ledger(run, registry, correction_path, months)


def reload_preview(
    spark: SparkSession, data_dir: str, months: Sequence[date] = CORRECTED_MONTHS
) -> DataFrame:
    """Preview the changes `month_reload` would make, to catch a bad export before it is applied."""
    paths = (
        find_export(spark, data_dir, name) for name in (LEDGER.name, CORRECTED_LEDGER)
    )
    export_dfs = (
        filter_to_months(read_export(spark, LEDGER, path), months) for path in paths
    )
    return diff_ledgers(*map(clean_ledger, export_dfs))


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages due each run month, given the schedule and the book's data and models."""
    training_dates = [
        model.training_date for model in inputs.load_linear_models(spark, data_dir)
    ]
    schedule_flags = (
        {
            MONTH: month,
            "build_labels": DEFAULT_SCHEDULE.has_labels(month),
            "retrain": DEFAULT_SCHEDULE.retrains(month),
            "model_date": get_active_training_date(training_dates, month),
        }
        for month in RUN_MONTHS
    )
    calendar = monthly_totals(
        create_local_df(spark, schedule_flags, SCHEDULE_FLAGS_SCHEMA),
        to_measures(inputs.book_features(spark, data_dir), "n_feature_rows"),
        to_measures(inputs.book_labels(spark, data_dir), "n_labels"),
        to_measures(inputs.book_scores(spark, data_dir), "n_scores"),
    )
    labels_due = col("build_labels")
    has_model = col("model_date").isNotNull()
    return calendar.select(
        MONTH,
        "n_feature_rows",
        "n_labels",
        "n_scores",
        "build_labels",
        "retrain",
        "model_date",
        (labels_due & has_model & (col("n_feature_rows") > 0)).alias("run_scoring"),
        (labels_due & (col("n_scores") > 0)).alias("run_monitoring"),
    )
