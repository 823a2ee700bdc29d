"""Batch-score monthly feature store partitions into the predictions table."""

from collections.abc import Sequence
from datetime import date

from lendwatch.frames import rebalance_by_month, get_distinct_months
from lendwatch.models.scoring import Registry, get_active_training_date
from lendwatch.sources.monthly import MonthlyTable

NO_MODEL = "no_model"
EMPTY = "empty"
SCORED = "scored"


def score_months(
    months: Sequence[date],
    features: MonthlyTable,
    registry: Registry,
    predictions: MonthlyTable,
) -> dict[date, str]:
    """Score each month with its currently active model and overwrite its predictions.

    Returns the status of each month. A month with no model or no rows is skipped and keeps any
    existing predictions. If a month has a model but its features were never built, nothing is
    written and `MonthNotBuiltError` is raised. No other month is read or modified.
    """
    training_dates = registry.training_dates()
    months_with_model = [
        month for month in months if get_active_training_date(training_dates, month)
    ]
    features_df = features.read_built(months_with_model)
    months_with_rows = get_distinct_months(features_df)
    if months_with_rows:
        predictions.upsert(
            rebalance_by_month(registry.predict(features_df, months_with_rows))
        )
    statuses = dict.fromkeys(months, NO_MODEL) | dict.fromkeys(months_with_model, EMPTY)
    return statuses | dict.fromkeys(months_with_rows, SCORED)


def score_month(
    month: date, features: MonthlyTable, registry: Registry, predictions: MonthlyTable
) -> str:
    """Run `score_months` for a single month and return its status."""
    return score_months([month], features, registry, predictions)[month]
