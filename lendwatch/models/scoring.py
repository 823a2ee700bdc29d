"""Scoring helpers shared by all model types: active model lookup and output formatting."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lendwatch.functions.numeric import reported
from lendwatch.schema import CUSTOMER, LOAN, MODEL_KEY, MONTH


class NoModelError(LookupError):
    """Raised when no saved model is available."""


class Registry(Protocol):
    """Interface for a model registry, where each model becomes active on its training date."""

    def training_dates(self) -> list[date]:
        """Return the training date of each model."""

    def predict(self, features: DataFrame, months: Sequence[date]) -> DataFrame:
        """Score each of `months` with its active model, skipping months that have none."""


def active_model_conditions(training_dates: Iterable[date]) -> dict[date, Column]:
    """Map each training date to a predicate matching the months in which its model is active.

    A model is active from its training date until the next one, so adding a later model never
    changes the scores of earlier months.
    """
    start_dates = sorted(training_dates)
    month = col(MONTH)
    conditions = {start: month >= start for start in start_dates}
    for start, end in zip(start_dates, start_dates[1:]):
        conditions[start] &= month < end
    return conditions


def get_active_training_date(
    training_dates: Iterable[date], month: date
) -> date | None:
    """Return the latest training date on or before `month`, or None if there is none."""
    return max((start for start in training_dates if start <= month), default=None)


def get_id_columns(features: DataFrame) -> list[str]:
    """Return the identifier columns present in `features`. The loan ID is optional."""
    return [name for name in (CUSTOMER, LOAN, MONTH) if name in features.columns]


def format_predictions(scored: DataFrame) -> DataFrame:
    """Project scored rows to the published predictions schema."""
    probability = reported(col("probability")).alias("probability")
    return scored.select(*get_id_columns(scored), "prediction", probability, *MODEL_KEY)
