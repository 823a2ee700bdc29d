"""Model registry: model artifacts versioned by training date, and a table of their metadata."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from lendwatch import schema
from lendwatch.frames import collect_small, filter_months, create_local_df, union_all
from lendwatch.models.classifiers import CANDIDATES, Classifier
from lendwatch.models.scoring import (
    NoModelError,
    format_predictions,
    get_id_columns,
    get_active_training_date,
)
from lendwatch.schema import TRAINING_DATE
from lendwatch.session import map_concurrently
from lendwatch.sources.monthly import MonthlyTable

RECORDED_IMPORTANCES = 10


@dataclass(frozen=True)
class SavedModel:
    """A classifier loaded from the model registry."""

    training_date: date
    classifier: Classifier

    def predict(self, features: DataFrame) -> DataFrame:
        """Score every feature row and add this model's name and training date."""
        scored = self.classifier.score_table(features, *get_id_columns(features))
        name = lit(self.classifier.name)
        training_date = lit(self.training_date)
        model_metadata = {"model_name": name, TRAINING_DATE: training_date}
        return format_predictions(scored.withColumns(model_metadata))


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of the models saved under one folder."""

    spark: SparkSession
    folder: str

    @property
    def registry(self) -> MonthlyTable:
        """One row per training date: the selected model's name, features, metrics and path."""
        root = f"{self.folder}/registry"
        return MonthlyTable(
            self.spark, root, schema.MODEL_REGISTRY, date_column=TRAINING_DATE
        )

    def save(
        self,
        training_date: date,
        classifier: Classifier,
        metrics: Mapping[str, float],
        importances: Mapping[str, float],
    ) -> None:
        """Save and register `classifier` for a training date. Other dates are unaffected.

        The model is written to a new folder before it is registered, so a failed save leaves any
        previous model for that date active. `importances` must be in descending order.
        """
        artifact = f"artifacts/{training_date.isoformat()}/{uuid.uuid4().hex}"
        classifier.model.write().session(self.spark).save(f"{self.folder}/{artifact}")
        entry = {
            TRAINING_DATE: training_date,
            "model_name": classifier.name,
            "n_features": len(classifier.feature_cols),
            "feature_cols": classifier.feature_cols,
            "top_importances": list(islice(importances.items(), RECORDED_IMPORTANCES)),
            "metrics": {name: metrics[name] for name in schema.QUALITY_METRICS},
            "saved_at": datetime.now(UTC),
            "artifact": artifact,
        }
        entries = create_local_df(self.spark, [entry], schema.MODEL_REGISTRY)
        self.registry.replace(entries, [training_date])

    def training_dates(self) -> list[date]:
        """Return the training dates of the registered models, oldest first."""
        return sorted(self._entries())

    def latest(self, as_of: date = date.max) -> SavedModel:
        """Load the latest model trained on or before `as_of`."""
        entries = self._entries()
        training_date = get_active_training_date(entries, as_of)
        if training_date is None:
            raise NoModelError(f"{self.folder} holds no model trained by {as_of}")
        return self._load(entries[training_date])

    def predict(self, features: DataFrame, months: Sequence[date]) -> DataFrame:
        """Score each of `months` with its active model, skipping months that have none."""
        entries = self._entries()
        model_dates = {
            month: get_active_training_date(entries, month) for month in months
        }

        def predict_with_model(training_date: date) -> DataFrame:
            active_months = [
                month for month in months if model_dates[month] == training_date
            ]
            return self._load(entries[training_date]).predict(
                filter_months(features, active_months)
            )

        predictions = map_concurrently(
            self.spark, predict_with_model, set(model_dates.values()) - {None}
        )
        return (
            union_all(predictions)
            if predictions
            else create_local_df(self.spark, [], schema.PREDICTIONS)
        )

    def _entries(self) -> dict[date, Row]:
        rows = collect_small(self.registry.read(), "saved models")
        return {row.training_date: row for row in rows}

    def _load(self, entry: Row) -> SavedModel:
        reader = CANDIDATES[entry.model_name].model_class.read().session(self.spark)
        model = reader.load(f"{self.folder}/{entry.artifact}")
        classifier = Classifier(entry.model_name, tuple(entry.feature_cols), model)
        return SavedModel(entry.training_date, classifier)
