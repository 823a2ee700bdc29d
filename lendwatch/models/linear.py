"""Scoring with linear models stored as rows of coefficients.

Each model compiles to one column expression, so scoring needs no join or shuffle, reads only the
columns that the models use, and works on both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline_outer,
    isnan,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
)

from lendwatch.frames import collect_small, filter_months
from lendwatch.functions.numeric import (
    column_array,
    linear_margin,
    reported,
    sigmoid,
    zero_filled,
)
from lendwatch.models.scoring import (
    NoModelError,
    format_predictions,
    get_id_columns,
    active_model_conditions,
)
from lendwatch.operators.matrix import get_feature_names
from lendwatch.operators.performance import (
    count_outcomes,
    compute_metrics,
    with_earliest_label,
)
from lendwatch.schema import APPLICATION_KEY, MONTH, TRAINING_DATE

_PREDICTION_TYPE = "struct<margin: double, model_name: string, training_date: date>"


@dataclass(frozen=True)
class LinearModel:
    """A linear model of the log-odds of default: an intercept and one coefficient per feature."""

    training_date: date
    model_name: str
    feature_cols: Sequence[str]
    coefficients: Sequence[float]
    intercept: float

    def verdict(self, features: DataFrame) -> Column:
        """Build a struct of `margin` (log-odds), model name and date. Missing features are 0."""
        inputs = column_array(self.feature_cols, get_feature_names(features))
        margin = linear_margin(inputs, self.coefficients, self.intercept)
        model_metadata = lit(self.model_name), lit(self.training_date)
        return struct(margin, *model_metadata).cast(_PREDICTION_TYPE)


@dataclass(frozen=True)
class LinearModelRegistry:
    """A registry of linear models, interchangeable with `ModelRegistry` for scoring."""

    models: Sequence[LinearModel]

    def training_dates(self) -> list[date]:
        """Return the training date of each model."""
        return [model.training_date for model in self.models]

    def predict(self, features: DataFrame, months: Sequence[date]) -> DataFrame:
        """Score each of `months` with its active model, skipping months that have none."""
        return score_with_active_model(filter_months(features, months), self.models)


def linear_models(models_df: DataFrame) -> list[LinearModel]:
    """Load the models from a table of coefficients, oldest first."""
    names = [field.name for field in fields(LinearModel)]
    rows = collect_small(models_df.select(names), "saved models")
    return sorted(
        (LinearModel(*row) for row in rows), key=lambda model: model.training_date
    )


def get_latest_model(models: Sequence[LinearModel]) -> LinearModel:
    """Return the model with the latest training date, regardless of when it was saved."""
    if not models:
        raise NoModelError("the model bank is empty")
    return max(models, key=lambda model: model.training_date)


def align_inputs(features: DataFrame, model: LinearModel) -> DataFrame:
    """Assemble each row's features in model order, zero-filling and counting missing values."""
    inputs = column_array(model.feature_cols, get_feature_names(features))
    missing_values = F.filter(inputs, lambda value: value.isNull() | isnan(value))
    return features.select(
        *APPLICATION_KEY,
        lit(model.training_date).alias(TRAINING_DATE),
        transform(inputs, zero_filled).alias("features"),
        size(missing_values).alias("n_filled"),
    )


def score_with_active_model(
    features: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """Score each row with its month's active model. Rows that predate all models are dropped."""
    conditions = active_model_conditions(model.training_date for model in models)
    predictions = (
        when(conditions[model.training_date], model.verdict(features))
        for model in models
    )
    prediction = coalesce(*predictions, lit(None).cast(_PREDICTION_TYPE))
    eligible = features.filter(col(MONTH) >= min(conditions, default=date.max))
    scored = eligible.select(*get_id_columns(features), prediction.alias("verdict"))
    return format_predictions(_with_probability(scored.select("*", "verdict.*")))


def compare_models(
    features: DataFrame, labels: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """Compute AUC on labelled rows per month and model, and flag each month's best model."""
    predictions = array(*(model.verdict(features) for model in models)).cast(
        f"array<{_PREDICTION_TYPE}>"
    )
    scored = features.select(*APPLICATION_KEY, predictions.alias("verdicts"))
    # With plain `inline`, Spark would score every row twice, first to check for an empty array.
    labelled = (
        with_earliest_label(scored, labels, how="inner")
        .select(MONTH, "label", inline_outer("verdicts"))
        .dropna(subset=TRAINING_DATE)
    )
    keys = [MONTH, TRAINING_DATE]
    metrics = compute_metrics(
        count_outcomes(_with_probability(labelled), keys), keys
    ).select(*keys, col("n_matched").alias("n_rows"), reported(col("auc")).alias("auc"))
    rank = row_number().over(
        Window.partitionBy(MONTH).orderBy(desc("auc"), TRAINING_DATE)
    )
    return metrics.withColumn("is_best", (rank == 1) & col("auc").isNotNull())


def _with_probability(df: DataFrame) -> DataFrame:
    margin = col("margin")
    is_default = (margin > 0).cast("int")
    return df.withColumns({"probability": sigmoid(margin), "prediction": is_default})
