"""Adverse action reason codes: the top feature contributions to a linear model's score."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from lendwatch.functions.names import string_array_literal
from lendwatch.functions.numeric import column_array, reported, sigmoid, zero_filled
from lendwatch.models.linear import LinearModel
from lendwatch.models.scoring import active_model_conditions
from lendwatch.operators.matrix import feature_cells, get_feature_names
from lendwatch.schema import APPLICATION_KEY, MONTH, TRAINING_DATE

DEFAULT_NUM_REASONS = 4

# Contributions at or below this are floating-point noise, e.g. from a constant feature.
MIN_CONTRIBUTION = 1e-9

_EXPLANATION_TYPE = (
    "struct<training_date: date, margin: double, "
    "top: array<struct<contribution: double, precedence: int, name: string>>>"
)


def score_with_reasons(
    features: DataFrame,
    models: Sequence[LinearModel],
    n_reasons: int = DEFAULT_NUM_REASONS,
) -> DataFrame:
    """Return each row's `probability`, `reasons` and `contributions` from its active model.

    A feature's contribution is coefficient * (value - mean as of the training date). Only features
    that increase risk are listed, by descending contribution, with ties broken by model feature
    order. The means require one aggregation; the scored rows are not shuffled.
    """
    conditions = active_model_conditions(model.training_date for model in models)
    explanations = (
        when(
            conditions[model.training_date],
            _build_explanation(features, model, means, n_reasons),
        )
        for model, means in zip(models, _training_feature_means(features, models))
    )
    explanation = coalesce(*explanations, lit(None).cast(_EXPLANATION_TYPE))
    eligible = features.filter(col(MONTH) >= min(conditions, default=None))
    explained = eligible.select(*APPLICATION_KEY, explanation.alias("found")).select(
        "*", "found.*"
    )
    return explained.select(
        *APPLICATION_KEY,
        TRAINING_DATE,
        reported(sigmoid(col("margin"))).alias("probability"),
        col("top.name").alias("reasons"),
        col("top.contribution").alias("contributions"),
    )


def _training_feature_means(
    features: DataFrame, models: Sequence[LinearModel]
) -> list[dict]:
    """Compute each model's feature means over any rows dated on or before its training date."""
    as_of_values = (
        when(col(MONTH) <= model.training_date, col("value")) for model in models
    )
    means = array(*map(avg, as_of_values))
    names = get_feature_names(features)
    grouped = feature_cells(features, MONTH).groupBy("position")
    feature_means = grouped.agg(means).collect()
    return [
        {names[position]: values[model_index] for position, values in feature_means}
        for model_index in range(len(models))
    ]


def _build_explanation(
    features: DataFrame,
    model: LinearModel,
    means: Mapping[str, float | None],
    n_reasons: int,
) -> Column:
    coefficients = np.array(model.coefficients, dtype=float)
    baselines = np.array(
        [means.get(name) or 0.0 for name in model.feature_cols], dtype=float
    )
    weights = lit(coefficients)
    weighted_baselines = lit(coefficients * baselines)
    names = string_array_literal(model.feature_cols)

    def build_reason(value: Column, index: Column) -> Column:
        contribution = weights[index] * zero_filled(value) - weighted_baselines[index]
        return struct(contribution.alias("contribution"), -index, names[index])

    reasons = transform(
        column_array(model.feature_cols, get_feature_names(features)), build_reason
    )
    adverse_reasons = F.filter(
        reasons, lambda reason: reason["contribution"] > MIN_CONTRIBUTION
    )
    top_reasons = F.slice(sort_array(adverse_reasons, asc=False), 1, n_reasons)
    margin = model.verdict(features)["margin"]
    return struct(lit(model.training_date), margin, top_reasons).cast(_EXPLANATION_TYPE)
