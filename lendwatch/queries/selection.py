"""Feature selection queries for a loan book: the individual steps and the full pipeline."""

from dataclasses import asdict
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lendwatch.frames import create_local_df
from lendwatch.functions.numeric import column_array
from lendwatch.models import selection
from lendwatch.models.classifiers import DEFAULT_TRAINING_CONFIG
from lendwatch.operators.matrix import get_feature_names
from lendwatch.operators.moments import Moments, feature_moments, feature_variances
from lendwatch.queries.inputs import LAST_TRAINING_DATE, book_features, get_output_mart
from lendwatch.queries.training import load_last_training_split
from lendwatch.schema import BOOLEAN, DOUBLE, INT, STRING, TRAINING_DATE, struct

VARIANCES_SCHEMA = struct(
    feature=STRING, column_position=INT, variance=DOUBLE, kept=BOOLEAN
)
CORRELATIONS_SCHEMA = struct(feature_a=STRING, feature_b=STRING, correlation=DOUBLE)
REDUNDANCIES_SCHEMA = struct(
    feature=STRING, closest_feature=STRING, max_correlation=DOUBLE, kept=BOOLEAN
)
IMPORTANCES_SCHEMA = struct(feature=STRING, importance=DOUBLE, rank=INT, kept=BOOLEAN)
SELECTION_SCHEMA = struct(
    feature=STRING, screening=STRING, importance=DOUBLE, selected=BOOLEAN
)


def _compute_moments(
    spark: SparkSession, data_dir: str
) -> tuple[Moments, tuple[str, ...]]:
    features = book_features(spark, data_dir)
    names = get_feature_names(features)
    matrix_df = features.select(column_array(names, names).alias("features"))
    return feature_moments(matrix_df, len(names)), names


def select_low_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's variance and whether it passes the variance threshold.

    The unscaled variance must exceed 0.01, which mainly removes rare indicators.
    """
    features = book_features(spark, data_dir)
    names = get_feature_names(features)
    variance_by_position = dict(feature_variances(features).collect())
    variances = [variance_by_position.get(position) for position in range(len(names))]
    keep_mask = selection.passes_variance_threshold(np.array(variances, dtype=float))
    records = (
        {
            "feature": name,
            "column_position": i + 1,
            "variance": variances[i],
            "kept": keep_mask[i],
        }
        for i, name in enumerate(names)
    )
    return create_local_df(spark, records, VARIANCES_SCHEMA)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each feature pair, or null if either one is constant."""
    moments, names = _compute_moments(spark, data_dir)
    matrix = moments.correlations.round(selection.CORRELATION_DECIMALS)
    nullable_matrix = np.where(np.isnan(matrix), None, matrix)
    pairs = (
        {
            "feature_a": names[i],
            "feature_b": names[j],
            "correlation": nullable_matrix[i, j],
        }
        for i, j in combinations(range(len(names)), 2)
    )
    return create_local_df(spark, pairs, CORRELATIONS_SCHEMA)


def select_uncorrelated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each varying feature with its most correlated preceding feature and a `kept` flag.

    A feature is dropped as redundant if its absolute correlation with any preceding feature
    exceeds 0.85.
    """
    redundancies = selection.compute_redundancies(*_compute_moments(spark, data_dir))
    return create_local_df(spark, map(asdict, redundancies), REDUNDANCIES_SCHEMA)


def select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features with a class-balanced forest on the training set and flag the top 40."""
    train, _ = load_last_training_split(spark, data_dir)
    importances = selection.forest_importances(train, balanced=True)
    limit = DEFAULT_TRAINING_CONFIG.max_features
    records = (
        {
            "feature": name,
            "importance": importances[name],
            "rank": rank,
            "kept": rank <= limit,
        }
        for rank, name in enumerate(importances, start=1)
    )
    return create_local_df(spark, records, IMPORTANCES_SCHEMA)


def select_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select features on the training set only, save their names and return per-feature results."""
    train, _ = load_last_training_split(spark, data_dir)
    if not train.has_both_classes:
        return create_local_df(spark, [], SELECTION_SCHEMA)
    result = selection.select_features(train)
    table = get_output_mart(spark, out_dir).selected_features
    entry = {TRAINING_DATE: LAST_TRAINING_DATE, "feature_cols": result.selected}
    table.replace(create_local_df(spark, [entry], table.schema), [LAST_TRAINING_DATE])
    records = (
        {
            "feature": name,
            "screening": screening,
            "importance": result.importances.get(name),
            "selected": name in result.selected,
        }
        for name, screening in result.screening.items()
    )
    return create_local_df(spark, records, SELECTION_SCHEMA)
