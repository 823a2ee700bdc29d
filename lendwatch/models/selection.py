"""Feature selection by variance threshold, then correlation, then random forest importance.

Passes over the data run as Spark jobs. Only the aggregates, a few numbers per feature or feature
pair, are processed on the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col, when

from lendwatch.models.classifiers import DEFAULT_TRAINING_CONFIG, TrainingConfig
from lendwatch.models.dataset import Examples
from lendwatch.operators.moments import Moments, feature_moments

CORRELATION_DECIMALS = 6

# Rounding to this precision removes floating-point noise from a variance exactly at the threshold.
VARIANCE_DECIMALS = 14

LOW_VARIANCE = "low_variance"
CORRELATED = "correlated"
PASSED = "passed"


@dataclass(frozen=True)
class Redundancy:
    """A feature's highest absolute correlation with an earlier feature, and whether it is kept."""

    feature: str
    closest_feature: str | None
    max_correlation: float | None
    kept: bool


@dataclass(frozen=True)
class SelectionResult:
    """Feature selection results. `importances` and `selected` are sorted by descending importance."""

    screening: Mapping[str, str]
    importances: Mapping[str, float]
    selected: tuple[str, ...]


def passes_variance_threshold(
    variances: np.ndarray, recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> np.ndarray:
    """Return a boolean mask of the features whose variance exceeds `recipe.min_variance`."""
    return variances.round(VARIANCE_DECIMALS) > recipe.min_variance


def compute_redundancies(
    moments: Moments,
    names: Sequence[str],
    recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> list[Redundancy]:
    """Apply the correlation filter to each feature that passes the variance threshold.

    Each feature is compared with all earlier candidates, including dropped ones, so only the first
    in a chain of correlated features is kept.
    """
    candidates = np.flatnonzero(passes_variance_threshold(moments.variances, recipe))
    abs_correlations = np.abs(moments.correlations[np.ix_(candidates, candidates)])
    features = [names[position] for position in candidates]
    redundancies = [Redundancy(name, None, None, kept=True) for name in features[:1]]
    for index in range(1, len(features)):
        prior_correlations = abs_correlations[index, :index]
        rounded = prior_correlations.round(CORRELATION_DECIMALS)
        within_threshold = bool(prior_correlations.max() <= recipe.max_correlation)
        closest = features[rounded.argmax()]
        redundancies.append(
            Redundancy(features[index], closest, float(rounded.max()), within_threshold)
        )
    return redundancies


def forest_importances(
    examples: Examples, balanced: bool, recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> dict[str, float]:
    """Return impurity-based feature importances from a small random forest, in descending order.

    Ties go to the earlier feature. If `balanced`, both classes get the same total weight. The
    result is empty if there are no features or either class is missing.
    """
    if not (examples.has_both_classes and examples.names):
        return {}
    forest = RandomForestClassifier(
        numTrees=recipe.ranking_trees,
        maxDepth=recipe.ranking_depth,
        featureSubsetStrategy="sqrt",
        seed=recipe.seed,
        # Avoid re-traversing every tree from the root for each row at each level.
        cacheNodeIds=True,
    )
    df = examples.vectors()
    if balanced:
        class_size = when(col("label") == 1, examples.n_positive).otherwise(
            examples.n_negative
        )
        df = df.withColumn("weight", examples.size / 2 / class_size)
        forest.setWeightCol("weight")
    importances = forest.fit(df).featureImportances.toArray().tolist()
    return dict(sorted(zip(examples.names, importances), key=lambda item: -item[1]))


def select_features(
    train: Examples, recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> SelectionResult:
    """Select features on the training set. Apply the result to other data with `Examples.only`."""
    screening = dict.fromkeys(train.names, LOW_VARIANCE)
    moments = feature_moments(train.rows, len(train.names))
    for redundancy in compute_redundancies(moments, train.names, recipe):
        screening[redundancy.feature] = PASSED if redundancy.kept else CORRELATED
    candidates = [name for name, status in screening.items() if status == PASSED]
    importances = forest_importances(
        train.only(candidates), balanced=True, recipe=recipe
    )
    return SelectionResult(
        screening, importances, tuple(importances)[: recipe.max_features]
    )
