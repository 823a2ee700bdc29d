"""The training job: select features, fit the candidates, compare them and save the best."""

import logging
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from lendwatch import schema
from lendwatch.frames import create_local_df
from lendwatch.models.bank import ModelRegistry
from lendwatch.models.classifiers import (
    CANDIDATES,
    DEFAULT_TRAINING_CONFIG,
    Classifier,
    TrainingConfig,
    fit_classifier,
)
from lendwatch.models.dataset import (
    EmptyWindowError,
    train_holdout_split,
    select_training_window,
)
from lendwatch.models.selection import select_features
from lendwatch.operators.performance import CONFUSION_CELLS
from lendwatch.session import map_concurrently

logger = logging.getLogger(__name__)

COMPARISON_SCHEMA = schema.struct(
    model_name=schema.STRING,
    n_train=schema.LONG,
    n_test=schema.LONG,
    n_features=schema.INT,
    **dict.fromkeys(CONFUSION_CELLS, schema.LONG),
    **dict.fromkeys(schema.QUALITY_METRICS, schema.DOUBLE),
    is_best=schema.BOOLEAN,
)


def train_and_save(
    registry: ModelRegistry,
    features: DataFrame,
    labels: DataFrame,
    start_date: date,
    training_date: date,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train on a window, save the candidate with the best holdout AUC and return the comparison.

    The latest 20% of labelled rows are held out from both feature selection and fitting.
    Raises `EmptyWindowError` if the window has no features or no labels. If either split lacks a
    class, or all features are constant, nothing is saved and the comparison is empty.
    """
    window = select_training_window(features, labels, start_date, training_date)
    train, holdout = train_holdout_split(*window, config.fit_partitions)
    is_trainable = train.has_both_classes and holdout.has_both_classes
    selection = select_features(train, config) if is_trainable else None
    if selection is None or not selection.selected:
        logger.warning(
            "no model for %s: a class is missing or no feature varies", training_date
        )
        return create_local_df(registry.spark, [], COMPARISON_SCHEMA)

    def fit_and_evaluate(name: str) -> tuple[Classifier, dict[str, float]]:
        classifier = fit_classifier(name, train.only(selection.selected), config)
        return classifier, classifier.measure(holdout)

    results = map_concurrently(registry.spark, fit_and_evaluate, CANDIDATES)
    best_model, best_metrics = max(results, key=lambda result: result[1]["auc"])
    registry.save(training_date, best_model, best_metrics, selection.importances)
    logger.info(
        "saved %s for %s with an AUC of %s",
        best_model.name,
        training_date,
        best_metrics["auc"],
    )
    sizes = {
        "n_train": train.size,
        "n_test": holdout.size,
        "n_features": len(selection.selected),
    }
    rows = (
        {
            "model_name": classifier.name,
            **sizes,
            **metrics,
            "is_best": classifier is best_model,
        }
        for classifier, metrics in results
    )
    return create_local_df(registry.spark, rows, COMPARISON_SCHEMA)


def train_if_possible(
    registry: ModelRegistry,
    features: DataFrame,
    labels: DataFrame,
    start_date: date,
    training_date: date,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> bool:
    """Run `train_and_save` and return whether a model was saved.

    An empty window is logged and skipped, since scheduled runs may start before data arrives.
    """
    try:
        comparison_df = train_and_save(
            registry, features, labels, start_date, training_date, config
        )
    except EmptyWindowError as exc:
        logger.info("no model for %s: %s", training_date, exc)
        return False
    return not comparison_df.isEmpty()


def retrain_for_dates(
    registry: ModelRegistry,
    load_as_of: Callable[[date], tuple[DataFrame, DataFrame]],
    start_date: date,
    training_dates: Iterable[date],
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> None:
    """Train for several dates concurrently. `load_as_of` returns a date's features and labels."""

    def train(training_date: date) -> None:
        train_if_possible(
            registry, *load_as_of(training_date), start_date, training_date, config
        )

    map_concurrently(registry.spark, train, training_dates)
