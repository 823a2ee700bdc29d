"""Training, scoring and evaluation of the three candidate classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as ml
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, lit

from lendwatch.functions.numeric import REPORTED_DECIMALS, zero_filled_array
from lendwatch.functions.policy import predicted_class
from lendwatch.models.dataset import Examples
from lendwatch.models.logistic import LogisticModel, NewtonLogisticRegression
from lendwatch.operators.performance import (
    CONFUSION_CELLS,
    confusion_counts,
    confusion_rates,
)
from lendwatch.schema import QUALITY_METRICS
from lendwatch.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and the three candidate classifiers.

    `fit_partitions` is the number of training partitions, derived from the row count by default.
    """

    seed: int = 42
    min_variance: float = 0.01
    max_correlation: float = 0.85
    max_features: int = 40
    ranking_trees: int = 50
    ranking_depth: int = 6
    logistic_iterations: int = 1_000
    forest_trees: int = 100
    forest_depth: int = 10
    boosting_rounds: int = 100
    boosting_depth: int = 3
    learning_rate: float = 0.1
    fit_partitions: int | None = None


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def _build_logistic_regression(recipe: TrainingConfig) -> Estimator:
    return NewtonLogisticRegression(recipe.logistic_iterations)


def _build_random_forest(recipe: TrainingConfig) -> Estimator:
    return ml.RandomForestClassifier(
        numTrees=recipe.forest_trees,
        maxDepth=recipe.forest_depth,
        featureSubsetStrategy="sqrt",
        seed=recipe.seed,
        # Avoid re-traversing every tree from the root for each row at each level.
        cacheNodeIds=True,
    )


def _build_gradient_boosting(recipe: TrainingConfig) -> Estimator:
    return ml.GBTClassifier(
        maxIter=recipe.boosting_rounds,
        maxDepth=recipe.boosting_depth,
        stepSize=recipe.learning_rate,
        seed=recipe.seed,
    )


@dataclass(frozen=True)
class Candidate:
    """An estimator factory and the model class used to load its saved models."""

    estimator: Callable[[TrainingConfig], Estimator]
    model_class: type


# In order of preference: ties in model selection go to the first candidate.
CANDIDATES = {
    "logistic_regression": Candidate(_build_logistic_regression, LogisticModel),
    "random_forest": Candidate(
        _build_random_forest, ml.RandomForestClassificationModel
    ),
    "gradient_boosting": Candidate(_build_gradient_boosting, ml.GBTClassificationModel),
}


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark ML model and its ordered feature names."""

    name: str
    feature_cols: tuple[str, ...]
    model: Model

    def score_examples(self, examples: Examples) -> DataFrame:
        """Score examples, replacing `features` with an unrounded `probability` and a `prediction`."""
        return self._score(examples.only(self.feature_cols).rows)

    def score_table(self, features: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Score a wide feature table, keeping `passthrough_cols`. Missing features default to 0."""
        inputs = zero_filled_array(self.feature_cols, features.columns)
        return self._score(features.select(*passthrough_cols, inputs.alias("features")))

    def measure(self, holdout: Examples) -> dict[str, float]:
        """Compute confusion counts and rounded metrics on a holdout set with both classes."""
        predictions = self.score_examples(holdout).select(
            "label", "probability", "prediction"
        )
        scored = materialize(predictions)
        # With numBins=0 the evaluator ranks every distinct score using a distributed sort.
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(scored)
        metrics = (
            scored.withColumn("n", lit(1))
            .agg(*confusion_counts())
            .withColumns({**confusion_rates(), "auc": lit(auc)})
        )
        rounded = (
            bround(name, REPORTED_DECIMALS).alias(name) for name in QUALITY_METRICS
        )
        return metrics.select(*CONFUSION_CELLS, *rounded).first().asDict()

    def _score(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(
            df.withColumn("features", array_to_vector("features"))
        )
        passthrough_cols = [name for name in df.columns if name != "features"]
        probability = vector_to_array("probability")[1].alias("probability")
        return scored.select(*passthrough_cols, probability).withColumn(
            "prediction", predicted_class(col("probability"))
        )


def fit_classifier(
    name: str, train: Examples, recipe: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> Classifier:
    """Fit one of the `CANDIDATES` on all features of the training set."""
    model = CANDIDATES[name].estimator(recipe).fit(train.vectors())
    # A random forest's training summary references the session, which Spark 4.1 cannot serialise
    # to executors once it has used an `Observation`. Copying the model drops the summary.
    return Classifier(name, train.names, model.copy())
