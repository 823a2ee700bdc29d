"""A Spark ML estimator for ridge logistic regression on unscaled features, using Newton's method.

Spark's `LogisticRegression` needs hundreds of passes on unscaled features, and stops well short of
the optimum when a few have extreme outliers. With a few dozen features the exact Hessian is cheap
to aggregate. It makes the solver insensitive to feature scale, usually converging within ten passes.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from lendwatch.functions.numeric import linear_margin, sigmoid
from lendwatch.operators.design import DesignMatrix

logger = logging.getLogger(__name__)

# Convergence threshold: stop after a step whose expected loss reduction is below this.
TOLERANCE = 1e-12

# Relative tolerance for floating-point error when comparing summed losses.
_LOSS_NOISE = 1e-12


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds `probability`, a vector of the class probabilities for labels 0 and 1."""

    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "log-odds per unit of feature",
        TypeConverters.toListFloat,
    )
    intercept = Param(
        Params._dummy(),
        "intercept",
        "log-odds when all features are 0",
        TypeConverters.toFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = map(self.getOrDefault, (self.coefficients, self.intercept))
        probability = sigmoid(linear_margin(vector_to_array("features"), *weights))
        class_probs = array_to_vector(array(1 - col("probability"), col("probability")))
        return dataset.withColumn("probability", probability).withColumn(
            "probability", class_probs
        )


class NewtonLogisticRegression(Estimator, HasMaxIter):
    """Minimises summed log loss plus half the squared L2 norm of the coefficients.

    The intercept is not regularised. Requires a `features` vector and a `label` with both classes.
    """

    def __init__(self, max_iter: int) -> None:
        super().__init__()
        self._set(maxIter=max_iter)

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        df = dataset.select(
            "label", vector_to_array("features").alias("features")
        ).persist()
        try:
            design = DesignMatrix(df, len(df.first().features))
            weights = _minimise_newton(design, self.getMaxIter())
        finally:
            df.unpersist()
        intercept = weights[0] - weights[1:] @ design.origin
        return LogisticModel()._set(coefficients=weights[1:], intercept=intercept)


class _Objective(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    def newton_step(self) -> np.ndarray:
        scale = np.sqrt(self.curvature.diagonal())
        scaled_hessian = self.curvature / np.outer(scale, scale)
        return (
            -np.linalg.lstsq(scaled_hessian, self.gradient / scale, rcond=None)[0]
            / scale
        )


def _minimise_newton(design: DesignMatrix, max_iter: int) -> np.ndarray:
    """Run Newton's method from zero, halving and retrying any step that would increase the loss."""
    weights = np.zeros(design.width)
    current = _evaluate_objective(design, weights)
    if not np.isfinite(current.curvature).all():
        raise ValueError("a logistic regression needs finite features")
    step = current.newton_step()
    for _ in range(max_iter):
        if -current.gradient @ step < TOLERANCE:
            return weights + step
        trial = _evaluate_objective(design, weights + step)
        if trial.loss <= current.loss * (1 + _LOSS_NOISE):
            weights = weights + step
            current = trial
            step = trial.newton_step()
        else:
            step = step / 2
    logger.warning(
        "the logistic regression has not converged after %d passes", max_iter
    )
    return weights


def _evaluate_objective(design: DesignMatrix, weights: np.ndarray) -> _Objective:
    """Compute the regularised loss, gradient and Hessian in one pass over the data."""

    def evaluate_batch(block: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        sign = 1 - 2 * batch["label"].to_numpy()
        error_logits = sign * (block @ weights)
        losses = np.logaddexp(0, error_logits)
        errors = np.exp(error_logits - losses)
        variances = np.exp(error_logits - 2 * losses)
        gradient = block.T @ (sign * errors)
        hessian = (block.T * variances) @ block
        return np.concatenate([[losses.sum()], gradient, hessian.ravel()])

    width = design.width
    loss, gradient, hessian = np.split(
        design.total(evaluate_batch, 1 + width + width**2), [1, 1 + width]
    )
    penalty = np.diag([0.0] + [1.0] * (width - 1))
    return _Objective(
        loss.item() + weights @ penalty @ weights / 2,
        gradient + penalty @ weights,
        hessian.reshape(width, width) + penalty,
    )
