"""Compute feature variances and correlations in a single pass."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import var_samp

from lendwatch.operators.design import DesignMatrix
from lendwatch.operators.matrix import feature_cells


@dataclass(frozen=True)
class Moments:
    """Row count and scatter matrix (sums of centered cross-products) of the features."""

    n_rows: int
    scatter: np.ndarray

    @property
    def variances(self) -> np.ndarray:
        """Sample variances; exactly 0 for a constant feature and NaN with fewer than two rows."""
        return self.scatter.diagonal() / (
            self.n_rows - 1 if self.n_rows > 1 else np.nan
        )

    @property
    def correlations(self) -> np.ndarray:
        """Pearson correlation matrix; NaN where either feature is constant."""
        sum_squares = self.scatter.diagonal()
        norms = np.sqrt(np.where(sum_squares > 0, sum_squares, np.nan))
        return (self.scatter / np.outer(norms, norms)).clip(-1, 1)


def feature_moments(df: DataFrame, n_features: int) -> Moments:
    """Compute the moments of the `features` array column, treating null and NaN entries as 0."""
    design = DesignMatrix(df.select("features"), n_features)
    flat_gram = design.total(
        lambda block, _: (block.T @ block).ravel(), design.width**2
    )
    gram = flat_gram.reshape(design.width, design.width)
    n_rows, sums = int(gram[0, 0]), gram[0, 1:]
    return Moments(n_rows, gram[1:, 1:] - np.outer(sums, sums) / max(n_rows, 1))


def feature_variances(features: DataFrame) -> DataFrame:
    """Return each feature's `position` and sample `variance` without computing cross-products."""
    return (
        feature_cells(features)
        .groupBy("position")
        .agg(var_samp("value").alias("variance"))
    )
