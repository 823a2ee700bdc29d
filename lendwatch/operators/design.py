"""Distributed sums of matrix products, used for correlations and regression.

Each task computes partial sums for its partition with NumPy, and Spark adds them element-wise.
Roughly one number per pair of features is shuffled and collected, regardless of the row count.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At this limit, the pairwise products take 200 MB in each task and on the driver.
MAX_FEATURES = 5_000

_ORIGIN_SAMPLE_ROWS = 101

# Maps a block of the design matrix and its source record batch to a flat array.
Term = Callable[[np.ndarray, pa.RecordBatch], np.ndarray]


class DesignMatrix:
    """An intercept column followed by the array column `features`, centred on `origin`.

    Null and NaN features are treated as 0. Any origin gives the same results in exact arithmetic.
    Taking it from the data avoids precision loss from large offsets, and makes constant features
    exactly 0.
    """

    def __init__(self, rows: DataFrame, n_features: int) -> None:
        if n_features > MAX_FEATURES:
            raise ValueError(
                f"expected at most {MAX_FEATURES:,} features, got {n_features:,}"
            )
        sample = [row.features for row in rows.take(_ORIGIN_SAMPLE_ROWS)] or [
            [0.0] * n_features
        ]
        ordered = np.sort(np.nan_to_num(np.array(sample, dtype=float)), axis=0)
        self.rows = rows
        self.origin = ordered[len(ordered) // 2]
        self.width = n_features + 1

    def total(self, term: Term, size: int) -> np.ndarray:
        """Sum `term`, which returns an array of length `size`, over all record batches.

        Pass a lambda or nested function. These are serialized by value, so this package does not
        need to be installed on the executors.
        """
        origin = self.origin

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for batch in batches:
                entries = batch["features"].flatten().to_numpy(zero_copy_only=False)
                values = np.where(np.isnan(entries), 0.0, entries).reshape(
                    len(batch), len(origin)
                )
                sums += term(
                    np.column_stack([np.ones(len(batch)), values - origin]), batch
                )
            yield pa.record_batch({"cell": np.arange(size), "part": sums})

        partial_sums = self.rows.mapInArrow(sum_partition, "cell long, part double")
        cell_totals = (
            partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
        )
        totals = np.zeros(size)
        totals[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
        return totals
