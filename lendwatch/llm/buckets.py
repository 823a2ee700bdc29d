"""Skew-tolerant pairwise comparison of rows that share a hash bucket.

An entry is a row with a `bucket` and two flags: `indexed` marks the build side of the join, and
`probing` marks the probe side. Entries are compared within tiles. A normal bucket is one tile. A
skewed bucket is split into a grid of tiles, each pairing one slice of probing entries with one
slice of indexed entries, so every pair is still compared exactly once. Pairs are only generated
within a task, in bounded batches.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lendwatch.frames import broadcast_if_small
from lendwatch.llm.arrays import sizes_to_offsets, concat_ranges, iter_batch_slices

ROWS_PER_SLICE = 2_048
COUNTED_ROWS_PER_SLICE = 32
PAIRS_PER_BATCH = 2**18


class TileBatch:
    """A batch of entries that is sorted by tile and contains only complete tiles."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        keys = self.values("tile")
        self.tile = np.cumsum(np.concatenate(([False], keys[1:] != keys[:-1])))
        self.probing = np.flatnonzero(self.values("probing"))
        self.indexed = np.flatnonzero(self.values("indexed"))
        self.n_probing = np.bincount(
            self.tile[self.probing], minlength=self.tile[-1] + 1
        )
        self.n_indexed = np.bincount(
            self.tile[self.indexed], minlength=self.tile[-1] + 1
        )

    def values(self, col_name: str) -> np.ndarray:
        """Return a column as a NumPy array."""
        return self.rows[col_name].to_numpy(zero_copy_only=False)

    def accompanied(self) -> np.ndarray:
        """Return the row indices of entries whose tile has at least one candidate pair."""
        has_pair = (
            (self.n_probing > 0) & (self.n_indexed > 0) & (np.bincount(self.tile) > 1)
        )
        return np.flatnonzero(has_pair[self.tile])

    def sides(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (probing, indexed) row indices for each tile that has both sides."""
        left = sizes_to_offsets(self.n_probing)
        right = sizes_to_offsets(self.n_indexed)
        for i in np.flatnonzero(self.n_probing * self.n_indexed):
            yield self.probing[left[i] : left[i + 1]], self.indexed[
                right[i] : right[i + 1]
            ]

    def pairs(self, id_col: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probing, indexed) row indices that share a tile but not `id_col`."""
        tile = self.tile[self.probing]
        ids = self.values(id_col)
        starts = sizes_to_offsets(self.n_indexed)[tile]
        sizes = self.n_indexed[tile]
        for batch_slice in iter_batch_slices(sizes, PAIRS_PER_BATCH):
            left = np.repeat(self.probing[batch_slice], sizes[batch_slice])
            right = self.indexed[concat_ranges(starts[batch_slice], sizes[batch_slice])]
            is_distinct = ids[left] != ids[right]
            yield left[is_distinct], right[is_distinct]


def mark_for_self_join(entries: DataFrame) -> DataFrame:
    """Mark every entry as both probing and indexed."""
    return entries.withColumns({"probing": lit(True), "indexed": lit(True)})


def map_tiles(
    entries: DataFrame,
    compare: Callable[[TileBatch], Iterable[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Partition entries by `tile` and apply `compare` to each batch of complete tiles."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_tiles(batches):
            yield from compare(TileBatch(rows))

    # An explicit count stops AQE from coalescing partitions that are small but compute-heavy.
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = entries.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    return partitioned_df.mapInArrow(compare_partition, returns)


def assign_tiles(
    entries: DataFrame, id_col: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Replace `bucket` with `tile`, replicating entries of skewed buckets across their grids.

    `id_col` identifies an entry within its bucket. Its hash is the salt that selects the slice,
    so the assignment is deterministic across task retries.
    """
    skewed_df = find_skewed_buckets(entries, id_col, rows_per_slice)
    if skewed_df.isEmpty():
        return entries.withColumnRenamed("bucket", "tile")

    bucket = col("bucket")
    probing_slices = col("probing_slices")
    indexed_slices = col("indexed_slices")
    # Replicas with `copy` >= 0 each probe one indexed slice; negative ones form the indexed side.
    first = when(col("indexed"), -probing_slices).otherwise(0)
    last = when(col("probing"), indexed_slices - 1).otherwise(-1)
    replicated_df = entries.join(skewed_df, "bucket", "left").withColumn(
        "copy", explode_outer(when(first <= last, sequence(first, last)))
    )
    replica, salt = col("copy"), F.hash(id_col)
    tile = (
        when(replica >= 0, xxhash64(bucket, pmod(salt, probing_slices), replica))
        .when(replica < 0, xxhash64(bucket, -replica - 1, pmod(salt, indexed_slices)))
        .otherwise(bucket)
    )
    return replicated_df.select(
        *entries.drop("bucket", "probing", "indexed").columns,
        tile.alias("tile"),
        coalesce(replica >= 0, col("probing")).alias("probing"),
        coalesce(replica < 0, col("indexed")).alias("indexed"),
    )


def find_skewed_buckets(
    entries: DataFrame, id_col: str, rows_per_slice: int
) -> DataFrame:
    """Return buckets that need more than one tile, with `probing_slices` and `indexed_slices`.

    Sizes are estimated from a sample. They affect tile assignment, never which pairs are compared.
    """
    sample_interval = max(1, rows_per_slice // COUNTED_ROWS_PER_SLICE)
    slice_counts = (
        greatest(ceil(count_if(side) * sample_interval / rows_per_slice), lit(1))
        .cast("int")
        .alias(f"{side}_slices")
        for side in ("probing", "indexed")
    )
    counts_df = (
        entries.filter(pmod(xxhash64(id_col), sample_interval) == 0)
        .groupBy("bucket")
        .agg(*slice_counts)
    )
    return broadcast_if_small(
        counts_df.filter("probing_slices > 1 OR indexed_slices > 1")
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(keys, keys[-1]))
        if last_tile_start or (pending and pending[0]["tile"][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)
