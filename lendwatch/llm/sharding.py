"""Weighted shard assignment using rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored by hashing its id with the record's key, and the record goes to the shard with
the highest score. Scores are independent of the other shards, so adding a shard only moves records
into it, and removing one only moves its own records. Uses only built-in Spark SQL functions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zip_with,
)

from lendwatch.functions.names import column
from lendwatch.llm.columns import unique_column_name
from lendwatch.sources.scratch import materialize

ShardSpec = int | Mapping[int, float]
"""A count of equally weighted shards numbered from 0, or a mapping of shard id to weight."""


def shard_for_key(key: Column, shards: ShardSpec, seed: int = 0) -> Column:
    """Return the shard id for a key, distributing keys in proportion to the shard weights.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is
    treated like any other key. Zero-weight shards get no keys, and ties go to the higher shard id.
    """
    weights = _get_shard_weights(shards)
    key_hash = xxhash64(lit(seed), key.cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2.0**52
        return struct((log(uniform) / weight).alias("bid"), shard.alias("shard"))

    scores = zip_with(lit(list(weights)), lit(list(weights.values())), score_shard)
    return array_max(scores)["shard"]


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    key_column: str = "doc_id",
    tiebreak_columns: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. Rows with
    the same key, including null, get the same shard and consecutive slots, ordered by
    `tiebreak_columns`. All rows and columns are preserved, except that existing `shard` and `slot`
    columns are overwritten regardless of their values. Empty input gives an empty result.

    Rows are range-partitioned, numbered within each partition, and offset by the row counts of the
    preceding partitions. No task has to hold a whole shard, and even rows with the same key can be
    spread across tasks.
    """
    key = column(key_column)
    shard_column = unique_column_name(df, "shard")
    partition_column = unique_column_name(df, "block")
    row_id_column = unique_column_name(df, "serial")
    offset_column = unique_column_name(df, "shift")
    sort_keys = [
        shard_column,
        xxhash64(key.cast("string"), lit(seed)),
        key,
        *map(column, tiebreak_columns),
    ]
    partitioned_df = materialize(
        df.withColumns(
            {
                shard_column: shard_for_key(key, shards, seed),
                partition_column: spark_partition_id(),
            }
        )
        .repartitionByRange(*sort_keys, partition_column)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                partition_column: spark_partition_id(),
                row_id_column: monotonically_increasing_id(),
            }
        )
    )
    preceding_window = (
        Window.partitionBy(shard_column)
        .orderBy(partition_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = partitioned_df.groupBy(shard_column, partition_column).agg(
        count("*").alias("n"), F.min(row_id_column).alias("first")
    )
    preceding_count = coalesce(F.sum("n").over(preceding_window), lit(0))
    # Safe to broadcast: ranges follow one global order, so the row count is below partitions + shards.
    offsets_df = broadcast(
        counts_df.select(
            shard_column,
            partition_column,
            (preceding_count - col("first")).alias(offset_column),
        )
    )
    assigned_df = partitioned_df.join(
        offsets_df, [shard_column, partition_column]
    ).withColumns(
        {"shard": col(shard_column), "slot": col(row_id_column) + col(offset_column)}
    )
    return assigned_df.drop(
        shard_column, partition_column, row_id_column, offset_column
    )


def find_moved_records(
    df: DataFrame,
    old_shards: ShardSpec,
    new_shards: ShardSpec,
    key_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows moved by resharding, with `from_shard` and `to_shard`. Needs no shuffle."""
    key = column(key_column)
    assignments = {
        "from_shard": shard_for_key(key, old_shards, seed),
        "to_shard": shard_for_key(key, new_shards, seed),
    }
    return df.withColumns(assignments).filter("from_shard != to_shard")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new `path` as Parquet, partitioned by shard.

    A large shard spans several files, each holding a contiguous range of slots.
    """
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _get_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and some shard needs one"
        )
    return {shard: float(weight) for shard, weight in weights.items() if weight}
