"""Skew-resistant equi-joins for data where a few keys, such as a shared account, produce many rows.

Spark's adaptive skew handling only covers a join of two plain shuffles, and only considers their
input size. It does not apply when one side is an aggregate, when three tables are joined on the
same key, or when a few hundred rows on each side fan out to millions.

A probe counts the rows per key on every side. Where the product of the counts is large, each side
is split into salt buckets and replicated across the buckets of the other sides. The probe only
affects partitioning: the result is always the same as that of an unsalted join.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lendwatch.frames import broadcast_if_small, union_all
from lendwatch.functions.names import column

ROWS_PER_SALT_BUCKET = 100_000
SAMPLED_ROWS_PER_SALT_BUCKET = 100

# Size of the `prefilter_by_keys` bitmap, in 64-bit words (one per row).
BITMAP_WORDS = 2**20

_JOIN_KEY = "_join_key"


def salted_join(
    dfs: Sequence[DataFrame],
    on: Sequence[str],
    lookup: DataFrame | None = None,
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner-join `dfs`, salting any hot keys, then join `lookup` using join type `how`.

    Each key's output is split into buckets of about `rows_per_slice` rows. `lookup` must have few
    rows per key (e.g. an aggregate), and `how` must be "left" or "inner". `dfs` are evaluated more
    than once, so they should be cheap to compute.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is joined 'left' or 'inner', not {how!r}")
    salt_cols = [f"_slice_{index}" for index in range(len(dfs))]
    hot_keys = broadcast_if_small(_find_hot_keys(dfs, on, salt_cols, rows_per_slice))
    if hot_keys.isEmpty():
        salt_cols = []
    else:
        dfs = [
            _add_salts(df, on, hot_keys, salt_cols, own_salt)
            for df, own_salt in zip(dfs, salt_cols)
        ]
        if lookup is not None:
            lookup = _replicate_rows(_with_salt_counts(lookup, on, hot_keys), salt_cols)
    join_keys = [*on, *salt_cols]
    if len(salt_cols) > 1:
        # The inputs are small, so Spark would otherwise coalesce all salt buckets into one task.
        num_partitions = int(
            dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        dfs = [df.repartition(num_partitions, *join_keys) for df in dfs]
    joined = reduce(lambda left, right: left.join(right, join_keys), dfs)
    if lookup is not None:
        joined = joined.join(lookup, join_keys, how)
    for copies_col in map(_copies_column_name, salt_cols):
        joined = joined.withColumn(copies_col, explode(sequence(lit(1), copies_col)))
    return joined.drop(*salt_cols, *map(_copies_column_name, salt_cols))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Use this to shrink a large table before an exact join. The keys are broadcast as a fixed-size
    bitmap of their hashes, like a Bloom filter, so more keys mean more false positives.
    """
    word_index = pmod(xxhash64(key), BITMAP_WORDS)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(key), 64))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def _find_hot_keys(
    dfs: Sequence[DataFrame],
    on: Sequence[str],
    salt_cols: list[str],
    rows_per_slice: int,
) -> DataFrame:
    """Return the keys that produce too many join rows, with the salt bucket count for each side.

    A single side is sampled. Multiple sides need exact counts, because their row counts multiply.
    """
    fraction = (
        min(1.0, SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_slice)
        if len(dfs) == 1
        else 1.0
    )
    sampled_keys = union_all(
        df.select(struct(*on).alias(_JOIN_KEY), lit(index).alias("side")).sample(
            fraction, seed=0
        )
        for index, df in enumerate(dfs)
    )
    log_sizes = sampled_keys.groupBy(_JOIN_KEY).agg(
        *(
            log(greatest(count_if(col("side") == index) / fraction, lit(1))).alias(salt)
            for index, salt in enumerate(salt_cols)
        )
    )
    # Raise each side's size to the same exponent, so the bucket sizes multiply to `rows_per_slice`.
    log_output_size = sum(map(col, salt_cols))
    exponent = 1 - math.log(rows_per_slice) / log_output_size
    salt_counts = (
        ceil(exp(col(salt) * exponent)).cast("int").alias(salt) for salt in salt_cols
    )
    return log_sizes.filter(log_output_size > math.log(rows_per_slice)).select(
        _JOIN_KEY, *salt_counts
    )


def _add_salts(
    df: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    salt_cols: list[str],
    own_salt: str,
) -> DataFrame:
    """Assign each row one `own_salt` value and replicate it across the other sides' salt values.

    The salt is derived from a row hash, so it is stable across retries and input partitioning.
    Exact duplicates are collapsed into a count, which is spread over the buckets starting from the
    hashed one.
    """
    salt_counts_df = _with_salt_counts(df, on, hot_keys)
    data_cols = list(map(column, df.columns))
    num_buckets = col(own_salt)
    cold_df = salt_counts_df.filter(num_buckets.isNull()).withColumns(
        {own_salt: lit(0), _copies_column_name(own_salt): lit(1)}
    )
    num_copies = col(_copies_column_name(own_salt))
    offset = col("_step")
    hot_df = (
        salt_counts_df.filter(num_buckets.isNotNull())
        .groupBy(*data_cols, *salt_cols)
        .agg(F.count("*").alias(_copies_column_name(own_salt)))
        .withColumn("_step", _explode_range(least(num_copies, num_buckets).cast("int")))
        .withColumns(
            {
                own_salt: (
                    (pmod(xxhash64(*data_cols), num_buckets) + offset) % num_buckets
                ).cast("int"),
                _copies_column_name(own_salt): call_function(
                    "div", num_copies + num_buckets - 1 - offset, num_buckets
                ),
            }
        )
    )
    return _replicate_rows(
        cold_df.unionByName(hot_df.drop("_step")),
        [salt for salt in salt_cols if salt != own_salt],
    )


def _with_salt_counts(
    df: DataFrame, on: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return (
        df.withColumn(_JOIN_KEY, struct(*on))
        .join(hot_keys, _JOIN_KEY, "left")
        .drop(_JOIN_KEY)
    )


def _replicate_rows(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    for salt in salt_cols:
        df = df.withColumn(salt, _explode_range(coalesce(salt, lit(1))))
    return df


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _copies_column_name(salt: str) -> str:
    return f"{salt}_copies"
