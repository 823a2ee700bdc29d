"""Compute per-group order statistics without sorting or shuffling the raw values.

The first scan builds a fine-grained, log-scale histogram per group. Cumulative counts identify the
few bins that contain a target rank, and later scans split only those until each holds one distinct
value. Counts are partially aggregated before every shuffle and the number of sub-bins is bounded,
so the load per task does not grow with group size, regardless of skew.

Both public functions take rows with a non-null `value` and its frequency `n`. They return one row
per group, with the group size as `total` and a `values` array with one entry per rank.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    floor,
    log1p,
    posexplode,
    signum,
    sort_array,
    struct,
    when,
)

from lendwatch.frames import broadcast_if_small, union_all
from lendwatch.operators.ordering import running_sum

# Maps a group's size to an array of zero-based ranks within the group.
RanksFn = Callable[[Column], Column]

# Bin width is 1/64 of the value: small integers get their own bin, and all doubles fit in 91,000 bins.
BINS_PER_LOG_UNIT = 64
SUB_BINS_PER_BIN = 512


def values_at_ranks(
    values: DataFrame, keys: Sequence[str], ranks: RanksFn, tolerance: float = 0.0
) -> DataFrame:
    """Compute order statistics for groups of any size.

    Results are exact by default. A nonzero `tolerance` saves scans by allowing a value's rank to
    be below the target rank by up to that fraction of the group size.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    signed_log = signum(value) * log1p(F.abs(value.cast("double")))
    binned = values.withColumn("bin", floor(signed_log * BINS_PER_LOG_UNIT))
    spans = _with_rank_offsets(
        binned.groupBy(*keys, "bin").agg(*_span_aggregates()), keys
    )
    is_resolved = (low == high) | (col("size") <= tolerance * col("total"))
    resolved_spans = []
    while True:
        target_spans = broadcast_if_small(_filter_spans_by_rank(spans, ranks))
        resolved_spans.append(target_spans.filter(is_resolved))
        unresolved_spans = target_spans.filter(~is_resolved)
        if unresolved_spans.isEmpty():
            return _collect_rank_values(union_all(resolved_spans), keys, ranks)
        spans = _split_spans(unresolved_spans, binned, keys)


def few_values_at_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: RanksFn
) -> DataFrame:
    """Compute exact order statistics in one pass, for groups known to be small."""
    spans = counts.selectExpr(*keys, "value as low", "n as size")
    target_spans = _filter_spans_by_rank(_with_rank_offsets(spans, keys), ranks)
    return _collect_rank_values(target_spans, keys, ranks)


def _span_aggregates() -> list[Column]:
    """Build the aggregates for a span: `size` consecutive sorted values from `low` to `high`."""
    return [
        F.sum("n").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _with_rank_offsets(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    return spans.withColumns(
        {
            "total": F.sum("size").over(Window.partitionBy(*keys)),
            "first_rank": running_sum("size", keys, "low") - col("size"),
        }
    )


def _split_spans(spans: DataFrame, binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split small spans into distinct values and large spans into equal-width sub-bins."""
    value = col("value")
    low = col("low")
    high = col("high")
    equal_width_bin = floor((value - low) / (high - low) * SUB_BINS_PER_BIN)
    sub_bin = (
        when(col("size") <= SUB_BINS_PER_BIN, value)
        .otherwise(equal_width_bin)
        .alias("part")
    )
    parent_keys = [*keys, "bin", "total", "first_rank"]
    span_values = binned.join(spans, [*keys, "bin"]).filter(value.between(low, high))
    sub_spans = (
        span_values.groupBy(*parent_keys, sub_bin).agg(*_span_aggregates()).drop("part")
    )
    rank_offset = running_sum("size", parent_keys, "low") - col("size")
    return sub_spans.withColumn("first_rank", col("first_rank") + rank_offset)


def _contains_rank(rank: Column) -> Column:
    return (rank >= col("first_rank")) & (rank < col("first_rank") + col("size"))


def _filter_spans_by_rank(spans: DataFrame, ranks: RanksFn) -> DataFrame:
    return spans.filter(exists(ranks(col("total")), _contains_rank))


def _collect_rank_values(
    spans: DataFrame, keys: Sequence[str], ranks: RanksFn
) -> DataFrame:
    exploded = spans.select("*", posexplode(ranks(col("total"))).alias("slot", "rank"))
    sorted_entries = sort_array(collect_list(struct("slot", "low")))
    matching_spans = exploded.filter(_contains_rank(col("rank")))
    return matching_spans.groupBy(*keys, "total").agg(
        sorted_entries["low"].alias("values")
    )
