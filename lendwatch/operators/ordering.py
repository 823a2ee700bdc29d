"""Running totals, and exact row numbering that avoids a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from lendwatch import schema
from lendwatch.frames import broadcast_if_small, create_local_df
from lendwatch.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def running_sum(
    weight: Column | str, keys: Sequence[str], order_by: Column | str
) -> Column:
    """Return the inclusive cumulative sum of `weight`. Intended for groups of bounded size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add `row_position` (1..n in sort order, nulls first) and return the result with n.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes
    of the preceding partitions. Ties get consecutive positions and may span several partitions.
    """
    partitioned = materialize(
        df.withColumn(BLOCK_COLUMN, spark_partition_id())
        .repartitionByRange(*order_by, BLOCK_COLUMN)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                BLOCK_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per partition.
    partition_stats = (
        partitioned.groupBy(BLOCK_COLUMN).agg(count("*"), F.min("_serial")).collect()
    )
    total, offsets = 0, []
    for partition_id, size, min_row_id in sorted(partition_stats):
        offsets.append({BLOCK_COLUMN: partition_id, "_shift": total + 1 - min_row_id})
        total += size
    offset_schema = schema.struct(**{BLOCK_COLUMN: schema.INT, "_shift": schema.LONG})
    joined = partitioned.join(
        broadcast(create_local_df(df.sparkSession, offsets, offset_schema)),
        BLOCK_COLUMN,
    )
    numbered = joined.withColumn("row_position", col("_serial") + col("_shift"))
    return numbered.drop(BLOCK_COLUMN, "_serial", "_shift"), total


def with_group_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a zero-based row index within each group, in sort order. Keys must not be null.

    Unlike a window function, this distributes a large group across many tasks.
    """
    numbered, _ = with_row_numbers(df, [*keys, *order_by])
    group_offsets = numbered.groupBy(*keys).agg(F.min("row_position").alias("_start"))
    index = (col("row_position") - col("_start")).alias(output_column)
    return numbered.join(broadcast_if_small(group_offsets), list(keys)).select(
        *df.columns, index
    )
