"""General DataFrame helpers, including size guards for collects and broadcasts."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwatch.schema import MONTH
from lendwatch.sources import filesystem
from lendwatch.sources.scratch import materialize

MAX_SMALL_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_SMALL_SCAN_BYTES = 16 * 2**20


class TooManyRowsError(ValueError):
    """Raised when a table expected to be small, such as a vocabulary, exceeds its row limit."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from dicts, passing it to the JVM via Arrow to avoid Python tasks."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect all rows, raising above `max_rows` rather than truncating or exhausting memory."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"expected at most {max_rows:,} {description}")
    return rows


def materialize_small(df: DataFrame, description: str) -> DataFrame:
    """Copy a small DataFrame into memory so it stays valid when its source is overwritten."""
    rows = (row.asDict(recursive=True) for row in collect_small(df, description))
    return create_local_df(df.sparkSession, rows, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Eagerly evaluate a DataFrame of narrow rows and add a broadcast hint if it is small.

    A larger DataFrame is checkpointed instead and falls back to a shuffle join.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return materialize(df)
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def filter_months(df: DataFrame, months: Iterable[date]) -> DataFrame:
    """Filter to the given months, with partition pruning on tables partitioned by month."""
    return df.where(col(MONTH).isin(list(months)))


def filter_as_of(df: DataFrame, as_of_date: date) -> DataFrame:
    """Filter to rows whose month is on or before `as_of_date`."""
    return df.where(col(MONTH) <= as_of_date)


def get_distinct_months(df: DataFrame) -> list[date]:
    """Return the distinct months in ascending order."""
    return sorted(
        row[MONTH] for row in collect_small(df.select(MONTH).distinct(), "months")
    )


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance rows so that a write partitioned by month produces reasonably sized files.

    Unlike a repartition by month, a rebalance lets Spark split a large month over many tasks.
    """
    return df.hint("rebalance", MONTH)


def repartition_to_cores(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan with fewer splits than cores, ahead of expensive per-row work."""
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.repartition(n_cores) if _splits_per_core(scan_df) < 1 else scan_df


def rebalance_if_small(scan_df: DataFrame) -> DataFrame:
    """Rebalance a file scan for a write partitioned by month, only if the shuffle is cheap.

    A small scan would produce tiny files, and an unsplittable one would leave most cores idle.
    Other scans are written without a shuffle, with at most one file per split and month.
    """
    splits_per_core = _splits_per_core(scan_df)
    should_rebalance = splits_per_core < 0.5 or (
        splits_per_core < 2 and _is_small_scan(scan_df)
    )
    return rebalance_by_month(scan_df) if should_rebalance else scan_df


def _is_small_scan(scan_df: DataFrame) -> bool:
    """Return whether the input files total at most `MAX_SMALL_SCAN_BYTES`.

    Split count is a poor proxy: Spark creates about one split per core up to 128 MB per core.
    """
    sizes = (
        filesystem.size(scan_df.sparkSession, unquote(uri))
        for uri in scan_df.inputFiles()
    )
    return all(total <= MAX_SMALL_SCAN_BYTES for total in accumulate(sizes))


def _splits_per_core(scan_df: DataFrame) -> float:
    return (
        scan_df.rdd.getNumPartitions()
        / scan_df.sparkSession.sparkContext.defaultParallelism
    )
