"""Date-partitioned Parquet tables that support overwriting individual partitions."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lendwatch.frames import rebalance_by_month, create_local_df, union_all
from lendwatch.functions.names import quoted
from lendwatch.schema import MONTH
from lendwatch.sources import filesystem, scratch

# The commit log that the Structured Streaming file sink keeps in its output directory.
STREAM_LOG = "_spark_metadata"

# Marks a partition that was built with no rows. Spark ignores underscore-prefixed files.
EMPTY_MARKER = "_EMPTY"


class MonthNotBuiltError(LookupError):
    """Raised when a required monthly partition was never written or has been deleted."""


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned as `<root>/<date_column>=yyyy-MM-dd/`.

    `schema` lists the columns read from every partition; missing columns are read as null.
    With `extra_columns`, each partition may have additional columns, which are merged on read.
    """

    spark: SparkSession
    root: str
    schema: StructType
    extra_columns: bool = False
    date_column: str = MONTH

    def folder(self, month: date) -> str:
        """Return the partition directory for `month`."""
        return f"{self.root}/{self.date_column}={month.isoformat()}"

    def months(self) -> list[date]:
        """Return the sorted dates of all existing partitions, including empty ones."""
        prefix = f"{self.date_column}="
        names = filesystem.list_child_names(self.spark, self.root)
        partition_values = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return [date.fromisoformat(value) for value in partition_values]

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming sink. If so, readers see only committed data."""
        return filesystem.exists(self.spark, f"{self.root}/{STREAM_LOG}")

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read `months` (all by default). Other partitions are not listed and add no columns.

        Declared columns come first, then extra columns sorted by name, so column order does not
        depend on the order in which partitions were written.
        """
        stored_months = self.months()
        read_months = (
            stored_months
            if months is None
            else sorted(set(months) & set(stored_months))
        )
        if not any(
            filesystem.find_data_file(self.spark, self.folder(month))
            for month in read_months
        ):
            return self._no_rows()
        if self.is_streamed():
            # Spark uses the commit log to skip files from failed batches only when reading the root.
            df = self._scan([self.root]).filter(col(self.date_column).isin(read_months))
        else:
            df = self._scan([self.folder(month) for month in read_months])
        extra_names = sorted(set(df.columns) - set(self.schema.names))
        return df.selectExpr(*map(quoted, [*self.schema.names, *extra_names]))

    def read_built(self, months: Sequence[date]) -> DataFrame:
        """Read a stage's input months, raising on a missing partition instead of skipping it."""
        self.require(months)
        return self.read(months)

    def require(self, months: Iterable[date]) -> None:
        """Raise `MonthNotBuiltError` if any of the months has no partition."""
        missing = sorted(set(months) - set(self.months()))
        if missing:
            raise MonthNotBuiltError(
                f"{self.root} lacks {', '.join(map(str, missing))}"
            )

    def read_up_to(self, as_of: date) -> DataFrame:
        """Read all partitions dated on or before `as_of`."""
        return self.read(month for month in self.months() if month <= as_of)

    def upsert(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        Output files follow the partitioning of `rows`; apply `rebalance_by_month` first unless the
        data is already partitioned by month.
        """
        if self.is_streamed():
            raise ValueError(
                f"{self.root} is written by a stream; its months cannot be replaced"
            )
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.date_column).parquet(self.root)

    def replace(self, rows: DataFrame, months: Sequence[date]) -> None:
        """Overwrite the partitions for `months` with the matching `rows`, leaving others unchanged.

        Unlike `upsert`, this leaves an empty partition for any requested month with no rows.
        """
        if not months:
            return
        partition_dirs = {self.folder(month) for month in months}
        existing_dirs = {
            path for path in partition_dirs if filesystem.exists(self.spark, path)
        }
        old_files = {
            path: filesystem.find_data_file(self.spark, path) for path in existing_dirs
        }
        self.upsert(rows.filter(col(self.date_column).isin(list(months))))
        # Dynamic overwrite replaces whole partitions but skips those that receive no rows.
        # File names are unique per write, so a surviving old file identifies a stale partition.
        for path, old_file in old_files.items():
            if old_file and filesystem.exists(self.spark, old_file):
                self._no_rows().drop(self.date_column).write.parquet(
                    path, mode="overwrite"
                )
        for path in partition_dirs - existing_dirs:
            if not filesystem.exists(self.spark, path):
                filesystem.touch(self.spark, f"{path}/{EMPTY_MARKER}")

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.root)
        if not self.extra_columns:
            return reader.schema(self.schema).parquet(*paths)
        merged = reader.option("mergeSchema", True).parquet(*paths)
        merged = merged.withColumn(self.date_column, col(self.date_column).cast("date"))
        if set(self.schema.names) <= set(merged.columns):
            return merged
        return union_all([merged, self._no_rows()])

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)


@contextmanager
def staged_by_month(rows: DataFrame, months: Sequence[date]) -> Iterator[DataFrame]:
    """Stage `rows` in a temporary monthly table to enable partition and column pruning."""
    with scratch.temporary_folder(rows.sparkSession) as staging_dir:
        table = MonthlyTable(rows.sparkSession, staging_dir, rows.schema)
        table.replace(rebalance_by_month(rows), months)
        yield table.read()
