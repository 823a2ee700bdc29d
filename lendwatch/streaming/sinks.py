"""Idempotent streaming sinks: replaying a micro-batch leaves the output unchanged."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from lendwatch import schema
from lendwatch.frames import create_local_df, union_all
from lendwatch.sources import filesystem
from lendwatch.sources.monthly import MonthlyTable

# Keyword arguments of `DataStreamWriter.trigger`, such as {"processingTime": "5 minutes"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_BATCH_ID_COLUMN = "batch_id"


def start_append_stream(
    table: MonthlyTable, stream_df: DataFrame, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a month-partitioned table, exactly once via Spark's commit log."""
    if table.months() and not table.is_streamed():
        raise ValueError(
            f"{table.root} was written by monthly runs; a stream would hide its rows"
        )
    writer = stream_df.writeStream.format("parquet").partitionBy(table.date_column)
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(table.root)
    )


def for_each_batch(
    process_batch: Callable[[DataFrame, int], None],
    aggregated_df: DataFrame,
    output_mode: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch of a streaming aggregation and its batch ID."""
    writer = aggregated_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one current row per key, upserted by a single stream.

    Updated keys are spread across all files, so copy-on-write would rewrite the whole table on
    every micro-batch. Instead, each batch writes its own partition, and reads take each key from
    the latest batch that contains it. Every `compact_every`-th batch writes a full snapshot, after
    which earlier partitions are no longer read and may be expired.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 20

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Idempotently insert or replace the rows of one batch."""
        if batch_id > 0 and batch_id % self.compact_every == 0:
            versions = [
                self._history(before=batch_id),
                updates_df.withColumn(_BATCH_ID_COLUMN, lit(batch_id)),
            ]
            updates_df = self._latest(union_all(versions))
        updates_df.select(self.schema.names).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally prior to batch `before` or semi-joined to `among`."""
        history_df = self._history(before)
        if among is not None:
            # Wrap the join keys in a struct for a null-safe comparison.
            keys_df = among.select(struct(*among.columns).alias("_wanted"))
            history_df = history_df.join(
                keys_df, struct(*among.columns) == col("_wanted"), "semi"
            )
        return self._latest(history_df)

    def updated(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return `existing_df` with `updates_df` upserted into it, without reading the table."""
        versions = (
            df.withColumn(_BATCH_ID_COLUMN, lit(i))
            for i, df in enumerate((existing_df, updates_df))
        )
        return self._latest(union_all(versions))

    def _latest(self, history_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_exprs = (
            max_by(name, _BATCH_ID_COLUMN).alias(name) for name in value_columns
        )
        latest_df = history_df.groupBy(*self.keys).agg(*latest_exprs)
        return latest_df.select(self.schema.names)

    def _history(self, before: int | None) -> DataFrame:
        """Read the latest full snapshot and all subsequent batches, including their batch IDs."""
        read_schema = StructType(
            [*self.schema, StructField(_BATCH_ID_COLUMN, schema.LONG)]
        )
        batch_ids = self._batches(before)
        if not batch_ids:
            return create_local_df(self.spark, [], read_schema)
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self.compact_every == 0),
            default=0,
        )
        paths = [
            self._folder(batch_id) for batch_id in batch_ids if batch_id >= snapshot_id
        ]
        return (
            self.spark.read.schema(read_schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )

    def _batches(self, before: int | None) -> list[int]:
        prefix = f"{_BATCH_ID_COLUMN}="
        names = filesystem.list_child_names(self.spark, self.root)
        batch_ids = sorted(
            int(name[len(prefix) :]) for name in names if name.startswith(prefix)
        )
        if before is not None:
            return [batch_id for batch_id in batch_ids if batch_id < before]
        # Batches are written sequentially, so only the last one can be incomplete.
        if batch_ids and not filesystem.exists(
            self.spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/{_BATCH_ID_COLUMN}={batch_id}"
