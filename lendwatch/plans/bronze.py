"""Ingest the raw feeds into the bronze layer unchanged."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit

from lendwatch.frames import rebalance_if_small
from lendwatch.functions.names import column
from lendwatch.functions.parsing import is_blank, null_if
from lendwatch.operators.audits import LOADED, load_status, union_with_source
from lendwatch.operators.cleaning import require_no_personal_data
from lendwatch.schedule import DEFAULT_SCHEDULE, Schedule
from lendwatch.schema import CUSTOMER, MONTH, PII_COLUMNS
from lendwatch.session import map_concurrently
from lendwatch.sources import filesystem
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.feeds import (
    FEEDS,
    Exports,
    Feed,
    read_export,
    read_feed,
    filter_to_months,
)


def build_bronze_rows(
    raw_df: DataFrame, months: Sequence[date], source_file: Column
) -> DataFrame:
    """Filter raw rows to `months` and add the source file and ingestion timestamp."""
    audit_cols = {
        "source_file": source_file,
        "ingestion_timestamp": current_timestamp(),
    }
    return filter_to_months(raw_df, months).withColumns(audit_cols)


def ingest_export(
    mart: Datamart,
    feed: Feed,
    path: str,
    months: Sequence[date],
    multiline: bool | None = None,
) -> None:
    """Overwrite `months` in a feed's bronze table with the matching rows of one export.

    Empty strings become null, because CSV cannot distinguish the two.
    """
    raw_df = read_export(mart.spark, feed, path, multiline)
    normalized_cols = {
        name: null_if(column(name), "") for name in raw_df.columns if name != MONTH
    }
    bronze_df = build_bronze_rows(
        raw_df.withColumns(normalized_cols), months, lit(filesystem.base_name(path))
    )
    mart.bronze(feed).replace(rebalance_if_small(bronze_df), months)


def ingest_feeds(
    mart: Datamart, exports: Exports | str, months: Sequence[date]
) -> None:
    """Ingest `months` of all four feeds, given their exports or the folder containing them."""
    source = exports if isinstance(exports, Exports) else Exports(exports)

    def ingest_feed(feed: Feed) -> None:
        ingest_export(
            mart, feed, source.path_of(mart.spark, feed), months, source.multiline
        )

    map_concurrently(mart.spark, ingest_feed, FEEDS.values())


def quarantine_unloaded(
    mart: Datamart, folder: str, schedule: Schedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Quarantine raw rows that no monthly load ingests, and count all rows by feed and status."""
    raw_dfs = {
        name: read_feed(mart.spark, folder, feed) for name, feed in FEEDS.items()
    }
    status = load_status(schedule.months)
    status_df = require_no_personal_data(
        union_with_source(raw_dfs).drop(*PII_COLUMNS)
    ).withColumn("status", status)
    unloaded_df = status_df.filter(col("status") != LOADED).hint("rebalance", "feed")
    unloaded_df.write.parquet(mart.quarantine_folder, mode="overwrite")
    return status_df.groupBy("feed", "status").agg(
        count("*").alias("n_rows"),
        count_if(is_blank(col(CUSTOMER))).alias("n_without_customer"),
    )
