"""Streaming queries over the raw feeds: ingestion, labels, loan status and click means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lendwatch import schema
from lendwatch.functions.parsing import null_if
from lendwatch.operators.audits import customer_volume, union_with_source
from lendwatch.operators.cleaning import clean_clickstream, clean_ledger
from lendwatch.operators.clicks import running_click_means
from lendwatch.operators.labels import (
    STANDARD_DEFINITION,
    LabelDefinition,
    label_loans,
    latest_loan_status,
)
from lendwatch.plans.bronze import build_bronze_rows
from lendwatch.schedule import DEFAULT_SCHEDULE, Schedule
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.feeds import FEEDS, Feed, filter_to_months
from lendwatch.streaming.sinks import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    start_append_stream,
    for_each_batch,
)

LOAN_STATUS_SCHEMA = schema.struct(
    loan_id=schema.STRING,
    snapshot_date=schema.DATE,
    mob=schema.INT,
    overdue_amt=schema.DOUBLE,
    installments_missed=schema.INT,
    dpd=schema.INT,
    n_statements=schema.LONG,
    max_dpd=schema.INT,
)

CLICK_MEANS_SCHEMA = schema.struct(
    customer_id=schema.STRING,
    n_rows=schema.LONG,
    last_month=schema.DATE,
    **dict.fromkeys(schema.CLICK_MEANS, schema.DOUBLE),
)


def loan_status_table(mart: Datamart) -> KeyedTable:
    """Return the table of the latest delinquency status per loan."""
    return KeyedTable(
        mart.spark, mart.live_folder("loan_status"), LOAN_STATUS_SCHEMA, [schema.LOAN]
    )


def click_means_table(mart: Datamart) -> KeyedTable:
    """Return the table of running click means per customer."""
    path = mart.live_folder("click_means")
    return KeyedTable(mart.spark, path, CLICK_MEANS_SCHEMA, [schema.CUSTOMER])


def start_ingestion(
    mart: Datamart,
    feed: Feed,
    file_stream: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a feed's new files to its bronze table, tagging each row with its source file name."""
    bronze_df = build_bronze_rows(
        file_stream, schedule.months, col("_metadata.file_name")
    )
    return start_append_stream(
        mart.bronze(feed), bronze_df, mart.stream_checkpoint(feed.name), trigger
    )


def count_ingested_customers(mart: Datamart) -> DataFrame:
    """Count bronze rows and customers per feed and month. Empty IDs do not count as customers."""
    customer_col = null_if(col(schema.CUSTOMER), "").alias(schema.CUSTOMER)
    bronze_by_feed = {name: mart.bronze(feed).read() for name, feed in FEEDS.items()}
    keys_by_feed = {
        name: df.select(customer_col, schema.MONTH)
        for name, df in bronze_by_feed.items()
    }
    return customer_volume(union_with_source(keys_by_feed), "feed")


def start_labelling(
    mart: Datamart,
    raw_ledger: DataFrame,
    definition: LabelDefinition = STANDARD_DEFINITION,
    schedule: Schedule = DEFAULT_SCHEDULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a label to the label store for each incoming statement that determines one."""
    label_months = filter(schedule.has_labels, schedule.months)
    statements = clean_ledger(filter_to_months(raw_ledger, label_months))
    labels = label_loans(statements, definition)
    return start_append_stream(
        mart.labels, labels, mart.stream_checkpoint("labels"), trigger
    )


def start_loan_status(
    mart: Datamart,
    raw_ledger: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream upserts into `loan_status_table`. The state store holds one small row per loan."""
    status = latest_loan_status(
        clean_ledger(filter_to_months(raw_ledger, schedule.months))
    )
    checkpoint = mart.stream_checkpoint("loan_status")
    return for_each_batch(
        loan_status_table(mart).upsert, status, "update", checkpoint, trigger
    )


def start_click_means(
    mart: Datamart,
    raw_clicks: DataFrame,
    schedule: Schedule = DEFAULT_SCHEDULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream upserts into `click_means_table`.

    The state store holds a sum and a count per customer and measure. Clicks are partially
    aggregated before the shuffle, so high-volume accounts do not cause skew.
    """
    means = running_click_means(
        clean_clickstream(filter_to_months(raw_clicks, schedule.months))
    )
    checkpoint = mart.stream_checkpoint("click_means")
    return for_each_batch(
        click_means_table(mart).upsert, means, "update", checkpoint, trigger
    )
