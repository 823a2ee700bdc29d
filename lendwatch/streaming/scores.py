"""Streaming queries for model scoring, drift monitoring and matching scores to late labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull
from pyspark.sql.streaming import StreamingQuery

from lendwatch import schema
from lendwatch.frames import get_distinct_months, materialize_small, union_all
from lendwatch.models.linear import LinearModel, score_with_active_model
from lendwatch.operators.labels import label_sort_key
from lendwatch.operators.performance import CONFUSION_CELLS, confusion_counts, weight_if
from lendwatch.operators.stability import score_counts, score_stability
from lendwatch.schema import CUSTOMER, MONTH
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.monthly import MonthlyTable
from lendwatch.sources.scratch import materialize
from lendwatch.streaming.sinks import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    start_append_stream,
    for_each_batch,
)

DRIFT_SCHEMA = schema.struct(
    snapshot_date=schema.DATE,
    n_predictions=schema.LONG,
    psi=schema.DOUBLE,
    psi_status=schema.STRING,
)

COUNT_COLUMNS = (*CONFUSION_CELLS, "n_waiting")
CONFUSION_SCHEMA = schema.struct(
    snapshot_date=schema.DATE, **dict.fromkeys(COUNT_COLUMNS, schema.LONG)
)

# Per-customer state: one row with the score count for each (month, prediction), plus one row with
# a null month and prediction that holds the customer's label.
CUSTOMER_COUNTS_SCHEMA = schema.struct(
    customer_id=schema.STRING,
    snapshot_date=schema.DATE,
    prediction=schema.INT,
    n=schema.LONG,
    label=schema.INT,
)
CUSTOMER_COUNTS_KEY = (CUSTOMER, MONTH, "prediction")


def drift_table(mart: Datamart) -> MonthlyTable:
    """Return the table of monthly score counts and PSI against the previous scored month."""
    return MonthlyTable(mart.spark, mart.live_folder("score_drift"), DRIFT_SCHEMA)


def confusion_table(mart: Datamart) -> KeyedTable:
    """Return the table of monthly confusion matrices and counts of scores awaiting a label."""
    return KeyedTable(
        mart.spark, mart.live_folder("confusion"), CONFUSION_SCHEMA, [MONTH]
    )


def start_scoring(
    mart: Datamart,
    features: DataFrame,
    models: Sequence[LinearModel],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a prediction for each incoming feature row, using the model active in its month."""
    predictions = score_with_active_model(features, models)
    return start_append_stream(
        mart.predictions, predictions, mart.stream_checkpoint("scoring"), trigger
    )


def start_score_drift(
    mart: Datamart, scores: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Update `drift_table` as scores arrive.

    The state store holds a score histogram of at most 10,001 rows per month. A late score can
    affect its own month and the month using it as a baseline; only changed records are rewritten.
    """
    table = drift_table(mart)

    def process_batch(counts_df: DataFrame, batch_id: int) -> None:
        stability_df = score_stability(materialize(counts_df))
        current_df = stability_df.withColumnRenamed("n_current", "n_predictions")
        updates_df = materialize_small(
            current_df.select(DRIFT_SCHEMA.names).subtract(table.read()),
            "drift records",
        )
        table.replace(updates_df, get_distinct_months(updates_df))

    checkpoint = mart.stream_checkpoint("score_drift")
    return for_each_batch(
        process_batch, score_counts(scores), "complete", checkpoint, trigger
    )


def start_label_matching(
    mart: Datamart,
    scores: DataFrame,
    labels: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update `confusion_table` as scores and labels arrive, in any order.

    A stream-stream join would keep every row in state and could not retract a match when an
    earlier label arrives. Instead, the streams are unioned and aggregated to a few rows per customer.
    """
    events = union_all(
        [
            scores.select(*CUSTOMER_COUNTS_KEY),
            labels.dropna(subset=CUSTOMER).select(
                CUSTOMER, label_sort_key().alias("outcome")
            ),
        ]
    )
    customer_counts = events.groupBy(*CUSTOMER_COUNTS_KEY).agg(
        count(MONTH).alias("n"), F.min("outcome")["label"].alias("label")
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert_customer_counts(mart, updates_df, batch_id)

    checkpoint = mart.stream_checkpoint("label_matching")
    return for_each_batch(process_batch, customer_counts, "update", checkpoint, trigger)


def upsert_customer_counts(
    mart: Datamart, updates_df: DataFrame, batch_id: int
) -> None:
    """Upsert a micro-batch of customer counts and incrementally update the monthly totals.

    The affected customers' previous contributions are retracted and their current ones are added.
    Both are computed from the tables as they were before the batch, so replays are idempotent.
    """
    counts_table = KeyedTable(
        mart.spark,
        mart.live_folder("customer_tallies"),
        CUSTOMER_COUNTS_SCHEMA,
        CUSTOMER_COUNTS_KEY,
    )
    totals_table = confusion_table(mart)
    updates_df = materialize(updates_df)
    counts_table.upsert(updates_df, batch_id)
    previous_df = materialize(
        counts_table.read(batch_id, among=updates_df.select(CUSTOMER))
    )
    retractions_df = previous_df.withColumn("n", -col("n"))
    current_df = counts_table.updated(previous_df, updates_df)
    totals_and_deltas = [
        totals_table.read(batch_id),
        _monthly_confusion_counts(retractions_df),
        _monthly_confusion_counts(current_df),
    ]
    totals_df = (
        union_all(totals_and_deltas)
        .groupBy(MONTH)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
    )
    totals_table.upsert(totals_df, batch_id)


def _monthly_confusion_counts(customer_counts: DataFrame) -> DataFrame:
    labelled_df = customer_counts.withColumn(
        "label", F.max("label").over(Window.partitionBy(CUSTOMER))
    )
    unlabelled_count = F.sum(weight_if(isnull("label"))).alias("n_waiting")
    return (
        labelled_df.dropna(subset=MONTH)
        .groupBy(MONTH)
        .agg(*confusion_counts(), unlabelled_count)
    )
