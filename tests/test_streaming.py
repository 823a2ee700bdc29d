"""Streaming job tests with out-of-order data, restarting each query for every input batch."""

from pathlib import Path

import pytest

from lendwatch import schema
from lendwatch.models.linear import LinearModel
from lendwatch.operators.stability import score_counts, score_stability
from lendwatch.schema import MONTH
from lendwatch.sources.feeds import ATTRIBUTES, CLICKSTREAM, LEDGER
from lendwatch.streaming import feeds, scores
from lendwatch.streaming.sinks import KeyedTable
from lendwatch.streaming.sources import read_file_stream
from tests import builders
from tests.builders import (
    AUG,
    FEB,
    JAN,
    JUL,
    MAR,
    make_raw_feed,
    make_df,
    collect_sorted,
)


class StreamInputDirectory:
    """An input directory and the file stream that reads from it."""

    def __init__(self, spark, path: Path, input_schema) -> None:
        path.mkdir()
        self.folder = str(path)
        self.stream = read_file_stream(spark, str(path), input_schema)

    def receive(self, df) -> None:
        df.coalesce(1).write.parquet(self.folder, mode="append")


def delete_last_commit(checkpoint_dir: str) -> None:
    """Simulate a crash between the sink write and the commit, so the last batch is replayed."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_csv_ingestion_is_idempotent_on_batch_replay(spark, mart, tmp_path):
    def ingest_csv(filename, rows):
        builders.write_csv(tmp_path / "inbox" / filename, ATTRIBUTES.columns, rows)
        stream = read_file_stream(
            spark, str(tmp_path / "inbox"), ATTRIBUTES.text_schema, "csv"
        )
        feeds.start_ingestion(mart, ATTRIBUTES, stream).awaitTermination()

    ingest_csv("first.csv", [{"snapshot_date": FEB, "age": " 3,4"}] * 2)
    delete_last_commit(mart.stream_checkpoint(ATTRIBUTES.name))
    ingest_csv("late.csv", [{"snapshot_date": JAN}, {"snapshot_date": "2023-01-15"}])
    assert collect_sorted(
        mart.bronze(ATTRIBUTES).read(), MONTH, "age", "source_file"
    ) == [
        (JAN, None, "late.csv"),
        *[(FEB, " 3,4", "first.csv")] * 2,
    ]
    with pytest.raises(ValueError, match="written by a stream"):
        mart.bronze(ATTRIBUTES).replace(mart.bronze(ATTRIBUTES).read(), [JAN])


def test_empty_strings_are_preserved_but_not_counted_as_customers(
    spark, mart, tmp_path
):
    source = StreamInputDirectory(spark, tmp_path / "inbox", ATTRIBUTES.text_schema)
    source.receive(make_raw_feed(spark, ATTRIBUTES, [{"age": ""}, {"customer_id": ""}]))
    feeds.start_ingestion(mart, ATTRIBUTES, source.stream).awaitTermination()
    assert collect_sorted(mart.bronze(ATTRIBUTES).read(), "customer_id", "age") == [
        ("", None),
        ("A", ""),
    ]
    assert collect_sorted(feeds.count_ingested_customers(mart)) == [
        (ATTRIBUTES.name, JAN, 2, 1)
    ]


def test_stream_rejects_table_written_by_monthly_batch_job(spark, mart, tmp_path):
    mart.labels.replace(builders.labels(spark, [("A", "L", JUL, 1)]), [JUL])
    with pytest.raises(ValueError, match="monthly"):
        feeds.start_labelling(
            mart,
            StreamInputDirectory(spark, tmp_path / "inbox", LEDGER.text_schema).stream,
        )
    assert mart.labels.read().count() == 1


def test_late_statement_produces_label_without_overwriting_newer_status(
    spark, mart, tmp_path
):
    source = StreamInputDirectory(spark, tmp_path / "inbox", LEDGER.text_schema)
    newer = {"loan_id": "L", "snapshot_date": AUG, "installment_num": 7, "due_amt": 10}
    older = {**newer, "snapshot_date": JUL, "installment_num": 6, "overdue_amt": 10}
    for batch in ([newer, {**newer, "loan_id": None}], [older]):
        source.receive(make_raw_feed(spark, LEDGER, batch))
        feeds.start_labelling(mart, source.stream).awaitTermination()
        feeds.start_loan_status(mart, source.stream).awaitTermination()
        delete_last_commit(mart.stream_checkpoint("loan_status"))
    assert collect_sorted(mart.labels.read()) == [("L", "A", 1, "30dpd_6mob", JUL)]
    assert collect_sorted(feeds.loan_status_table(mart).read()) == [
        ("L", AUG, 7, 0.0, 0, 0, 2, 30)
    ]


def test_click_means_weight_rows_equally_across_batches(spark, mart, tmp_path):
    source = StreamInputDirectory(spark, tmp_path / "inbox", CLICKSTREAM.text_schema)
    first_batch = [{"snapshot_date": MAR, "fe_1": 10}, {"customer_id": "B"}]
    for batch in (first_batch, [{"fe_1": 1}, {"fe_1": 1}, {"fe_1": "junk"}]):
        source.receive(make_raw_feed(spark, CLICKSTREAM, batch))
        feeds.start_click_means(mart, source.stream).awaitTermination()
    means_df = feeds.click_means_table(mart).read()
    assert collect_sorted(
        means_df, "customer_id", "n_rows", "last_month", "avg_fe_1"
    ) == [
        ("A", 4, MAR, 4.0),
        ("B", 1, JAN, None),
    ]


def test_late_row_is_scored_by_model_active_in_its_month(spark, mart, tmp_path):
    models = [LinearModel(month, "flat", [], [], 0.0) for month in (FEB, MAR)]
    ddl = "customer_id string, snapshot_date date"
    source = StreamInputDirectory(
        spark, tmp_path / "inbox", make_df(spark, ddl, []).schema
    )
    for batch in ([("A", JUL)], [("A", FEB), ("A", JAN)]):
        source.receive(make_df(spark, ddl, batch))
        scores.start_scoring(mart, source.stream, models).awaitTermination()
    assert collect_sorted(mart.predictions.read(), MONTH, "training_date") == [
        (FEB, FEB),
        (JUL, MAR),
    ]


def test_late_scores_update_drift_baseline_for_later_month(spark, mart, tmp_path):
    source = StreamInputDirectory(spark, tmp_path / "inbox", builders.SCORES_SCHEMA)
    all_rows = []
    for divisors in ({JAN: 50, MAR: 50}, {FEB: 100}):
        batch = [
            ("A", None, month, i / divisors[month])
            for month in divisors
            for i in range(50)
        ]
        all_rows += batch
        source.receive(builders.make_scores(spark, batch))
        scores.start_score_drift(mart, source.stream).awaitTermination()
        expected_df = score_stability(
            score_counts(builders.make_scores(spark, all_rows))
        )
        actual_df = scores.drift_table(mart).read()
        assert collect_sorted(actual_df) == collect_sorted(
            expected_df, MONTH, "n_current", "psi", "psi_status"
        )


def test_late_label_with_earlier_date_retracts_previous_match(spark, mart, tmp_path):
    score_source = StreamInputDirectory(
        spark, tmp_path / "scores", builders.SCORES_SCHEMA
    )
    label_source = StreamInputDirectory(spark, tmp_path / "labels", schema.LABELS)

    def process_batch(new_scores, new_labels):
        score_source.receive(builders.make_scores(spark, new_scores))
        label_source.receive(builders.labels(spark, new_labels))
        scores.start_label_matching(
            mart, score_source.stream, label_source.stream
        ).awaitTermination()
        return collect_sorted(
            scores.confusion_table(mart).read(), MONTH, "tp", "fp", "tn", "n_waiting"
        )

    assert process_batch([("A", None, JAN, 0.9)] * 2, [("B", None, JUL, 0)]) == [
        (JAN, 0, 0, 0, 2)
    ]
    assert process_batch([("B", None, JAN, 0.1)], [("A", None, AUG, 1)]) == [
        (JAN, 2, 0, 1, 0)
    ]
    delete_last_commit(mart.stream_checkpoint("label_matching"))
    assert process_batch([], [("A", None, JUL, 0), (None, None, JUL, 1)]) == [
        (JAN, 0, 2, 1, 0)
    ]
    assert process_batch([(None, None, JAN, 0.9)] * 3, []) == [(JAN, 0, 2, 1, 3)]
    assert process_batch([(None, None, JAN, 0.9)], []) == [(JAN, 0, 2, 1, 4)]


def test_keyed_table_compacts_and_ignores_uncommitted_batch(spark, tmp_path):
    ddl, expected = "key int, batch int", {}
    table_schema = make_df(spark, ddl, []).schema
    table = KeyedTable(spark, str(tmp_path), table_schema, ["key"], compact_every=2)
    for batch_id, keys in enumerate([(1, 2), (2, 3), (3,), (4,)]):
        table.upsert(make_df(spark, ddl, [(key, batch_id) for key in keys]), batch_id)
        expected |= dict.fromkeys(keys, batch_id)
    (tmp_path / "batch_id=4").mkdir()
    assert dict(table.read().collect()) == expected
    scanned_partitions = {Path(path).parent.name for path in table.read().inputFiles()}
    assert scanned_partitions == {"batch_id=2", "batch_id=3"}
