"""End-to-end tests for jobs that persist tables: reruns, shifted dates and a two-year backfill."""

import shutil
from collections import Counter
from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import add_months, col

from lendwatch.queries import inputs, monitoring, runs, scoring
from lendwatch.queries.sql import load_statements
from lendwatch.schedule import DEFAULT_SCHEDULE
from lendwatch.schema import MONTH
from tests.builders import QUICK_RECIPE, files_in, collect_sorted
from tests.comparison import run_sql

STATEMENTS = load_statements()
DECEMBER = date(2024, 12, 1)


def write_transformed_copy(spark, source_dir: str, target_dir, transform) -> str:
    """Copy the loan book, applying `transform` to each dated table, and return the new path."""
    for table_name in ("book_features", "book_labels", "book_scores"):
        df = spark.read.parquet(f"{source_dir}/{table_name}.parquet")
        transform(df).write.parquet(f"{target_dir}/{table_name}.parquet")
    shutil.copy(f"{source_dir}/model_bank.parquet", target_dir)
    return str(target_dir)


def count_rows_by_month(query_name: str, data_dir: str) -> Counter:
    return Counter(run_sql(STATEMENTS[query_name], data_dir)[MONTH].to_pylist())


@pytest.mark.parametrize(
    ("job", "store"),
    [
        (scoring.batch_scoring, "predictions"),
        (monitoring.monitoring_records, "monitoring"),
    ],
)
def test_rerun_overwrites_only_target_partitions(
    spark, data_dir, mart, tmp_path, job, store
):
    def run_and_diff_partitions(*args) -> set[str]:
        files_before = files_in(mart.root).items()
        job(spark, *args)
        return {
            str(path.parent) for path, _ in files_before ^ files_in(mart.root).items()
        }

    job(spark, data_dir, mart.root)
    expected = {getattr(mart, store).folder(DECEMBER)}
    assert (
        run_and_diff_partitions(data_dir, mart.root, [DECEMBER, date(2025, 1, 1)])
        == expected
    )
    is_december = col(MONTH) == DECEMBER
    december_dir = write_transformed_copy(
        spark, data_dir, tmp_path / "book", lambda df: df.filter(is_december)
    )
    assert run_and_diff_partitions(december_dir, mart.root) == expected


def test_date_shifted_loan_book_is_fully_scored_and_evaluated(
    spark, data_dir, tmp_path
):
    date_shift = {MONTH: add_months(MONTH, 18)}
    shifted_dir = write_transformed_copy(
        spark, data_dir, tmp_path, lambda df: df.withColumns(date_shift)
    )
    assert (
        scoring.batch_scoring(spark, shifted_dir).count()
        == inputs.book_features(spark, shifted_dir).count()
    )
    expected = (
        run_sql(STATEMENTS["monitoring_records"], data_dir)
        .sort_by(MONTH)["auc"]
        .to_pylist()
    )
    for job in (monitoring.monitoring_records, monitoring.governance_action):
        assert [
            auc for _, auc in collect_sorted(job(spark, shifted_dir), MONTH, "auc")
        ] == expected


@pytest.mark.slow
def test_full_backfill_follows_schedule(spark, data_dir):
    history = sorted(runs.full_backfill(spark, data_dir, recipe=QUICK_RECIPE).collect())
    feature_counts = count_rows_by_month("gold_feature_store", data_dir)
    label_counts = count_rows_by_month("gold_label_store", data_dir)
    training_dates = DEFAULT_SCHEDULE.retraining_dates
    assert [row.snapshot_date for row in history if row.retrained] == training_dates
    for month, row in zip(DEFAULT_SCHEDULE.months, history, strict=True):
        assert (row.n_feature_rows, row.n_labels) == (
            feature_counts[month],
            label_counts[month],
        )
        assert row.training_date == max(
            (day for day in training_dates if day <= month), default=None
        )
        assert row.n_predictions == (feature_counts[month] if row.model_name else 0)
        assert (row.psi is not None) == (
            month > training_dates[0] and feature_counts[month] > 0
        )
        assert row.auc is None or 0 <= row.auc <= 1


@pytest.mark.slow
def test_restatement_reports_diff_between_original_and_restated_builds(spark, data_dir):
    def build_reference(restated_months: list[str]) -> tuple[Counter, dict]:
        with duckdb.connect() as conn:
            feeds = (
                "customer_attributes",
                "customer_financials",
                "customer_clickstream",
            )
            for table_name in (
                *feeds,
                "loan_ledger",
                "loan_ledger_resend",
                "model_bank",
            ):
                conn.read_parquet(f"{data_dir}/{table_name}.parquet").to_table(
                    table_name
                )
            where_clause = (
                f"WHERE list_contains({restated_months}::TEXT[], snapshot_date)"
            )
            conn.execute(f"DELETE FROM loan_ledger {where_clause}")
            conn.execute(
                f"INSERT INTO loan_ledger FROM loan_ledger_resend {where_clause}"
            )
            scores_query = f"SELECT *, NULL::TEXT AS loan_id FROM ({STATEMENTS['feeds_to_scores']})"
            conn.execute(f"CREATE TABLE book_scores AS {scores_query}")
            conn.execute(
                f"CREATE TABLE book_labels AS {STATEMENTS['gold_label_store']}"
            )
            conn.read_parquet(f"{data_dir}/book_features.parquet").create_view(
                "book_features"
            )
            scores = conn.sql(
                "SELECT snapshot_date, customer_id, probability FROM book_scores"
            )
            records = (
                conn.sql(STATEMENTS["monitoring_records"]).to_arrow_table().to_pylist()
            )
            return Counter(scores.fetchall()), {
                record[MONTH]: record for record in records
            }

    (old_scores, old_records), (new_scores, new_records) = build_reference(
        []
    ), build_reference(list(map(str, runs.RESTATED_MONTHS)))
    changed_keys = {
        score[:2] for score in (old_scores - new_scores) + (new_scores - old_scores)
    }
    metrics = ("psi", "auc", "default_rate_actual")
    assert changed_keys
    assert collect_sorted(runs.ledger_restatement(spark, data_dir)) == [
        (
            month,
            new_records[month]["n_predictions"],
            sum(changed_month == month for changed_month, _ in changed_keys),
            *(
                records[month][metric]
                for metric in metrics
                for records in (old_records, new_records)
            ),
        )
        for month in sorted(new_records)
    ]
