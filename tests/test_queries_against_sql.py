"""Check each built-in job that has a reference SQL statement against its DuckDB result."""

from pathlib import Path

import pytest

from lendwatch.queries.catalogue import discover_jobs
from lendwatch.queries.sql import load_statements
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import sample_folder

STATEMENTS = load_statements()
JOBS = {name: job for name, job in discover_jobs().items() if name in STATEMENTS}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "silver_loan_ledger",
        "click_history_means",
        "feeds_to_scores",
        "class_histogram",
        "weight_of_evidence",
        "select_low_variance",
        "training_set",
        "score_reasons",
        "monitoring_records",
        "auc_confidence",
        "portfolio_at_risk",
    ],
)
def test_job_matches_reference_sql_with_nulls_and_duplicates(spark, name):
    sample_dir = sample_folder("odd")
    if not Path(sample_dir).exists():
        pytest.skip("there are no sample tables with odd rows")
    assert_same_rows(
        JOBS[name](spark, sample_dir), run_sql(STATEMENTS[name], sample_dir)
    )
