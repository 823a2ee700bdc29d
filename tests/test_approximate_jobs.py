"""Check that approximate jobs stay within their error bounds of exact DuckDB results."""

import math

import pytest

from lendwatch.queries import cleaning, drift, monitoring
from lendwatch.queries.sql import load_statements
from lendwatch.schema import MONTH
from tests.builders import collect_sorted
from tests.comparison import run_sql

STATEMENTS = load_statements()


def get_exact_rows(name: str, data_dir: str) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in run_sql(STATEMENTS[name], data_dir).to_pylist()
    )


def get_sorted_values(name: str, group_col: str, data_dir: str) -> dict[tuple, list]:
    statement = f"""
        SELECT {MONTH}, {group_col}, list(value ORDER BY value) AS ordered
        FROM ({STATEMENTS[name]}) WHERE value IS NOT NULL GROUP BY ALL
    """
    rows = run_sql(statement, data_dir).to_pylist()
    return {(row[MONTH], row[group_col]): row["ordered"] for row in rows}


def get_values_within_rank_tolerance(sorted_values: list, percentile: int) -> list:
    min_rank, max_rank = (
        (percentile + margin) * len(sorted_values) / 100 for margin in (-1, 1)
    )
    return sorted_values[max(0, math.floor(min_rank) - 1) : math.ceil(max_rank)]


def test_approximate_customer_counts_are_within_tolerance(spark, large_data_dir):
    assert collect_sorted(
        cleaning.distinct_customers_approx(spark, large_data_dir)
    ) == [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in get_exact_rows("distinct_customers", large_data_dir)
    ]


def test_approximate_auc_is_within_tolerance(spark, large_data_dir):
    assert collect_sorted(monitoring.auc_approx(spark, large_data_dir)) == [
        (*counts, auc and pytest.approx(auc, abs=0.005))
        for *counts, auc in get_exact_rows("auc_by_month", large_data_dir)
    ]


def test_approximate_outlier_caps_are_within_rank_tolerance(spark, large_data_dir):
    values = get_sorted_values("uncapped_values", "column_name", large_data_dir)
    caps = (
        cleaning.outlier_caps_approx(spark, large_data_dir)
        .filter("n_values > 0")
        .collect()
    )
    assert len(caps) == len(values)
    for month, name, n_values, cap, n_capped in caps:
        sorted_values = values[month, name]
        assert cap in get_values_within_rank_tolerance(sorted_values, 97)
        assert (n_values, n_capped) == (
            len(sorted_values),
            sum(value > cap for value in sorted_values),
        )


def test_approximate_feature_deciles_are_within_rank_tolerance(spark, large_data_dir):
    values = get_sorted_values("feature_cells", "feature", large_data_dir)
    months = sorted({month for month, _ in values})
    drift_rows = drift.feature_drift_approx(spark, large_data_dir).collect()
    assert len(drift_rows) == sum(month > months[0] for month, _ in values)
    for row in drift_rows:
        baseline = values[months[months.index(row.snapshot_date) - 1], row.feature]
        for percentile, edge in zip(range(10, 100, 10), row.edges, strict=True):
            assert edge in get_values_within_rank_tolerance(baseline, percentile)
