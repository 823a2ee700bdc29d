"""Tests for PSI and performance metrics against brute-force references, and monitoring updates."""

import math
import random
from itertools import pairwise, product
from pathlib import Path
from statistics import mean

import numpy as np
import pytest

from lendwatch.operators import performance, stability
from lendwatch.plans import monitoring
from lendwatch.schema import MONTH
from tests.builders import (
    APR,
    FEB,
    JAN,
    JUN,
    MAR,
    MAY,
    files_in,
    labels,
    make_scores,
    make_df,
    collect_sorted,
)
from tests.comparison import assert_same_rows

LABELED_PREDICTIONS_SCHEMA = (
    "snapshot_date date, probability double, prediction int, label int"
)


def reference_psi(baseline, current, edges=None) -> float:
    edges = (
        np.percentile(baseline, range(10, 100, 10)).round(8) if edges is None else edges
    )
    baseline_dist, current_dist = (
        np.bincount(np.searchsorted(edges, values, "right"), minlength=len(edges) + 1)
        / (len(values) + 1e-6)
        + 1e-6
        for values in (baseline, current)
    )
    return round(
        float(
            (
                (current_dist - baseline_dist) * np.log(current_dist / baseline_dist)
            ).sum()
        ),
        4,
    )


def reference_auc(rows) -> float:
    positives, negatives = (
        [row[1] for row in rows if row[3] == label] for label in (1, 0)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    )


@pytest.fixture(scope="module")
def monthly_values() -> dict:
    rng = random.Random(0)
    return {
        JAN: [round(rng.random(), 4) for _ in range(1_500)],
        FEB: [round(rng.betavariate(2, 5), 1) for _ in range(700)],
        APR: [0.25] * 40,
        MAY: [0.9],
        JUN: [0.9],
    }


@pytest.fixture
def late_book(spark):
    """Return scores and late-arriving labels.

    January's scores match both classes by March; a label contradicting its score arrives in May.
    """
    score_rows = [
        ("A", JAN, 0.9),
        ("B", JAN, 0.4),
        ("C", JAN, 0.2),
        ("D", FEB, 0.6),
        ("A", APR, 0.1),
    ]
    label_rows = [
        ("A", None, FEB, 1),
        ("B", None, MAR, 0),
        ("C", None, MAY, 1),
        ("A", None, MAY, 0),
    ]
    return make_scores(
        spark, [(customer_id, None, *rest) for customer_id, *rest in score_rows]
    ), labels(spark, label_rows)


def test_score_stability_uses_previous_scored_month_as_baseline(spark, monthly_values):
    rows = [
        ("A", None, month, score)
        for month, values in monthly_values.items()
        for score in values
    ]
    psi_df = stability.score_stability(stability.score_counts(make_scores(spark, rows)))
    expected = [
        (
            month,
            prev_month,
            reference_psi(monthly_values[prev_month], monthly_values[month]),
        )
        for prev_month, month in pairwise(monthly_values)
    ]
    assert collect_sorted(psi_df, MONTH, "baseline_date", "psi") == [
        (JAN, None, None),
        *expected,
    ]
    assert expected[-1] == (JUN, MAY, 0.0)


@pytest.mark.parametrize("n_bins", [2, 20])
def test_psi_bin_count_is_configurable(spark, monthly_values, n_bins):
    rows = [
        ("A", None, month, score)
        for month in (JAN, FEB)
        for score in monthly_values[month]
    ]
    psi_df = stability.score_stability(
        stability.score_counts(make_scores(spark, rows)), n_bins=n_bins
    )
    edges = np.quantile(monthly_values[JAN], np.arange(1, n_bins) / n_bins).round(8)
    assert collect_sorted(psi_df, "psi")[1] == (
        reference_psi(monthly_values[JAN], monthly_values[FEB], edges),
    )


def test_feature_stability_is_exact_or_within_rank_tolerance(spark, monthly_values):
    imputed = {
        month: sorted([0.0, 0.0, *values]) for month, values in monthly_values.items()
    }
    with_missing = {
        month: [None, math.nan, *values] for month, values in monthly_values.items()
    }
    rows = [
        (month, value) for month, values in with_missing.items() for value in values
    ]
    features_df = make_df(spark, "snapshot_date date, x double", rows)
    exact = collect_sorted(stability.feature_stability(features_df), MONTH, "psi")
    assert exact == [
        (month, reference_psi(imputed[prev_month], imputed[month]))
        for prev_month, month in pairwise(imputed)
    ]

    approximate = stability.approximate_feature_stability(features_df).collect()
    assert len(approximate) == len(exact)
    for row in approximate:
        baseline, current = imputed[row.baseline_date], imputed[row.snapshot_date]
        assert (row.n_baseline, row.n_current) == (len(baseline), len(current))
        assert row.psi == reference_psi(baseline, current, row.edges)
        for percentile, edge in zip(range(10, 100, 10), row.edges, strict=True):
            min_rank, max_rank = (
                (percentile + margin) * len(baseline) / 100 for margin in (-1, 1)
            )
            assert (
                edge in baseline[max(0, math.floor(min_rank) - 1) : math.ceil(max_rank)]
            )


def test_labels_join_on_loan_id_only_in_months_with_loan_ids(spark):
    score_keys = [(customer_id, None, JAN) for customer_id in "AB"] + [
        ("A", loan_id, FEB) for loan_id in ("L1", "L2", None)
    ]
    labels_df = labels(spark, [("A", "L1", MAR, 1), ("A", "L2", APR, 0)])
    matched_df = performance.match_labels(
        make_scores(spark, [(*key, 0.5) for key in score_keys]), labels_df
    )
    assert collect_sorted(
        matched_df, MONTH, "customer_id", "loan_id", "matched_on", "label"
    ) == [
        (JAN, "A", None, "customer", 1),
        (JAN, "B", None, "customer", None),
        (FEB, "A", None, "loan", None),
        (FEB, "A", "L1", "loan", 1),
        (FEB, "A", "L2", "loan", None),
    ]


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rng = random.Random(0)
    random_rows = [
        (JAN, rng.randrange(9) / 8, 0, rng.choice([0, 1, None])) for _ in range(300)
    ]
    df = make_df(
        spark,
        LABELED_PREDICTIONS_SCHEMA,
        [*random_rows, (FEB, 0.3, 0, 0), (FEB, 0.3, 0, 1), (MAR, 0.9, 1, 1)],
    )
    metrics_df = performance.compute_metrics(
        performance.count_outcomes(df, [MONTH]), [MONTH]
    )
    assert collect_sorted(metrics_df, MONTH, "auc", "precision") == [
        (JAN, pytest.approx(reference_auc(random_rows)), 0.0),
        (FEB, 0.5, 0.0),
        (MAR, None, None),
    ]


def test_approximate_auc_is_accurate_for_small_samples_and_clustered_scores(spark):
    rng = random.Random(0)
    clustered_sample = [
        (JAN, 0.5 + rng.gauss(label, 1) / 1e9, 0, label) for label in [0, 0, 1] * 600
    ]
    small_sample = [(FEB, rng.randrange(4) / 4, 0, label) for label in [0, 1] * 3 + [0]]
    df = make_df(
        spark,
        LABELED_PREDICTIONS_SCHEMA,
        [*clustered_sample, *small_sample, (MAR, 0.1, 0, 0), (APR, 0.1, 0, None)],
    )
    assert collect_sorted(performance.approximate_auc(df, [MONTH])) == [
        (JAN, 600, 1_200, pytest.approx(reference_auc(clustered_sample), abs=0.005)),
        (FEB, 3, 4, pytest.approx(reference_auc(small_sample), abs=0.005)),
        (MAR, 0, 1, None),
        (APR, 0, 0, None),
    ]


def test_separation_and_calibration(spark):
    rows = [
        (JAN, 0.0, 0, 0),
        (JAN, 0.5, 0, 0),
        *[(JAN, 0.5, 0, 1)] * 2,
        (FEB, 1.0, 1, 0),
    ]
    matched_df = make_df(
        spark, LABELED_PREDICTIONS_SCHEMA, [*rows, (MAR, 0.5, 0, None)]
    )
    assert collect_sorted(
        performance.separation_and_calibration(matched_df, [MONTH])
    ) == [
        (JAN, 4, 0.5, 0.1875, -0.125),
        (FEB, 1, None, 1.0, 1.0),
    ]


def test_batch_label_backfill_matches_incremental_and_is_idempotent(mart, late_book):
    months = [JAN, FEB, MAR, APR, MAY]
    for month in months:
        monitoring.write_monitoring_records(mart, *late_book, [month])
        monitoring.backfill_late_labels(mart, *late_book, [month])
    incremental_result = mart.monitoring.read().toArrow()
    assert collect_sorted(
        mart.monitoring.read(), MONTH, "labels_as_of", "n_matched", "auc"
    ) == [
        (JAN, MAR, 2, 1.0),
        (FEB, None, None, None),
        (APR, None, None, None),
    ]

    monitoring.write_monitoring_records(mart, *late_book, months)
    monitoring.backfill_late_labels(mart, *late_book, months)
    assert_same_rows(mart.monitoring.read(), incremental_result)

    files_before = files_in(mart.monitoring.root)
    monitoring.backfill_late_labels(mart, *late_book, months)
    assert files_in(mart.monitoring.root) == files_before


def test_recompute_overwrites_metrics_idempotently_and_refreshes_dashboard(
    spark, mart, late_book
):
    monitoring.write_monitoring_records(mart, *late_book, [JAN, FEB], labels_as_of=MAR)
    recomputed_df = monitoring.recompute_performance(mart, *late_book)
    assert collect_sorted(recomputed_df, MONTH, "auc_before", "auc", "changed") == [
        (JAN, 1.0, 0.5, True),
        (FEB, None, None, False),
    ]
    series_df, status_df, histogram_df = (
        spark.read.parquet(f"{mart.dashboard_folder}/{name}")
        for name in ("series", "status", "score_histogram")
    )
    assert collect_sorted(
        series_df, "month_label", "is_latest_auc", "below_alert", "actual_default_rate"
    ) == [
        ("2023-01", True, True, 0.6667),
        ("2023-02", False, None, 0.6667),
    ]
    assert collect_sorted(status_df, MONTH, "auc", "n_months_waiting") == [
        (JAN, 0.5, 1)
    ]
    assert collect_sorted(
        histogram_df.filter("n_rows > 0"), MONTH, "bin", "risk_band"
    ) == [(APR, 10, "low")]

    files_before = files_in(mart.monitoring.root)
    assert (
        monitoring.recompute_performance(mart, *late_book).filter("changed").isEmpty()
    )
    assert files_in(mart.monitoring.root) == files_before


def test_recompute_is_noop_without_monitoring_records(mart, late_book):
    assert monitoring.recompute_performance(mart, *late_book).isEmpty()
    assert not Path(mart.root).exists()


def test_dashboard_handles_missing_metric_columns(spark, mart, late_book):
    make_df(spark, "psi double", [(0.3,)]).write.parquet(mart.monitoring.folder(JAN))
    assert monitoring.write_dashboard(mart, late_book[0])
    series_df = spark.read.parquet(f"{mart.dashboard_folder}/series")
    assert collect_sorted(series_df, "auc", "psi_band") == [(None, "Retrain")]
