"""Tests for concept drift and model decay on synthetic loans whose debt-label correlation flips."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendwatch.operators.concept_drift import correlation_shifts
from lendwatch.operators.performance import with_future_label
from lendwatch.plans.backtest import DECAY_SCHEMA, compute_monthly_auc_decay
from lendwatch.queries import drift
from lendwatch.schema import MONTH
from tests.builders import (
    APR,
    AUG,
    FEB,
    JAN,
    JUL,
    MAR,
    MAY,
    make_features_and_labels,
    make_df,
    collect_sorted,
)


@pytest.fixture
def reversed_book(spark) -> tuple[DataFrame, DataFrame]:
    """Return features and labels, with labels flipped from April (March applications) onward."""
    features_df, labels_df = make_features_and_labels(spark, JUL)
    label = col("label")
    flipped_label = when(col(MONTH) >= APR, 1 - label).otherwise(label)
    return features_df, labels_df.withColumn("label", flipped_label)


def test_fisher_z_test_detects_correlation_reversal_in_onset_month(reversed_book):
    labeled_df = with_future_label(*reversed_book)
    results = {row[:2]: row for row in correlation_shifts(labeled_df).collect()}
    shifted_keys = {key for key, row in results.items() if row.shifted}
    assert {key for key in shifted_keys if key[0] <= MAR} == {
        (MAR, "debt"),
        (MAR, "debt_again"),
    }
    assert {feature for _, feature in shifted_keys} == {"debt", "debt_again"}

    by_month = dict(list(labeled_df.toPandas().groupby(MONTH)))
    *prior_z, current_z = np.arctanh(
        [by_month[month].debt.corr(by_month[month].label) for month in (JAN, FEB, MAR)]
    )
    z_score = (current_z - np.mean(prior_z)) / math.sqrt(1 / 77 + 1 / 154)
    expected = (80, np.tanh(current_z), np.tanh(np.mean(prior_z)), z_score)
    assert results[MAR, "debt"][2:6] == pytest.approx(expected, abs=1e-4)


def test_tiny_constant_and_perfectly_correlated_samples_are_not_compared(spark):
    rows = [(JAN, 1.0, 1), (JAN, 2.0, 0), (JAN, 3.0, 1)]
    rows += [(FEB, None, 0), (FEB, math.nan, 1)] * 2 + [
        (MAR, 5.0, 1),
        (MAR, None, 0),
    ] * 2
    rows += [
        (month, debt, label)
        for month in (APR, MAY)
        for debt in (1.0, 2.0)
        for label in (0, 1)
    ]
    labeled_df = make_df(spark, "snapshot_date date, debt double, label int", rows)
    assert [row[2:] for row in collect_sorted(correlation_shifts(labeled_df))] == [
        (3, 0.0, None, None, False),
        (4, None, None, None, False),
        (4, 1.0, None, None, False),
        (4, 0.0, None, None, False),
        (4, 0.0, 0.0, 0.0, False),
    ]
    assert correlation_shifts(labeled_df.limit(0)).isEmpty()


def test_pre_drift_model_underperforms_retrained_model(reversed_book):
    decay_df = compute_monthly_auc_decay(*reversed_book, [JAN, FEB, JUL])
    results = {row[:2]: row for row in decay_df.collect()}
    assert decay_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in DECAY_SCHEMA
    ]
    assert len(results) == 7 and all(
        month > training_date > JAN for month, training_date in results
    )
    assert {row.n_outcomes for row in results.values()} == {80}
    assert results[MAR, FEB].auc > 0.8 and results[APR, FEB].auc < 0.2
    stale = results[AUG, FEB]
    retrained = results[AUG, JUL]
    assert retrained.auc > 0.6 and retrained.auc_lost == 0
    assert stale.auc_lost == pytest.approx(retrained.auc - stale.auc, abs=2e-4)


def test_auc_decay_is_empty_without_trained_model(reversed_book):
    assert compute_monthly_auc_decay(*reversed_book, [JAN]).isEmpty()


def test_concept_drift_flags_brokered_month_in_sample_data(spark, large_data_dir):
    shifted_rows = drift.concept_drift(spark, large_data_dir).where("shifted").collect()
    brokered_rows = [row for row in shifted_rows if row[MONTH] == date(2023, 9, 1)]
    assert any(
        abs(row.correlation) < abs(row.earlier_correlation) for row in brokered_rows
    )


def test_retraining_improves_auc_on_sample_data(spark, large_data_dir):
    last_month_df = drift.model_decay(spark, large_data_dir).where(
        col(MONTH) == date(2024, 12, 1)
    )
    (_, oldest_loss), _, (_, newest_loss) = collect_sorted(
        last_month_df, "training_date", "auc_lost"
    )
    assert oldest_loss > 0.05 and newest_loss == 0
