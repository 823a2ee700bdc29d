"""Tests for AUC confidence intervals and portfolio at risk against hand-computed values."""

import math

import pytest

from lendwatch.operators.labels import balances_at_risk
from lendwatch.operators.performance import auc_confidence_interval
from lendwatch.schema import MONTH
from tests.builders import FEB, JAN, MAR, make_df, collect_sorted


def test_auc_confidence_interval_requires_two_rows_per_class(spark):
    rows = [
        (JAN, 0.9, 1),
        (JAN, 0.5, 1),
        (JAN, 0.5, 0),
        (JAN, 0.1, 0),
        (JAN, 0.7, None),
    ]
    rows += [(FEB, 0.9, 1), (FEB, 0.1, 0), (FEB, 0.1, 0), (MAR, 0.3, 0)]
    matched_df = make_df(
        spark, "snapshot_date date, probability double, label int", rows
    )
    january, *other_months = collect_sorted(
        auc_confidence_interval(matched_df.selectExpr("*", "0 as prediction"), [MONTH])
    )
    # Each class has DeLong placement values of 1 and 0.75, so the variance of their mean is 1/64.
    std_error = math.sqrt(2 / 64)
    assert january[1:] == pytest.approx(
        (2, 2, 0.875, std_error, 0.875 - 1.96 * std_error, 1.0)
    )
    assert other_months == [
        (FEB, 1, 2, 1.0, None, None, None),
        (MAR, 0, 1, None, None, None, None),
    ]


def test_balances_at_risk_deduplicates_loan_statements(spark):
    rows = [("late", JAN, 300.0, 60), ("late", JAN, 300.0, 0), ("due", JAN, 100.0, 30)]
    rows += [
        ("unknown", JAN, 600.0, None),
        ("repaid", JAN, 0.0, 90),
        (None, JAN, 50.0, 90),
    ]
    ledger_df = make_df(
        spark, "loan_id string, snapshot_date date, balance double, dpd int", rows
    )
    assert collect_sorted(balances_at_risk(ledger_df)) == [
        (JAN, 3, 1_000.0, 0.4, 0.3, 0.0)
    ]
    assert balances_at_risk(ledger_df.limit(0)).isEmpty()
