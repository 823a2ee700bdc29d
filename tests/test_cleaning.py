"""Test the silver-layer cleaning rules and audits on synthetic dirty data."""

import math
import random
from datetime import date
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from lendwatch.operators import audits, cleaning, outliers
from lendwatch.sources.feeds import ATTRIBUTES, FINANCIALS, LEDGER
from tests.builders import (
    FEB,
    JAN,
    JUL,
    MAR,
    make_dated_feed,
    make_raw_feed,
    make_df,
    collect_sorted,
)


def test_clean_attributes_validates_age_and_drops_pii(spark):
    ages = {
        "34_": 34,
        "120.9": 120,
        "-0.5": 0,
        "121": None,
        "-321": None,
        "9" * 11: None,
    }
    cleaned_df = cleaning.clean_attributes(
        make_dated_feed(spark, ATTRIBUTES, ({"age": age} for age in ages))
    )
    assert [row.age for row in cleaned_df.collect()] == list(ages.values())
    assert cleaned_df.columns == ["customer_id", "age", "occupation", "snapshot_date"]


def test_only_exact_placeholder_becomes_null(spark):
    df = make_dated_feed(
        spark,
        ATTRIBUTES,
        ({"occupation": value} for value in ("_" * 7, "_" * 6, " Baker")),
    )
    occupations = collect_sorted(cleaning.clean_attributes(df), "occupation")
    assert occupations == [(None,), (" Baker",), ("_" * 6,)]


def test_pii_column_check_is_case_insensitive(spark):
    with pytest.raises(cleaning.PersonalDataError, match="SSN"):
        cleaning.require_no_personal_data(make_df(spark, "age int, SSN string", []))


def test_financial_fields_are_parsed(spark):
    raw_record = {
        "annual_income": "52312.68_",
        "num_bank_accounts": "-1.9",
        "num_of_loan": "-1",
        "delay_from_due_date": "-0.7",
        "interest_rate": "3000000000",
        "credit_history_age": "22\tYears and 1 months",
        "payment_behaviour": "High_spent_Small_value_payments",
        "credit_mix": "_",
    }
    row = (
        cleaning.clean_financials(make_dated_feed(spark, FINANCIALS, [raw_record]))
        .first()
        .asDict()
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "customer_id": "A",
        "snapshot_date": JAN,
        "annual_income": 52312.68,
        "num_bank_accounts": -1.0,
        "delay_from_due_date": 0,
        "credit_history_age_year": 22,
        "payment_behaviour_spent": "High",
        "payment_behaviour_value": "Small",
    }


def test_outliers_are_capped_at_monthly_percentile(spark):
    january_rows = [(JAN, value) for value in [*range(1, 100), 2**31 - 1, None]]
    df = make_df(
        spark, "snapshot_date date, x int", [*january_rows, (FEB, 5_000), (MAR, None)]
    )
    capped_rows = [(JAN, value) for value in [None, *range(1, 98), 97, 97, 97]]
    assert collect_sorted(outliers.cap_outliers(df, ["x"])) == [
        *capped_rows,
        (FEB, 5_000),
        (MAR, None),
    ]


def test_approximate_caps_are_within_one_percent_rank_error(spark):
    values = sorted(random.Random(0).choices(range(-1_000, 10**6), k=20_000))
    rows = [*((JAN, value) for value in values), (JAN, None), (FEB, 4), (MAR, None)]
    df = make_df(spark, "snapshot_date date, x int", rows).repartition(16)
    report_df = outliers.approximate_cap_report(df, ["x"])
    jan_row, feb_row, mar_row = collect_sorted(
        report_df, "snapshot_date", "n_values", "cap", "n_capped"
    )
    _, n_values, cap, n_capped = jan_row
    assert cap in values[19_199:19_600]
    assert (n_values, n_capped) == (20_000, sum(value > cap for value in values))
    assert (feb_row, mar_row) == ((FEB, 1, 4.0, 0), (MAR, 0, None, 0))


@pytest.mark.parametrize(
    ("month", "due", "overdue", "state"),
    [
        (JUL, "100", "0", (0, None, 0)),
        (JUL, "100", "100", (1, date(2023, 6, 1), 30)),
        (MAR, "100", "0.01", (1, FEB, 28)),
        (date(2024, 3, 1), "100", "100", (1, date(2024, 2, 1), 29)),
        (JUL, "0", "50", (0, None, None)),
        (JUL, "1,250.00", "50", (0, None, None)),
        (JUL, "100", "-250", (-2, None, 0)),
        (JUL, " 0.10 ", "0.30", (3, date(2023, 4, 1), 91)),
    ],
)
def test_clean_ledger_derives_delinquency_fields(spark, month, due, overdue, state):
    statement = {"snapshot_date": month, "due_amt": due, "overdue_amt": overdue}
    cleaned_df = cleaning.clean_ledger(make_dated_feed(spark, LEDGER, [statement]))
    assert (
        cleaned_df.select("installments_missed", "first_missed_date", "dpd").first()
        == state
    )


def test_missed_installments_match_exact_arithmetic(spark):
    amounts = [f"{cents / 100:.2f}" for cents in (*range(-9, 0), *range(1, 60), 9_999)]
    pairs = list(product(amounts, amounts))
    statements = ({"overdue_amt": overdue, "due_amt": due} for overdue, due in pairs)
    cleaned_df = cleaning.clean_ledger(make_dated_feed(spark, LEDGER, statements))
    expected = [math.ceil(Fraction(overdue) / Fraction(due)) for overdue, due in pairs]
    assert [row.installments_missed for row in cleaned_df.collect()] == expected


def test_clean_ledger_handles_extreme_amounts(spark):
    amounts = ("9" * 400, "9" * 25, "0." + "0" * 30 + "1", "-" + "9" * 19, "1", None)
    statements = [
        {"overdue_amt": overdue, "due_amt": due, "installment_num": overdue}
        for overdue, due in product(amounts, amounts)
    ]
    cleaned_rows = cleaning.clean_ledger(
        make_dated_feed(spark, LEDGER, statements).repartition(2)
    ).collect()
    assert len(cleaned_rows) == len(statements)
    assert {row.mob for row in cleaned_rows} == {0, 1}


def test_every_raw_row_gets_a_load_status(spark):
    statuses = {
        None: "missing",
        "": "missing",
        "2023-1-1": "malformed",
        "2023-13-01": "malformed",
        "2022-12-15": "mid_month",
        "2023-03-01": "outside_schedule",
        "2023-02-01": "loaded",
    }
    df = make_raw_feed(
        spark, ATTRIBUTES, ({"snapshot_date": text} for text in statuses)
    )
    assert (
        dict(df.select("snapshot_date", audits.load_status([JAN, FEB])).collect())
        == statuses
    )


def test_cleaning_losses_distinguish_empty_from_rejected_values(spark):
    df = make_dated_feed(
        spark, ATTRIBUTES, ({"age": age} for age in (None, "", "n/a", "500", "30_"))
    )
    assert collect_sorted(audits.cleaning_losses(df, ATTRIBUTES.name)) == [
        (JAN, "age", 2, 2, 1),
        (JAN, "occupation", 5, 0, 0),
    ]


def test_customer_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    def make_customers(month, start, end):
        customer_id = col("id").cast("string").alias("customer_id")
        return spark.range(start, end).select(
            customer_id, lit(month).alias("snapshot_date")
        )

    blank_ids_df = make_df(
        spark, "customer_id string, snapshot_date date", [("", MAR), (None, MAR)]
    )
    df = (
        make_customers(JAN, 0, 90_000)
        .union(make_customers(FEB, 60_000, 120_000))
        .union(blank_ids_df)
    )
    baseline, with_duplicates = (
        collect_sorted(
            audits.estimated_customer_volume(
                audits.union_with_source({"feed": feed_df}), "feed"
            )
        )
        for feed_df in (df, df.union(df).repartition(5))
    )
    estimates = [estimate for row in baseline for estimate in row[3:]]
    assert estimates == pytest.approx(
        [90_000, 90_000, 60_000, 120_000, 1, 120_001], rel=0.05
    )
    assert [row[3:] for row in with_duplicates] == [row[3:] for row in baseline]


def test_ledger_diff_counts_duplicate_rows(spark):
    paid = {
        "loan_id": "L1",
        "snapshot_date": JUL,
        "installment_num": 6,
        "due_amt": "10",
    }
    unpaid = {**paid, "overdue_amt": "10"}
    current = [paid, paid, unpaid, {"snapshot_date": MAR}]
    corrected = [{**paid, "due_amt": "10.00"}, unpaid, unpaid]
    versions = (
        cleaning.clean_ledger(make_dated_feed(spark, LEDGER, rows))
        for rows in (current, corrected)
    )
    assert collect_sorted(audits.diff_ledgers(*versions)) == [
        (MAR, 0, 1, 0, 0, 0),
        (JUL, 2, 1, 1, 1, 2),
    ]
