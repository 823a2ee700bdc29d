"""Test the gold tables: labels, click history, imputation, encoding and the wide feature store."""

import random
from datetime import date
from statistics import mean

import pytest
from pyspark.sql.functions import col

from lendwatch import schema
from lendwatch.operators import (
    applications,
    audits,
    cleaning,
    clicks,
    encoding,
    features,
)
from lendwatch.operators.labels import (
    LabelDefinition,
    get_earliest_labels,
    label_loans,
    roll_rates,
)
from lendwatch.operators.loan_types import loan_type_lists
from lendwatch.plans import gold
from lendwatch.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER
from tests.builders import (
    APR,
    AUG,
    FEB,
    JAN,
    JUL,
    MAR,
    MONTHS,
    make_dated_feed,
    labels,
    make_df,
    collect_sorted,
)
from tests.comparison import assert_same_rows


def make_clean_feeds(spark, attributes=(), financials=(), click_rows=(), ledger=()):
    raw_financials_df = make_dated_feed(spark, FINANCIALS, financials)
    return features.CleanFeeds(
        cleaning.clean_attributes(make_dated_feed(spark, ATTRIBUTES, attributes)),
        cleaning.clean_financials(raw_financials_df),
        loan_type_lists(raw_financials_df),
        cleaning.clean_clickstream(make_dated_feed(spark, CLICKSTREAM, click_rows)),
        make_clean_ledger(spark, ledger),
    )


def make_clean_ledger(spark, rows):
    return cleaning.clean_ledger(
        make_dated_feed(spark, LEDGER, ({"due_amt": 10, **row} for row in rows))
    )


def test_labels_follow_mob_and_dpd_definition(spark):
    rows = [
        {
            "loan_id": "short month",
            "snapshot_date": MAR,
            "installment_num": 6,
            "overdue_amt": 10,
        },
        {"loan_id": "long month", "installment_num": "6.0", "overdue_amt": 10},
        {
            "loan_id": "nothing due",
            "installment_num": 6,
            "overdue_amt": 10,
            "due_amt": 0,
        },
        {"loan_id": "young", "installment_num": 3, "overdue_amt": 20},
    ]
    ledger_df = make_clean_ledger(spark, rows)
    standard_labels = dict(collect_sorted(label_loans(ledger_df), "loan_id", "label"))
    assert standard_labels == {"short month": 0, "long month": 1, "nothing due": 0}
    early_labels_df = label_loans(ledger_df, LabelDefinition(mob=3, dpd=60))
    assert collect_sorted(early_labels_df, "loan_id", "label", "label_def") == [
        ("young", 1, "60dpd_3mob")
    ]


def test_extreme_arrears_keep_missed_installments_and_are_labeled_as_defaults(spark):
    overdue_amounts = (150_000, 480_000, 10**10, 10**30)
    ledger_df = make_clean_ledger(
        spark,
        ({"installment_num": 6, "overdue_amt": amount} for amount in overdue_amounts),
    )
    first_missed_date = date(773, 1, 1)
    max_int = 2**31 - 1
    assert collect_sorted(
        ledger_df, "installments_missed", "first_missed_date", "dpd"
    ) == [
        (15_000, first_missed_date, (JAN - first_missed_date).days),
        (48_000, None, 1_460_970),
        (10**9, None, max_int),
        (max_int, None, max_int),
    ]
    assert collect_sorted(label_loans(ledger_df), "label") == [(1,)] * 4


def test_no_labels_are_stored_before_the_cutoff(spark, mart):
    ledger_df = make_clean_ledger(
        spark, ({"snapshot_date": month, "installment_num": 6} for month in (MAR, JUL))
    )
    gold.write_labels(mart, ledger_df, [MAR, JUL, AUG])
    assert collect_sorted(mart.labels.read(), "snapshot_date") == [(JUL,)]


def test_selects_earliest_label_with_null_loan_id_first(spark):
    rows = [
        ("A", "L0", FEB, 0),
        ("A", "L1", JAN, 0),
        ("A", None, JAN, 1),
        (None, "L2", JAN, 1),
    ]
    assert collect_sorted(get_earliest_labels(labels(spark, rows))) == [
        ("A", None, 1, "30dpd_6mob", JAN, 3, True)
    ]


def test_roll_rates_use_max_delinquency_in_consecutive_months(spark):
    history = [
        *(("cures", JAN, 10), ("cures", FEB, -50)),
        *(("worsens", JAN, 10), ("worsens", JAN, 0), ("worsens", FEB, 900)),
        *(("skips", JAN, 10), ("skips", MAR, 10), (None, JAN, 10), (None, FEB, 10)),
    ]
    columns = ("loan_id", "snapshot_date", "overdue_amt")
    ledger_df = make_clean_ledger(spark, (dict(zip(columns, row)) for row in history))
    assert collect_sorted(roll_rates(ledger_df)) == [
        (FEB, 1, 0, 1, 0.5),
        (FEB, 1, 4, 1, 0.5),
    ]


def test_label_lags_count_application_label_pairs_by_lag(spark):
    applications_df = make_df(
        spark,
        "customer_id string, snapshot_date date",
        [(customer, FEB) for customer in "AAB"],
    )
    labels_df = labels(spark, [("A", None, month, 0) for month in (JAN, FEB, JUL, AUG)])
    assert collect_sorted(audits.label_lags(applications_df, labels_df)) == [
        (FEB, 3, 1, 2, 4, 2, 2)
    ]


def test_click_means_match_brute_force_mean_over_all_pairs(spark):
    rng = random.Random(0)
    customers = ["A", "A", "A", "a", "B", None]
    months = MONTHS[:8]

    def make_random_row(column, values):
        key = {
            "customer_id": rng.choice(customers),
            "snapshot_date": rng.choice(months),
        }
        return {**key, column: rng.choice(values)}

    click_rows = [make_random_row("fe_1", [None, -3, 8, 2**31 - 1]) for _ in range(200)]
    ledger_rows = [make_random_row("installment_num", [0, None, 1]) for _ in range(25)]

    def compute_expected_mean(customer, month):
        matched_values = [
            click["fe_1"]
            for click in click_rows
            for statement in ledger_rows
            if click["customer_id"] == statement["customer_id"] == customer
            and click["snapshot_date"] <= statement["snapshot_date"] <= month
            and not statement["installment_num"]
            and click["fe_1"] is not None
        ]
        return mean(matched_values) if matched_values else None

    keys = [(customer, month) for customer in "AaBC" for month in months]
    feeds = make_clean_feeds(spark, click_rows=click_rows, ledger=ledger_rows)
    keys_df = make_df(spark, "customer_id string, snapshot_date date", keys * 2)
    means = clicks.click_means_as_of(keys_df, feeds.clicks, feeds.ledger).collect()
    actual = {(row.customer_id, row.snapshot_date): row.avg_fe_1 for row in means}
    assert [actual.get(key) for key in keys] == pytest.approx(
        [compute_expected_mean(*key) for key in keys]
    )


def test_missing_values_are_imputed_with_monthly_mean(spark):
    values_by_customer = {"A": 1, "B": 2, "C": 4, "D": None}
    rows = [
        {"customer_id": key, "age": n, "annual_income": n}
        for key, n in values_by_customer.items()
    ]
    rows.append({"customer_id": "D", "snapshot_date": FEB})
    features_df = features.build_features(make_clean_feeds(spark, rows, rows)).filter(
        "customer_id = 'D'"
    )
    assert collect_sorted(
        features_df, "snapshot_date", "age", "annual_income", "avg_fe_1"
    ) == [
        (JAN, 2, pytest.approx(7 / 3), None),
        (FEB, 0, 0.0, None),
    ]


def test_duplicate_key_fanout_matches_coverage_report(spark):
    attributes = [{}, {}, {"customer_id": "B"}, {"customer_id": None}]
    feeds = make_clean_feeds(spark, attributes, [{}, {}, {}, {"customer_id": None}])
    coverage_df = applications.join_coverage(feeds.attributes, feeds.financials)
    assert collect_sorted(coverage_df) == [(JAN, 1, 1, 0, 1, 18, 2)]
    assert features.build_features(feeds).count() == 18


def test_wide_store_round_trips_special_and_conflicting_column_names(spark, mart):
    attributes = [
        {"occupation": "Field `Tech`"},
        {"snapshot_date": FEB, "occupation": "BAKER"},
    ]
    loan_types = "Age, Name, Occupation Baker, J.R. Loan, J.R. Loan"
    feeds = make_clean_feeds(
        spark, attributes, [{"type_of_loan": loan_types}, {"snapshot_date": FEB}]
    )
    gold.write_features(mart, feeds, [JAN, FEB, MAR])
    stored_df = cleaning.require_no_personal_data(mart.features.read())
    assert_same_rows(
        features.to_compact_format(stored_df), features.build_features(feeds)
    )
    assert mart.features.read([JAN]).first()["j.r._loan"] == 2
    assert mart.features.read([FEB]).columns == [
        *schema.FEATURES.names,
        "occupation_baker",
    ]


def test_month_without_applications_clears_its_feature_partition(spark, mart):
    gold.write_features(mart, make_clean_feeds(spark, [{}], [{}]), [JAN])
    gold.write_features(mart, make_clean_feeds(spark), [JAN])
    assert mart.features.read().isEmpty()


def test_categories_are_indexed_by_frequency_with_null_last(spark):
    counts = [
        (APR, "job", value, n) for value, n in ((None, 9), ("b", 1), ("B", 1), ("c", 2))
    ]
    schema_ddl = "snapshot_date date, column_name string, value string, weight long"
    indexed_df = encoding.index_by_frequency(make_df(spark, schema_ddl, counts))
    assert collect_sorted(indexed_df, "category_index", "category", "indicator") == [
        (0, "c", "job_c"),
        (1, "B", "job_b"),
        (2, "b", "job_b"),
        (3, None, None),
    ]


def test_unknown_categories_encode_as_all_zeros(spark):
    df = make_df(spark, "category string", [("b",), ("b",), ("a",), ("new",), (None,)])
    vocabulary = encoding.fit_vocabulary(df.filter(col("category") != "new"))
    encoded = dict(encoding.with_one_hot(df, vocabulary).collect())
    assert encoded == {"b": [1, 0], "a": [0, 1], "new": [0, 0], None: [0, 0]}
