"""Test column expressions on edge cases and against plain Python, using synthetic dirty text."""

import math
import re
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lendwatch.functions import parsing, policy
from lendwatch.functions.numeric import zero_filled_array, reported
from lendwatch.schema import DOUBLE
from tests.builders import evaluate, make_df

SHORT_TEXTS = [
    "".join(chars)
    for length in range(5)
    for chars in product("07.-+ _e", repeat=length)
]


def assert_maps(spark, function, cases, *input_type):
    assert dict(zip(cases, evaluate(spark, function, cases, *input_type))) == cases


def test_embedded_number_extracts_first_match(spark):
    cases = {
        "52312.68_": "52312.68",
        "_-5_": "-5",
        "1,000": "1",
        "640.": "640",
        "3e4": "3",
        ".75": ".75",
        "see note " * 2_000 + "12": "12",
        "４２": None,
        "NaN": None,
        "": None,
        None: None,
    }
    assert_maps(spark, parsing.embedded_number, cases)


def test_plain_integer_truncates_decimals_and_rejects_invalid_input(spark):
    cases = {
        " 64 ": 64,
        "-2.7": -2,
        "+19": 19,
        "-.5": 0,
        "0." + "9" * 40: 0,
        "0" * 40 + "7": 7,
        "2147483647.9": 2_147_483_647,
        "-2147483648": -2_147_483_648,
        "2147483648": None,
        "1,204": None,
        "\t5": None,
        "5\n": None,
        None: None,
    }
    assert_maps(spark, parsing.plain_integer, cases)


def test_number_parsing_matches_python_on_all_short_strings(spark):
    is_plain_number = re.compile(r" *[-+]?(\d+\.?\d*|\.\d+) *").fullmatch
    numbers = [Decimal(text) if is_plain_number(text) else None for text in SHORT_TEXTS]
    doubles = evaluate(
        spark, lambda text: parsing.plain_number(text).cast("double"), SHORT_TEXTS
    )
    assert doubles == [number and float(number) for number in numbers]
    integers = evaluate(spark, parsing.plain_integer, SHORT_TEXTS)
    assert integers == [number and int(number) for number in numbers]


def test_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    invalid_dates = (
        "2023-02-29",
        "2024-3-1",
        "2024/03/01",
        "2024-03-01 ",
        "2024-03-01T00",
        "",
        None,
    )
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert_maps(spark, parsing.iso_date, cases)


def test_loan_lists_are_split_trimmed_and_normalised(spark):
    cases = {
        "Pawn Loan, Boat Loan, and Pawn Loan": ["boat_loan", "pawn_loan", "pawn_loan"],
        "Salary-Advance Loan and CRÉDIT J.R.": ["crédit_j.r.", "salary-advance_loan"],
        "Boat AND Sandy  Loan": ["boat_and_sandy__loan"],
        "\tBoat ,, ": ["boat"],
        " , ": [],
        None: [],
    }
    assert_maps(spark, parsing.loan_type_list, cases)


@given(
    st.lists(
        st.floats(-1e15, 1e15)
        | st.integers(-(10**9), 10**9).map(lambda n: (2 * n + 1) / 20_000),
        min_size=100,
    )
)
def test_reported_values_are_rounded_half_to_even(spark, values):
    step = Decimal("0.0001")
    expected = [
        float(Decimal(repr(value)).quantize(step, ROUND_HALF_EVEN)) for value in values
    ]
    assert evaluate(spark, reported, values, DOUBLE) == expected


def test_zero_filled_array_fills_null_nan_and_missing_columns(spark):
    df = make_df(spark, "`a.b` int, `c``d` double, e double", [(3, math.nan, None)])
    filled = df.select(
        zero_filled_array(["e", "absent", "a.b", "c`d"], df.columns)
    ).first()[0]
    assert filled == [0.0, 0.0, 3.0, 0.0]


def test_bands_include_their_lower_bound(spark):
    stable, minor, major = policy.PSI_STATUSES
    statuses = {0.0999: stable, 0.10: minor, 0.2499: minor, 0.25: major, None: None}
    assert_maps(spark, policy.psi_status, statuses, DOUBLE)
    bands = {0.2999: "low", 0.3: "medium", 0.6999: "medium", 0.7: "high"}
    assert_maps(spark, policy.risk_band, bands, DOUBLE)


@pytest.mark.parametrize(
    ("auc", "psi", "verdict"),
    [
        (0.70, 0.0999, ("No action", None)),
        (None, None, ("No action", None)),
        (0.65, None, ("Review", "auc")),
        (0.69, 0.10, ("Review", "both")),
        (0.69, 0.25, ("Retrain", "psi")),
        (0.64, 0.10, ("Retrain", "auc")),
        (0.64, 0.25, ("Retrain", "both")),
    ],
)
def test_governance_decision_applies_auc_and_psi_thresholds(spark, auc, psi, verdict):
    metrics_df = make_df(spark, "auc double, psi double", [(auc, psi)])
    decisions_df = metrics_df.withColumns(
        policy.governance_decision(col("auc"), col("psi"))
    )
    assert decisions_df.select("action", "reason").first() == verdict
