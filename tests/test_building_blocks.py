"""Check the general-purpose distributed operators against brute-force implementations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from lendwatch import frames
from lendwatch.operators.histogram import equal_width_histogram
from lendwatch.operators.moments import feature_moments
from lendwatch.operators.ordering import with_group_index, with_row_numbers
from lendwatch.operators.quantiles import few_values_at_ranks, values_at_ranks
from lendwatch.operators.skew import prefilter_by_keys, salted_join
from lendwatch.session import map_concurrently
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def samples() -> dict[str, list[float]]:
    rng = random.Random(0)
    distributions = {
        "single": [4.0],
        "signed": [rng.gauss(0, 50) for _ in range(3_000)],
        "mostly_zero": [0.0] * 2_000 + [rng.random() / 1_000 for _ in range(1_000)],
        "far_and_narrow": [1e9 + 50] + [1e9 + rng.random() / 100 for _ in range(3_000)],
        "extreme": [
            -math.inf,
            -1.7e308,
            -5e-324,
            0.0,
            5e-324,
            1e-323,
            1.7e308,
            math.inf,
        ],
    }
    return {name: sorted(values) for name, values in distributions.items()}


@pytest.fixture(scope="module")
def sample_rows(spark, samples):
    rows = ((name, value, 1) for name, values in samples.items() for value in values)
    return make_df(spark, "sample string, value double, n long", rows).repartition(5)


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def sevenths(total):
    return array(*(floor((total - 1) * step / 7) for step in range(8)))


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("find", [values_at_ranks, few_values_at_ranks])
def test_values_at_ranks_match_sorted_group(samples, sample_rows, find):
    assert collect_sorted(find(sample_rows, ["sample"], sevenths)) == [
        (
            name,
            len(values),
            [values[(len(values) - 1) * step // 7] for step in range(8)],
        )
        for name, values in sorted(samples.items())
    ]


def test_values_at_ranks_respect_weights(spark):
    df = make_df(
        spark, "sample string, value int, n long", [("a", 1_000, 5), ("a", 1_001, 3)]
    )
    result_df = values_at_ranks(df, ["sample"], sevenths)
    assert collect_sorted(result_df) == [("a", 8, [1_000] * 5 + [1_001] * 3)]


def test_approximate_values_are_within_rank_tolerance(samples, sample_rows):
    for name, total, quantiles in values_at_ranks(
        sample_rows, ["sample"], sevenths, 0.01
    ).collect():
        assert len(quantiles) == 8
        for step, value in enumerate(quantiles):
            rank = (total - 1) * step // 7
            assert value in samples[name][max(0, rank - total // 100) : rank + 1]


def test_row_numbers_follow_sort_order_and_split_ties_across_partitions(
    spark, shuffled_joins
):
    row_id = col("id")
    key = when(row_id % 3 == 0, 500).when(row_id > 10, row_id * 7 % 1_000)
    df = spark.range(0, 6_000, numPartitions=16).withColumn("key", key)
    numbered_df, total = with_row_numbers(df, ["key"])
    actual = collect_sorted(numbered_df, "row_position", "key")
    assert actual == [
        (position, key)
        for position, (key,) in enumerate(collect_sorted(df, "key"), start=1)
    ]
    assert total == 6_000
    assert max_partition_size(numbered_df) < 2_000


def test_group_index_matches_window_row_number(spark, shuffled_joins):
    df = spark.range(3_000).withColumn("group", least(col("id") % 9, lit(3)))
    expected_index = (
        row_number().over(Window.partitionBy("group").orderBy(desc("id"))) - 1
    )
    indexed_df = with_group_index(df, ["group"], [desc("id")], "index")
    assert_same_rows(indexed_df, df.withColumn("index", expected_index.cast("long")))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, shuffled_joins, how):
    def make_join_input(value_col, keys):
        return make_df(
            spark, f"key string, {value_col} int", zip(keys, range(999))
        ).repartition(4)

    left_df = make_join_input(
        "a", ["hot"] * 40 + ["both"] * 25 + ["cold", "alone", None]
    )
    right_df = make_join_input(
        "b", ["hot"] + ["both"] * 35 + ["cold"] * 30 + [None] * 30
    )
    lookup_df = make_join_input("c", ["hot", "both", "unused", None])
    salted_df = salted_join(
        [left_df, right_df], ["key"], lookup_df, how, rows_per_slice=10
    )
    assert_same_rows(
        salted_df, left_df.join(right_df, "key").join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("splits", [1, 20])
def test_salted_join_distributes_duplicate_rows_of_hot_key(
    spark, shuffled_joins, configure, splits
):
    configure("spark.sql.shuffle.partitions", "32")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    skewed_df = spark.range(0, 60_000, numPartitions=splits).select(key)
    lookup_df = spark.range(60_000)
    assert max_partition_size(skewed_df.join(lookup_df, "id")) > 20_000
    assert (
        max_partition_size(
            salted_join([skewed_df], ["id"], lookup_df, rows_per_slice=1_000)
        )
        < 7_000
    )


@pytest.mark.parametrize("different", [3, 200])
def test_salted_join_distributes_small_inputs_with_high_fanout(spark, different):
    def make_join_input(value_col):
        return spark.range(0, 200, numPartitions=1).selectExpr(
            "0 key", f"id % {different} {value_col}"
        )

    def get_count_and_checksum(df):
        return df.agg(count("*"), F.sum(F.hash("a", "b", "c"))).first()

    a_df, b_df, c_df = map(make_join_input, "abc")
    salted_df = salted_join([a_df, b_df, c_df], ["key"])
    assert get_count_and_checksum(salted_df) == get_count_and_checksum(
        a_df.join(b_df, "key").join(c_df, "key")
    )
    assert max_partition_size(salted_df) < 200**3 / 4


def test_moments_match_numpy_with_large_offsets_and_missing_values(spark):
    values = np.random.default_rng(0).normal(size=(2_000, 4))
    values[:, 1] = values[:, 0] + values[:, 1] + 1e9
    values[:, 2] *= 1e-9
    values[::5, 3] = np.nan
    rows = [([*row, 0.1, None],) for row in values.tolist()]
    moments = feature_moments(
        make_df(spark, "features array<double>", rows).repartition(7), 6
    )
    zero_filled = np.nan_to_num(values)
    assert moments.n_rows == 2_000
    np.testing.assert_allclose(
        moments.variances, [*zero_filled.var(axis=0, ddof=1), 0, 0], rtol=1e-9
    )
    np.testing.assert_allclose(
        moments.correlations[:4, :4], np.corrcoef(zero_filled.T), atol=1e-9
    )
    assert np.isnan(moments.correlations[4:]).all()


@pytest.mark.parametrize("rows", [[], [([1.0, 2.0],)]])
def test_moments_are_nan_with_fewer_than_two_rows(spark, rows):
    moments = feature_moments(make_df(spark, "features array<double>", rows), 2)
    assert np.isnan(moments.variances).all() and np.isnan(moments.correlations).all()


def test_histogram_has_exact_edges_and_widens_constant_range(spark):
    varying_rows = [("spread", value) for value in (0.1, 0.2, 0.3, 0.5, None, math.nan)]
    df = make_df(
        spark,
        "kind string, x double",
        [*varying_rows, ("constant", 2.0), ("empty", None)],
    )
    histogram_df = equal_width_histogram(df, "kind", col("x"), bins=4, decimals=2)
    assert collect_sorted(histogram_df, "kind", "lower_edge", "n_rows") == [
        *zip(["constant"] * 4, [1.5, 1.75, 2.0, 2.25], [0, 0, 1, 0]),
        *zip(["spread"] * 4, [0.1, 0.2, 0.3, 0.4], [1, 1, 1, 1]),
    ]


def test_histogram_counts_large_values_and_rejects_infinity(spark):
    def get_bin_counts(*values):
        df = make_df(spark, "kind int, x double", [(0, value) for value in values])
        return collect_sorted(
            equal_width_histogram(df, "kind", col("x"), 4, 2), "upper_edge", "n_rows"
        )

    edges = map(pytest.approx, (1e300, 2e300, 3e300, 4e300))
    assert get_bin_counts(1.0, 1e22, 2.5e300, 4e300) == list(zip(edges, (2, 0, 1, 1)))
    with pytest.raises(Exception, match="infinite"):
        get_bin_counts(1.0, math.inf)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_rows = collect_sorted(
        prefilter_by_keys(spark.range(200_000), spark.range(0, 200_000, 50), "id")
    )
    assert set(filtered_rows) >= {(key,) for key in range(0, 200_000, 50)}
    assert len(filtered_rows) < 4_100


def test_dataframe_is_broadcast_only_within_row_limit(spark, shuffled_joins, capsys):
    for max_rows, is_broadcast in ((50, True), (49, False)):
        joined_df = spark.range(100).join(
            frames.broadcast_if_small(spark.range(50), max_rows), "id"
        )
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert joined_df.count() == 50


def test_collect_small_raises_above_row_limit(spark):
    with pytest.raises(frames.TooManyRowsError, match="at most 9 numbers"):
        frames.collect_small(spark.range(10), "numbers", max_rows=9)


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    results = []

    def run_job(divisor):
        results.append(6 / divisor)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(results) == [3, 6]
