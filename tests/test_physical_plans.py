"""Tests for physical plan properties that affect performance at scale but not query results."""

import re
from itertools import product

import pytest
from pyspark.ml.classification import RandomForestClassifier

from lendwatch.frames import rebalance_if_small
from lendwatch.functions import numeric
from lendwatch.functions.parsing import plain_integer
from lendwatch.models import dataset, linear, selection
from lendwatch.models.classifiers import CANDIDATES, TrainingConfig
from lendwatch.operators import clicks, stability
from lendwatch.operators.cleaning import parse_clickstream
from lendwatch.operators.matrix import feature_cells
from lendwatch.operators.moments import feature_variances
from lendwatch.plans.silver import SILVER_TABLES
from lendwatch.queries import features, inputs, labels, monitoring, training
from lendwatch.schema import CLICK_MEASURES
from lendwatch.sources.feeds import CLICKSTREAM
from tests import builders
from tests.builders import FEB, JAN

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def longest_method(plan_of, configure):
    configure("spark.sql.adaptive.enabled", "false")

    def get_max_method_size(df) -> int:
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
        )

    return get_max_method_size


@pytest.mark.parametrize("name", SILVER_TABLES)
def test_cleaning_fits_jit_limit_without_shuffle_or_python_udfs(
    spark, data_dir, plan_of, longest_method, name
):
    feed, clean = SILVER_TABLES[name]
    cleaned_df = clean(inputs.load_dated_feed(spark, data_dir, feed))
    assert longest_method(cleaned_df) <= JIT_HUGE_METHOD_LIMIT
    assert not re.search(r"EvalPython|\bExchange", plan_of(cleaned_df))


@pytest.mark.parametrize(
    "name", ["attributes", "clickstream", "financials", "loan_ledger"]
)
def test_numeric_parsing_uses_whole_stage_codegen(
    spark, data_dir, plan_of, configure, name
):
    configure("spark.sql.adaptive.enabled", "false")
    feed, clean = SILVER_TABLES[name]
    plan_nodes = plan_of(
        clean(inputs.load_dated_feed(spark, data_dir, feed)), "simple"
    ).splitlines()
    parsing_nodes = [
        node for node in plan_nodes if re.search("RLIKE|regexp_extract", node)
    ]
    assert parsing_nodes and all(
        re.match(r"[ :+-]*\*\(\d+\)", node) for node in parsing_nodes
    )


def test_clicks_are_parsed_only_after_join(spark, data_dir, plan_of):
    plan = plan_of(features.click_history_means(spark, data_dir), "simple")
    above_join, _, below_join = plan.partition("Join")
    assert "RLIKE(fe_1#" in above_join and "RLIKE(fe_" not in below_join


def test_clicks_are_filtered_to_applicants_before_shuffle(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    feeds = inputs.load_clean_feeds(spark, data_dir)
    means_df = clicks.click_means_as_of(feeds.attributes, feeds.clicks, feeds.ledger)
    above_scan = re.split(
        r"FileScan parquet \[[^\]]*fe_1#", plan_of(means_df, "simple")
    )[0]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", above_scan.rpartition("Exchange")[2]
    )


def test_feature_variances_use_native_aggregation(spark, data_dir, plan_of):
    plan = plan_of(feature_variances(inputs.book_features(spark, data_dir)))
    assert "partial_var_samp" in plan and not re.search("Arrow|Python", plan)


def test_wide_table_unpivot_fits_jit_limit(spark, data_dir, longest_method):
    unpivoted_df = feature_cells(inputs.book_features(spark, data_dir))
    assert (
        longest_method(unpivoted_df.groupBy("position").sum("value"))
        <= JIT_HUGE_METHOD_LIMIT
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(labels.label_definition_grid(spark, data_dir))
    assert "PushedFilters: [In(snapshot_date" in plan
    assert "paid_amt" not in plan
    plan = plan_of(training.training_set(spark, data_dir))
    assert "LessThanOrEqual(snapshot_date,2024-07-01)" in plan


def test_read_lists_only_requested_partitions(spark, mart):
    labels_df = builders.labels(spark, [("A", None, JAN, 0), ("A", None, FEB, 0)])
    mart.labels.replace(labels_df, [JAN, FEB])
    assert all(f"={FEB}" in path for path in mart.labels.read([FEB]).inputFiles())


def test_linear_scoring_has_no_join_or_shuffle(spark, data_dir, plan_of):
    models = inputs.load_linear_models(spark, data_dir)
    plan = plan_of(
        linear.score_with_active_model(inputs.book_features(spark, data_dir), models)
    )
    assert not re.search("Join|Exchange", plan)


def test_score_counts_use_partial_aggregation(spark, data_dir, plan_of):
    plan = plan_of(stability.score_counts(inputs.book_scores(spark, data_dir)))
    assert "partial_count" in plan
    assert "ReadSchema: struct<snapshot_date:date,probability:double>" in plan


@pytest.mark.parametrize(
    "job",
    [
        features.click_history_means,
        labels.label_leakage_audit,
        labels.delinquency_roll_rates,
        monitoring.auc_by_month,
        monitoring.threshold_sweep,
        training.training_set,
    ],
)
def test_job_has_no_cross_join_or_single_partition_exchange(
    spark, data_dir, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan_of(job(spark, data_dir))
    )


@pytest.mark.parametrize(("n_rows", "is_shuffled"), [(1_000, True), (2_500_000, False)])
def test_only_small_exports_are_rebalanced_by_month(
    spark, tmp_path, plan_of, n_rows, is_shuffled
):
    path = str(tmp_path / "100% of an export")
    df = spark.range(n_rows, numPartitions=spark.sparkContext.defaultParallelism)
    df.selectExpr(
        "date'2023-01-01' as snapshot_date", "xxhash64(id) as x"
    ).write.parquet(path)
    assert (
        "Exchange" in plan_of(rebalance_if_small(spark.read.parquet(path)))
    ) == is_shuffled


def test_zero_fill_uses_whole_stage_codegen(spark, tmp_path, plan_of):
    columns = [f"x{i}" for i in range(90)]
    path = str(tmp_path / "wide")
    nullable_exprs = (f"nullif(id, {i}) as {name}" for i, name in enumerate(columns))
    spark.range(1, 2).selectExpr(*nullable_exprs).write.parquet(path)
    filled_df = spark.read.parquet(path).select(
        numeric.zero_filled_array(columns, columns).alias("features")
    )
    assert "lambdafunction" not in plan_of(filled_df)
    assert "*(1) Project" in plan_of(filled_df, "simple")
    assert filled_df.first().features == [1.0, 0.0] + [1.0] * 88
    assert filled_df.select(numeric.zero_filled_array([], [])).first()[0] == []


@pytest.mark.parametrize("width", [70, 95])
def test_zero_fill_on_wide_scan_fits_jit_limit(spark, tmp_path, longest_method, width):
    columns = [f"x{i}" for i in range(width)]
    path = str(tmp_path / "wide")
    nullable_exprs = (
        f"double(nullif({i}, id)) as {name}" for i, name in enumerate(columns)
    )
    spark.range(30, 32).selectExpr("id", *nullable_exprs).write.parquet(path)
    df = spark.read.parquet(path).filter("id = 30")
    filled_df = df.select(
        "id", numeric.zero_filled_array(columns, columns).alias("features")
    )
    assert longest_method(filled_df) <= JIT_HUGE_METHOD_LIMIT
    assert filled_df.first().features == [*range(30), 0, *range(31, width)]


def test_click_period_join_uses_shuffled_hash_join(spark, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [{"fe_1": 2}, {"fe_1": 4}, {"fe_1": 90, "snapshot_date": FEB}]
    clicks_df = builders.make_dated_feed(spark, CLICKSTREAM, rows)
    schema = "customer_id string, snapshot_date date, mob int"
    applications_df = builders.make_df(spark, schema, [("A", JAN, 0)])
    means_df = clicks.click_means_as_of(applications_df, clicks_df, applications_df)
    assert re.search(r"ShuffledHashJoin.*previous_end", plan_of(means_df, "simple"))
    assert builders.collect_sorted(means_df, "customer_id", "avg_fe_1") == [("A", 3.0)]


def test_random_forest_caches_node_ids_without_changing_trees(spark):
    train, _ = dataset.train_holdout_split(
        *builders.make_features_and_labels(spark, last=FEB), partitions=2
    )
    forest = CANDIDATES["random_forest"].estimator(TrainingConfig(forest_trees=5))
    assert forest.getCacheNodeIds()
    models = (
        forest.fit(train.vectors(), {forest.cacheNodeIds: enabled})
        for enabled in (True, False)
    )
    cached_trees, uncached_trees = (
        model.toDebugString.splitlines()[1:] for model in models
    )
    assert cached_trees == uncached_trees


def test_ranking_forest_caches_node_ids_without_changing_importances(
    spark, monkeypatch
):
    train, _ = dataset.train_holdout_split(
        *builders.make_features_and_labels(spark, last=FEB), partitions=2
    )
    config = TrainingConfig(ranking_trees=5)
    original_fit = RandomForestClassifier.fit
    importances_with_cache = selection.forest_importances(
        train, balanced=True, recipe=config
    )

    def fit_without_cache(forest, df):
        assert forest.getCacheNodeIds()
        return original_fit(forest, df, {forest.cacheNodeIds: False})

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_without_cache)
    assert (
        selection.forest_importances(train, balanced=True, recipe=config)
        == importances_with_cache
    )


def test_clickstream_row_level_regex_check_matches_per_column_parsing(spark, plan_of):
    # The malformed values are synthetic test data.
    raw_values = [
        "".join(chars)
        for size in range(4)
        for chars in product("07.-+ ,\t", repeat=size)
    ]
    raw_values += [None, "5\n", "４２", "2147483648", "-2147483648", "0" * 40 + "7"]
    rows = (
        {"text": text, **dict.fromkeys(CLICK_MEASURES, "-3"), "fe_9": text}
        for text in raw_values
    )
    schema = ", ".join(f"{name} string" for name in ("text", *CLICK_MEASURES))
    raw_df = builders.make_df(spark, schema, (row.values() for row in rows))
    parsed_df = parse_clickstream(raw_df.repartition(1))
    assert plan_of(parsed_df).count("RLIKE(concat_ws(") == 1
    assert parsed_df.columns == raw_df.columns
    results = parsed_df.select("fe_1", "fe_9", plain_integer(parsed_df.text)).collect()
    assert all((fe_1, fe_9) == (-3, expected) for fe_1, fe_9, expected in results)
