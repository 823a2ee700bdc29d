"""Test training data, feature selection, the model registry, scoring and the exploratory report."""

import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import add_months, col, count, when
from lendwatch.models import dataset, linear, reasons, selection
from lendwatch.models.bank import ModelRegistry, SavedModel
from lendwatch.models.classifiers import CANDIDATES, fit_classifier
from lendwatch.models.scoring import NoModelError
from lendwatch.operators import exploration
from lendwatch.operators.moments import feature_moments
from lendwatch.plans import governance, training
from lendwatch.queries.training import governed_retraining
from lendwatch.schema import MONTH
from tests import builders
from tests.builders import (
    APR,
    AUG,
    FEB,
    JAN,
    JUL,
    JUN,
    MAR,
    MAY,
    QUICK_RECIPE,
    make_df,
    collect_sorted,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def book(spark):
    return builders.make_features_and_labels(spark, last=MAY)


@pytest.fixture(scope="module")
def split(book):
    return dataset.train_holdout_split(*book)


@pytest.fixture
def bank(mart) -> ModelRegistry:
    return ModelRegistry(mart.spark, mart.model_bank_folder)


def test_split_holds_out_latest_20_percent(split):
    train, holdout = split
    assert (train.size, holdout.size) == (320, 80)
    assert collect_sorted(holdout.rows.select(MONTH).distinct()) == [(MAY,)]


def test_training_partition_count_is_configurable(book, split):
    repartitioned_train, _ = dataset.train_holdout_split(*book, partitions=5)
    assert [
        train.rows.rdd.getNumPartitions() for train in (split[0], repartitioned_train)
    ] == [1, 5]


def test_selection_drops_constant_and_correlated_features(split):
    result = selection.select_features(split[0], QUICK_RECIPE)
    assert result.screening == {
        "debt": "passed",
        "debt_again": "correlated",
        "noise": "passed",
        "constant": "low_variance",
    }
    assert result.selected == ("debt", "noise")
    assert sum(result.importances.values()) == pytest.approx(1)


def test_feature_correlated_with_dropped_feature_is_also_dropped(spark):
    # Adjacent sine features have correlation cos(0.5) = 0.88; the outer two have cos(1) = 0.54.
    # The last feature has a variance of exactly 0.01.
    rows = [
        (
            [
                *(math.sin(step * math.pi / 50 + phase) for phase in (0, 0.5, 1)),
                float(step == 0),
            ],
        )
        for step in range(100)
    ]
    moments = feature_moments(make_df(spark, "features array<double>", rows), 4)
    redundancies = selection.compute_redundancies(moments, ["a", "b", "c", "rare"])
    assert [
        (result.feature, result.closest_feature, result.kept) for result in redundancies
    ] == [
        ("a", None, True),
        ("b", "a", False),
        ("c", "b", False),
    ]


def test_feature_selection_is_independent_of_row_order_and_holdout_data(book, split):
    features_df, labels_df = book
    debt = when(col(MONTH) == MAY, 1e6).otherwise(col("debt"))
    shuffled_df = features_df.withColumn("debt", debt).repartition(7)
    shuffled_train, _ = dataset.train_holdout_split(shuffled_df, labels_df)
    results = [
        selection.select_features(train, QUICK_RECIPE)
        for train in (split[0], shuffled_train)
    ]
    assert results[0] == results[1]


def test_logistic_fit_converges_with_outliers_and_duplicate_or_constant_features(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(600, 8))
    labels = (values[:, :3].sum(axis=1) + rng.normal(size=600) > 0).astype(int)
    values[rng.random(values.shape) < 0.01] = 1e7
    values = np.column_stack([values, values[:, 0], np.full(600, 5.0), np.eye(600)[0]])
    df = make_df(
        spark, "label int, features array<double>", zip(labels, values)
    ).repartition(3)
    train = dataset.Examples(df, tuple("abcdefghijk"), *np.bincount(labels))
    model = fit_classifier("logistic_regression", train).model
    weights = np.array(model.getOrDefault("coefficients"))
    margins = values @ weights + model.getOrDefault("intercept")
    residuals = np.exp(-np.logaddexp(0, -margins)) - labels
    np.testing.assert_allclose(
        [residuals.sum(), *(values.T @ residuals + weights)], 0, atol=1e-3
    )


@pytest.mark.parametrize("name", CANDIDATES)
def test_reloaded_model_produces_same_scores(book, split, bank, name):
    train, holdout = split
    classifier = fit_classifier(name, train.only(["noise", "debt"]), QUICK_RECIPE)
    metrics = classifier.measure(holdout)
    assert metrics["auc"] > 0.8
    assert metrics["tp"] + metrics["fn"] == holdout.n_positive
    bank.save(APR, classifier, metrics, {"debt": 0.9, "noise": 0.1})
    reordered_df = book[0].select(book[0].columns[::-1])
    assert_same_rows(
        bank.latest().predict(reordered_df),
        SavedModel(APR, classifier).predict(book[0]),
    )
    with pytest.raises(NoModelError):
        bank.latest(as_of=MAR)


@pytest.mark.parametrize("name", CANDIDATES)
def test_models_work_in_session_with_observed_metrics(spark, split, name):
    spark.range(1).observe(Observation(), count("*")).collect()
    train, holdout = split
    assert fit_classifier(name, train, QUICK_RECIPE).score_examples(holdout).first()


def test_training_registers_best_model_and_overwrites_only_its_partition(book, bank):
    training.train_and_save(bank, *book, JAN, MAR, QUICK_RECIPE)
    march_files = builders.files_in(bank.registry.folder(MAR))
    for _ in range(2):
        candidate_metrics = training.train_and_save(
            bank, *book, JAN, MAY, QUICK_RECIPE
        ).collect()
    best_candidate = max(candidate_metrics, key=lambda row: row.auc)
    assert [row for row in candidate_metrics if row.is_best] == [best_candidate]
    (entry,) = bank.registry.read([MAY]).collect()
    assert (entry.model_name, entry.metrics.auc) == (
        best_candidate.model_name,
        best_candidate.auc,
    )
    assert entry.feature_cols == ["debt", "noise"]
    assert [
        importance.feature for importance in entry.top_importances
    ] == entry.feature_cols
    assert builders.files_in(bank.registry.folder(MAR)) == march_files
    active_models_df = (
        bank.predict(book[0], [FEB, MAR, APR, MAY])
        .select(MONTH, "training_date")
        .distinct()
    )
    assert collect_sorted(active_models_df) == [(MAR, MAR), (APR, MAR), (MAY, MAY)]


def test_training_window_without_labels_raises(book, bank):
    with pytest.raises(dataset.EmptyWindowError, match="no labels"):
        training.train_and_save(bank, *book, JAN, JAN)


def test_single_class_labels_produce_no_model(book, bank):
    assert training.train_and_save(
        bank, book[0], book[1].filter("label = 0"), JAN, MAY
    ).isEmpty()
    assert not Path(bank.folder).exists()


def test_rows_are_scored_by_linear_model_active_on_snapshot_date(spark):
    models = [
        linear.LinearModel(
            date(2023, 1, 15), "early", ["absent", "x"], [5.0, 2.0], -2.0
        ),
        linear.LinearModel(MAR, "late", [], [], 1_000.0),
    ]
    rows = [
        ("A", "L", month, x)
        for month, x in ((JAN, 1), (FEB, 1), (FEB, math.nan), (MAR, None))
    ]
    schema_ddl = "customer_id string, loan_id string, snapshot_date date, x double"
    features_df = make_df(spark, schema_ddl, rows)
    scored_df = linear.score_with_active_model(features_df, models)
    assert collect_sorted(
        scored_df, MONTH, "probability", "prediction", "model_name", "loan_id"
    ) == [
        (FEB, 0.1192, 0, "early", "L"),
        (FEB, 0.5, 0, "early", "L"),
        (MAR, 1.0, 1, "late", "L"),
    ]
    assert (
        "loan_id"
        not in linear.score_with_active_model(
            features_df.drop("loan_id"), models
        ).columns
    )


def test_reason_codes_use_feature_means_as_of_training_date(spark):
    model = linear.LinearModel(
        JAN, "only", ["z", "absent", "x", "y"], [1.0, 9.0, 1.0, -2.0], 0.0
    )
    rows = [
        ("A", JAN, 0, 2, 0),
        ("B", JAN, 2, None, 2),
        ("C", FEB, 1, 1, 1),
        ("D", FEB, 9, 9, 0),
    ]
    features_df = make_df(
        spark, "customer_id string, snapshot_date date, x int, y int, z int", rows
    )
    reasons_df = reasons.score_with_reasons(features_df, [model], n_reasons=2)
    assert collect_sorted(reasons_df, "customer_id", "reasons", "contributions") == [
        ("A", [], []),
        ("B", ["y", "z"], [2.0, 1.0]),
        ("C", [], []),
        ("D", ["x"], [8.0]),
    ]


def test_empty_registry_produces_no_scores_and_has_no_latest_model(book):
    assert linear.score_with_active_model(book[0], []).isEmpty()
    assert linear.compare_models(*book, []).isEmpty()
    assert reasons.score_with_reasons(book[0], []).isEmpty()
    with pytest.raises(NoModelError):
        linear.get_latest_model([])


def test_observations_use_earliest_row_with_nulls_first(spark):
    rows = [
        ("A", FEB, None, 1),
        ("A", JAN, 0, 2),
        ("A", JAN, None, 3),
        ("B", JAN, 0, 4),
    ]
    features_df = make_df(
        spark, "customer_id string, snapshot_date date, x int, y int", rows
    )
    labels_df = builders.labels(spark, [("A", "L1", JUL, 1), ("A", "L2", AUG, 0)])
    assert collect_sorted(
        exploration.build_observations(features_df, labels_df, only=["y"])
    ) == [("A", 1, 3)]


def test_population_drift_triggers_retraining_once(spark, mart):
    features_and_labels = builders.make_features_and_labels(
        spark, last=JUL, per_month=500, shifted_from=MAY
    )
    governance.run_governed_retraining(mart, *features_and_labels, JAN, QUICK_RECIPE)
    retrain_date = date(2023, 5, 2)
    expected = [
        (FEB, FEB),
        (MAR, FEB),
        (APR, FEB),
        (MAY, FEB),
        (JUN, retrain_date),
        (JUL, retrain_date),
    ]
    decisions_df = mart.governance.read()
    assert collect_sorted(decisions_df, MONTH, "training_date") == expected
    retrainings = collect_sorted(
        decisions_df.filter("retrained"), MONTH, "action", "reason"
    )
    assert retrainings == [(MAY, "Retrain", "psi")]
    assert (
        collect_sorted(
            mart.predictions.read().select(MONTH, "training_date").distinct()
        )
        == expected
    )


def test_low_auc_in_low_volume_month_triggers_retraining(spark, tmp_path):
    features_df, labels_df = builders.make_features_and_labels(
        spark, last=MAY, per_month=40
    )
    label_flipped_in_may = when(col(MONTH) == MAY, 1 - col("label")).otherwise(
        col("label")
    )
    tables = {
        "features": features_df,
        "labels": labels_df.withColumn("label", label_flipped_in_may),
    }
    for name, df in tables.items():
        shifted_df = df.withColumn(MONTH, add_months(MONTH, 3))
        shifted_df.write.parquet(f"{tmp_path}/book_{name}.parquet")
    decisions_df = governed_retraining(spark, str(tmp_path), recipe=QUICK_RECIPE)
    july, august = decisions_df.orderBy(MONTH).collect()
    assert july.psi is not None and august.psi is not None
    assert (august.n_outcomes, august.action, august.retrained) == (40, "Retrain", True)
    assert august.auc < 0.65 and august.reason in ("auc", "both")
