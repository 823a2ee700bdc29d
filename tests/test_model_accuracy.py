"""Evaluate the standard models on held-out rows from the sample tables."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from lendwatch.models.classifiers import CANDIDATES, fit_classifier
from lendwatch.operators.cleaning import clean_ledger
from lendwatch.operators.labels import get_earliest_labels, label_loans
from lendwatch.queries import exploration, inputs, runs, selection, training
from lendwatch.schedule import DEFAULT_SCHEDULE
from lendwatch.sources.feeds import LEDGER

pytestmark = pytest.mark.slow

# The main predictors of loan default in the sample tables.
KNOWN_RISK_FACTORS = {"interest_rate", "outstanding_debt", "delay_from_due_date"}


def rank_auc(scored_pdf: pd.DataFrame) -> float:
    positive_ranks = scored_pdf.probability.rank()[scored_pdf.label == 1]
    n_positive = len(positive_ranks)
    n_negative = len(scored_pdf) - len(positive_ranks)
    return (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), np.stack(pdf.features)])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    penalty = np.diag([0.0] + [1.0] * (inputs.shape[1] - 1))
    weights = np.zeros(inputs.shape[1])
    for _ in range(200):
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + penalty
        weights -= (
            np.linalg.solve(hessian, inputs.T @ (probs - labels) + penalty @ weights)
            / 2
        )
    return weights


@pytest.mark.parametrize("tables", ["small_data_dir", "data_dir", "large_data_dir"])
def test_logistic_regression_converges_to_reference_optimum(spark, request, tables):
    train, holdout = training.load_last_training_split(
        spark, request.getfixturevalue(tables)
    )
    train_pdf = train.rows.toPandas()
    holdout_pdf = holdout.rows.orderBy("row_position").toPandas()
    optimal_weights = fit_logistic_regression(
        design_matrix(train_pdf), train_pdf.label.to_numpy()
    )
    scored_df = fit_classifier("logistic_regression", train).score_examples(holdout)
    actual = scored_df.orderBy("row_position").toPandas().probability
    np.testing.assert_allclose(
        actual, sigmoid(design_matrix(holdout_pdf) @ optimal_weights), rtol=0.02
    )


@pytest.mark.parametrize(
    "job", [training.train_logistic, training.train_forest, training.train_boosting]
)
def test_each_candidate_meets_minimum_holdout_auc(spark, large_data_dir, job):
    scored_pdf = job(spark, large_data_dir).toPandas()
    assert rank_auc(scored_pdf) >= 0.70
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()


@pytest.mark.parametrize(
    "job",
    [
        exploration.eda_importance,
        selection.select_by_importance,
        selection.select_features,
    ],
)
def test_known_risk_factors_rank_in_top_ten_by_importance(spark, large_data_dir, job):
    importances_pdf = job(spark, large_data_dir).toPandas()
    assert KNOWN_RISK_FACTORS <= set(importances_pdf.nlargest(10, "importance").feature)


def test_training_job_reports_consistent_metrics(spark, large_data_dir):
    metrics_pdf = training.train_best_model(spark, large_data_dir).toPandas()
    assert list(metrics_pdf.model_name) == list(CANDIDATES)
    assert (metrics_pdf.auc >= 0.70).all() and (metrics_pdf.n_features == 40).all()
    assert list(metrics_pdf.index[metrics_pdf.is_best]) == [metrics_pdf.auc.idxmax()]
    expected_accuracy = (metrics_pdf.tp + metrics_pdf.tn) / metrics_pdf.n_test
    np.testing.assert_allclose(metrics_pdf.accuracy, expected_accuracy, atol=5e-5)


def test_scheduled_models_score_all_rows_from_first_training_date(spark, data_dir):
    scored_df = training.scheduled_retraining(spark, data_dir)
    features_df, labels_df = inputs.load_features_and_labels(spark, data_dir)
    assert (
        scored_df.count() == features_df.where("snapshot_date >= '2023-07-01'").count()
    )
    earliest_labels_df = get_earliest_labels(labels_df).select("customer_id", "label")
    labeled_scores_pdf = scored_df.join(earliest_labels_df, "customer_id").toPandas()
    assert (
        sorted(set(labeled_scores_pdf.training_date))
        == DEFAULT_SCHEDULE.retraining_dates
    )
    assert rank_auc(labeled_scores_pdf) >= 0.55


def test_monthly_run_predicts_defaults_six_months_ahead(spark, large_data_dir):
    future_ledger_df = inputs.load_dated_feed(
        spark, large_data_dir, LEDGER, [date(2025, 1, 1)]
    )
    labels_df = label_loans(clean_ledger(future_ledger_df)).select(
        "customer_id", "label"
    )
    scored_df = runs.monthly_run(spark, large_data_dir)
    assert rank_auc(scored_df.join(labels_df, "customer_id").toPandas()) >= 0.65
