"""Queries that score a loan book with saved linear models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendwatch.frames import rebalance_by_month, filter_months
from lendwatch.models import linear, reasons
from lendwatch.queries import inputs
from lendwatch.queries.inputs import book_features, load_linear_models


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Score each month with its active model, then write and return the predictions.

    A model is active from its training date until the next one. Missing inputs default to 0. If
    `months` is given, only those months are scored. Months with no model or no rows are skipped
    and keep their existing predictions.
    """
    features = book_features(spark, data_dir)
    scoring_df = features if months is None else filter_months(features, months)
    predictions = linear.score_with_active_model(
        scoring_df, load_linear_models(spark, data_dir)
    )
    table = inputs.get_output_mart(spark, out_dir).predictions
    table.upsert(rebalance_by_month(predictions))
    return table.read()


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score with the four features that raise it most relative to the baseline.

    The baseline is the average applicant over the rows available as of the model's training date.
    """
    models = load_linear_models(spark, data_dir)
    return reasons.score_with_reasons(book_features(spark, data_dir), models)


def feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each feature row to the latest model's inputs. Raises if there is no model."""
    model = linear.get_latest_model(load_linear_models(spark, data_dir))
    return linear.align_inputs(book_features(spark, data_dir), model)


def bank_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's monthly AUC on labelled applicants and find the best per month.

    Models are applied regardless of training date, to show whether retraining improved performance.
    """
    models = load_linear_models(spark, data_dir)
    return linear.compare_models(
        *inputs.load_features_and_labels(spark, data_dir), models
    )
