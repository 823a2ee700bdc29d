"""Jobs for a loan book's exploratory data analysis (EDA) report and its individual panels."""

from pyspark.sql import DataFrame, SparkSession

from lendwatch.frames import filter_as_of
from lendwatch.operators import exploration, scorecard
from lendwatch.operators.exploration import build_observations
from lendwatch.plans import report
from lendwatch.queries.inputs import (
    LAST_TRAINING_DATE,
    load_features_and_labels,
    get_output_mart,
)
from lendwatch.sources.scratch import materialize


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the six report panels for the last training date and return the summary statistics.

    Customers are deduplicated to their earliest features and earliest label.
    """
    tables = load_features_and_labels(spark, data_dir)
    return report.write_report(
        get_output_mart(spark, out_dir), *tables, LAST_TRAINING_DATE
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of defaulters and non-defaulters among labelled applicants."""
    return exploration.compute_class_distribution(
        build_observations(*load_features_and_labels(spark, data_dir), only=())
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features with the most missing values.

    A feature is marked `flag` if it is missing for over 10% of customers, and `drop` if over 40%.
    """
    return exploration.profile_missing_values(
        build_observations(*load_features_and_labels(spark, data_dir))
    )


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features most strongly correlated with default.

    Missing values are treated as 0, as in the models. Constant features are excluded.
    """
    return exploration.get_top_correlations(
        build_observations(*load_features_and_labels(spark, data_dir))
    )


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of outstanding debt for defaulters and non-defaulters.

    Each class has 40 bins over its own range, normalized to densities so the two are comparable.
    """
    features, labels = load_features_and_labels(spark, data_dir)
    histogram_cols = [exploration.select_histogram_feature(features)]
    return exploration.compute_class_densities(
        build_observations(features, labels, only=histogram_cols)
    )


def default_rate_by_credit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default rate of each credit-mix category with the overall rate."""
    features, labels = load_features_and_labels(spark, data_dir)
    indicator_cols = exploration.get_indicator_columns(features)
    return exploration.default_rate_by_category(
        build_observations(features, labels, only=indicator_cols)
    )


def eda_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by importance in a small random forest."""
    return report.most_important(
        materialize(build_observations(*load_features_and_labels(spark, data_dir)))
    )


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence (WoE) per feature and decile as of the last training date.

    A positive WoE marks a bucket with a below-average default rate. The information value measures
    how well a feature separates defaulters from non-defaulters, summed over its buckets.
    """
    tables_as_of = (
        filter_as_of(df, LAST_TRAINING_DATE)
        for df in load_features_and_labels(spark, data_dir)
    )
    return scorecard.compute_woe_by_bucket(
        materialize(build_observations(*tables_as_of))
    )
