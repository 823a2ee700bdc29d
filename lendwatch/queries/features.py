"""Jobs for the feature store, its components, and training data and scores built from raw feeds."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from lendwatch.frames import rebalance_by_month, filter_months, filter_as_of
from lendwatch.models.linear import score_with_active_model
from lendwatch.operators import applications, cleaning, clicks, encoding, features
from lendwatch.operators.imputation import imputation_report
from lendwatch.operators.labels import label_loans
from lendwatch.plans import gold
from lendwatch.queries import inputs
from lendwatch.queries.inputs import (
    FIRST_MONTH,
    LAST_TRAINING_DATE,
    RUN_MONTHS,
    load_dated_feed,
)
from lendwatch.schedule import DEFAULT_SCHEDULE, month_range
from lendwatch.schema import (
    APPLICATION_KEY,
    APPLICATION_NUMERIC_TYPES,
    CATEGORICAL_COLUMNS,
    MONTH,
    TRAINING_DATE,
)
from lendwatch.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER


def _load_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_attributes(load_dated_feed(spark, data_dir, ATTRIBUTES))


def gold_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the wide feature store from the four feeds and return its rows in compact format.

    There is a row for every applicant and month present in both attributes and financials. It
    contains imputed numeric features, loan type counts, categorical features and clickstream
    averages up to the start of a loan.
    """
    mart = inputs.get_output_mart(spark, out_dir)
    gold.write_features(mart, inputs.load_clean_feeds(spark, data_dir), RUN_MONTHS)
    return features.to_compact_format(
        cleaning.require_no_personal_data(mart.features.read())
    )


def feature_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants per month dropped or duplicated by joining attributes and financials.

    An applicant with `a` attribute rows and `f` financial rows in a month fans out to a*f*f rows.
    """
    join_inputs = (
        load_dated_feed(spark, data_dir, feed) for feed in (ATTRIBUTES, FINANCIALS)
    )
    return applications.join_coverage(*join_inputs)


def imputation_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly means used to impute numeric features and the number of values imputed.

    Means are computed over the joined rows. Integer features are imputed with the truncated mean,
    and a feature that is entirely null in a month is imputed with 0.
    """
    financials = cleaning.clean_financials(load_dated_feed(spark, data_dir, FINANCIALS))
    join_inputs = _load_attributes(
        spark, data_dir
    ), features.with_credit_history_months(financials)
    return imputation_report(
        applications.unpivot_joined_columns(*join_inputs, APPLICATION_NUMERIC_TYPES)
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each month's categories by descending frequency and list their indicator columns."""
    financials = cleaning.parse_financials(load_dated_feed(spark, data_dir, FINANCIALS))
    unpivoted_df = applications.unpivot_joined_columns(
        _load_attributes(spark, data_dir), financials, CATEGORICAL_COLUMNS
    )
    return encoding.index_by_frequency(unpivoted_df)


def one_hot_fixed_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the occupation vocabulary as of the last training date and one-hot encode every month.

    An out-of-vocabulary occupation is encoded as all zeros, so the vector size stays fixed.
    """
    category = lower("occupation").alias("category")
    occupations_df = _load_attributes(spark, data_dir).select(
        *APPLICATION_KEY, category
    )
    table = inputs.get_output_mart(spark, out_dir).vocabulary("occupation")
    vocabulary_df = encoding.fit_vocabulary(
        filter_as_of(occupations_df, LAST_TRAINING_DATE)
    )
    table.replace(
        vocabulary_df.withColumn(TRAINING_DATE, lit(LAST_TRAINING_DATE)),
        [LAST_TRAINING_DATE],
    )
    return encoding.with_one_hot(occupations_df, table.read([LAST_TRAINING_DATE]))


def click_history_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each borrower's clickstream metrics over the months up to their loan starts.

    Later clicks are excluded to avoid data leakage. A click is counted once for each
    loan that starts in the same month or later.
    """
    ledger = cleaning.with_months_on_book(load_dated_feed(spark, data_dir, LEDGER))
    return clicks.click_means_before_loans(
        load_dated_feed(spark, data_dir, CLICKSTREAM), ledger
    )


def feeds_to_training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the labelled training table for the last retraining date.

    The table is built directly from the feeds, using rows dated up to the training date.
    """
    feeds = inputs.load_clean_feeds(
        spark, data_dir, month_range(FIRST_MONTH, LAST_TRAINING_DATE)
    )
    labels = label_loans(
        feeds.ledger.filter(col(MONTH) >= DEFAULT_SCHEDULE.labels_from)
    )
    mart = inputs.get_output_mart(spark, out_dir)
    return gold.write_training_table(
        mart, features.build_features(feeds), labels, LAST_TRAINING_DATE
    )


def feeds_to_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] = tuple(RUN_MONTHS),
) -> DataFrame:
    """Score the feeds' applications with each month's active linear model; write and return scores.

    Only partitions in `months` that have both a model and applications are overwritten.
    """
    models = inputs.load_linear_models(spark, data_dir)
    feeds = inputs.load_clean_feeds(
        spark, data_dir, month_range(min(FIRST_MONTH, *months), max(months))
    )
    features_df = features.build_features(
        replace(feeds, attributes=filter_months(feeds.attributes, months))
    )
    wide_df = features.to_wide_format(
        features_df, (name for model in models for name in model.feature_cols)
    )
    table = inputs.get_output_mart(spark, out_dir).predictions
    table.upsert(rebalance_by_month(score_with_active_model(wide_df, models)))
    return table.read()
