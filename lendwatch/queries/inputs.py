"""Input table loaders and run dates shared by the built-in jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendwatch import schema
from lendwatch.functions.parsing import loan_type_list
from lendwatch.models.linear import LinearModel, linear_models
from lendwatch.operators import cleaning
from lendwatch.operators.features import CleanFeeds
from lendwatch.operators.outliers import cap_outliers
from lendwatch.schedule import DEFAULT_SCHEDULE
from lendwatch.sources import feeds, scratch
from lendwatch.sources.datamart import Datamart

RUN_MONTHS = DEFAULT_SCHEDULE.months
FIRST_MONTH = DEFAULT_SCHEDULE.first_month
LAST_MONTH = DEFAULT_SCHEDULE.last_month
LAST_TRAINING_DATE = DEFAULT_SCHEDULE.retraining_dates[-1]


def get_output_mart(spark: SparkSession, out_dir: str | None) -> Datamart:
    """Return the datamart at `out_dir`, or an empty one in the shared scratch directory."""
    return Datamart(spark, out_dir or scratch.new_scratch_path(spark, "datamart"))


def load_dated_feed(
    spark: SparkSession,
    data_dir: str,
    feed: feeds.Feed,
    months: Sequence[date] = RUN_MONTHS,
) -> DataFrame:
    """Load a feed's raw string rows, filtered to the given months."""
    return feeds.filter_to_months(feeds.read_feed(spark, data_dir, feed), months)


def load_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed loan statements for all run months."""
    return cleaning.clean_ledger(load_dated_feed(spark, data_dir, feeds.LEDGER))


def load_clean_feeds(
    spark: SparkSession, data_dir: str, months: Sequence[date] = RUN_MONTHS
) -> CleanFeeds:
    """Load and clean all feeds directly from their exports, without writing bronze or silver."""
    raw_feeds = {
        feed: load_dated_feed(spark, data_dir, feed, months)
        for feed in feeds.FEEDS.values()
    }
    # Parse once: outlier capping, hot key detection and two join inputs all reuse this result.
    financials = scratch.materialize(
        cleaning.parse_financials(raw_feeds[feeds.FINANCIALS])
        .withColumn("loan_types", loan_type_list(col("type_of_loan")))
        .select(*schema.SILVER_FINANCIALS.names, "loan_types")
    )
    return CleanFeeds(
        attributes=cleaning.clean_attributes(raw_feeds[feeds.ATTRIBUTES]),
        financials=cap_outliers(financials).select(schema.SILVER_FINANCIALS.names),
        loan_types=financials.select(*schema.APPLICATION_KEY, "loan_types"),
        clicks=raw_feeds[feeds.CLICKSTREAM],
        ledger=cleaning.clean_ledger(raw_feeds[feeds.LEDGER]),
    )


def book_features(spark: SparkSession, data_dir: str, book: str = "book") -> DataFrame:
    """Load a loan book's features in the wide format of the feature store."""
    return spark.read.parquet(f"{data_dir}/{book}_features.parquet")


def book_labels(spark: SparkSession, data_dir: str, book: str = "book") -> DataFrame:
    """Load a loan book's labels with the label store schema."""
    return spark.read.schema(schema.LABELS).parquet(f"{data_dir}/{book}_labels.parquet")


def book_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deployed models' scores for a loan book, in the predictions table format."""
    return spark.read.parquet(f"{data_dir}/book_scores.parquet")


def load_features_and_labels(
    spark: SparkSession, data_dir: str, book: str = "book"
) -> tuple[DataFrame, DataFrame]:
    """Load the features and labels used for exploration and training."""
    return book_features(spark, data_dir, book), book_labels(spark, data_dir, book)


def load_scores_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the scores and labels used for monitoring."""
    return book_scores(spark, data_dir), book_labels(spark, data_dir)


def load_linear_models(spark: SparkSession, data_dir: str) -> list[LinearModel]:
    """Load the linear models from the `model_bank` table, oldest first."""
    return linear_models(spark.read.parquet(f"{data_dir}/model_bank.parquet"))
