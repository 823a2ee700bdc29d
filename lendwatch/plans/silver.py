"""Build the five silver tables from monthly bronze partitions."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendwatch.operators import cleaning
from lendwatch.operators.loan_types import to_count_column_names, loan_type_lists
from lendwatch.session import map_concurrently
from lendwatch.sources import feeds
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.wide import COUNTED_NAMES_COLUMN, overwrite_with_counts

# Maps each silver table to its source feed and cleaning function.
SILVER_TABLES = {
    "attributes": (feeds.ATTRIBUTES, cleaning.clean_attributes),
    "clickstream": (feeds.CLICKSTREAM, cleaning.clean_clickstream),
    "financials": (feeds.FINANCIALS, cleaning.clean_financials),
    "loan_types": (feeds.FINANCIALS, loan_type_lists),
    "loan_ledger": (feeds.LEDGER, cleaning.clean_ledger),
}


def write_silver_table(
    mart: Datamart, name: str, raw_df: DataFrame, months: Sequence[date]
) -> None:
    """Clean a feed's dated raw rows and overwrite the given months of one silver table."""
    _, clean_fn = SILVER_TABLES[name]
    table = mart.silver(name)
    clean_df = cleaning.require_no_personal_data(clean_fn(raw_df))
    if table.extra_columns:
        with_names_df = clean_df.withColumn(
            COUNTED_NAMES_COLUMN, to_count_column_names(col("loan_types"))
        )
        overwrite_with_counts(table, with_names_df, months)
    else:
        table.replace(clean_df, months)


def build_silver(
    mart: Datamart,
    months: Sequence[date],
    feed_names: Iterable[str] = tuple(feeds.FEEDS),
) -> None:
    """Rebuild monthly silver partitions from bronze for the given feeds (all by default).

    A month missing from bronze raises an error, and its silver partition is left unchanged.
    """
    selected_feeds = [feeds.get_feed(name) for name in feed_names]
    feed_by_table = {
        name: feed
        for name, (feed, _) in SILVER_TABLES.items()
        if feed in selected_feeds
    }

    def build_table(name: str) -> None:
        write_silver_table(
            mart, name, mart.bronze(feed_by_table[name]).read_built(months), months
        )

    map_concurrently(mart.spark, build_table, feed_by_table)
