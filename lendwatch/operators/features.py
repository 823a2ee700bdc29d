"""Build the model features for each application from the cleaned feeds.

Feature rows have two formats. The compact format has a fixed schema, with the arrays `loan_types`
and `indicators`. The wide format, used for storage and training, has a column per distinct item.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, try_add, try_multiply

from lendwatch import schema
from lendwatch.functions.numeric import get_count, count_map
from lendwatch.operators import encoding
from lendwatch.operators.clicks import click_means_as_of
from lendwatch.operators.imputation import impute_monthly_means
from lendwatch.operators.loan_types import to_count_column_names, parse_loan_type
from lendwatch.operators.skew import salted_join
from lendwatch.schema import (
    APPLICATION_KEY,
    APPLICATION_NUMERIC_TYPES,
    CLICK_MEANS,
    CUSTOMER,
)
from lendwatch.sources.scratch import materialize

ARRAY_COLUMNS = ("loan_types", "indicators")
COMPACT_COLUMNS = [
    *APPLICATION_KEY,
    *APPLICATION_NUMERIC_TYPES,
    *ARRAY_COLUMNS,
    *CLICK_MEANS,
]


@dataclass(frozen=True)
class CleanFeeds:
    """Input DataFrames for building features.

    `attributes`, `financials` and `loan_types` (in list form) cover the months to build. `clicks`
    and `ledger` hold the full history up to the last of those months; later rows are ignored.
    Click measures may still be strings, in which case only the rows that are used get parsed.
    """

    attributes: DataFrame
    financials: DataFrame
    loan_types: DataFrame
    clicks: DataFrame
    ledger: DataFrame


def with_credit_history_months(financials: DataFrame) -> DataFrame:
    """Add the credit history length in months; null if the year or month part is missing."""
    years_in_months = try_multiply("credit_history_age_year", lit(12))
    total_months = try_add(years_in_months, "credit_history_age_month")
    return financials.withColumn("credit_history_age_months", total_months)


def join_applications(feeds: CleanFeeds) -> DataFrame:
    """Join attributes, financials and loan types on customer and month, in the compact format.

    Duplicate keys produce one row per combination. Missing values are not yet imputed. The join is
    point-in-time correct: no data dated after a row's month affects that row.
    """
    sources = (
        feeds.attributes,
        with_credit_history_months(feeds.financials),
        feeds.loan_types,
    )
    join_inputs = [df.dropna(subset=CUSTOMER) for df in sources]
    click_means = click_means_as_of(join_inputs[0], feeds.clicks, feeds.ledger)
    joined = salted_join(join_inputs, APPLICATION_KEY, lookup=click_means)
    return joined.withColumn("indicators", encoding.active_indicators()).select(
        COMPACT_COLUMNS
    )


def build_features(feeds: CleanFeeds) -> DataFrame:
    """Run `join_applications` and impute nulls with monthly means. Click means are not imputed."""
    return impute_monthly_means(materialize(join_applications(feeds)))


def wide_column_names() -> Column:
    """Return the names of a compact row's non-zero wide columns, each repeated by its count."""
    return concat(to_count_column_names(col("loan_types")), col("indicators"))


def to_wide_format(compact: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert to the wide format: the fixed columns, plus a count for each other in `columns`."""
    with_counts = compact.withColumn("_counts", count_map(concat(*ARRAY_COLUMNS)))
    count_cols = sorted(set(columns) - set(schema.FEATURES.names))
    # Items are lowercase, so other names match nothing. They would also collide with their
    # lowercase versions, as Spark resolves column names case-insensitively.
    counts = (
        get_count(col("_counts"), name) for name in count_cols if name == name.lower()
    )
    return with_counts.select(*schema.FEATURES.names, *counts)


def to_compact_format(wide: DataFrame) -> DataFrame:
    """Convert rows of the stored feature table back to the compact format."""
    count_cols = set(wide.columns) - set(schema.FEATURES.names)
    indicators = {
        name: name
        for name in count_cols
        if name.startswith(encoding.INDICATOR_PREFIXES)
    }
    loan_types = {name: parse_loan_type(name) for name in count_cols - set(indicators)}
    return wide.select(
        *APPLICATION_KEY,
        *APPLICATION_NUMERIC_TYPES,
        encoding.counts_to_array(loan_types).alias("loan_types"),
        encoding.counts_to_array(indicators).alias("indicators"),
        *CLICK_MEANS,
    )
