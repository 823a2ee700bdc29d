"""Represent an applicant's existing loan types as arrays, rows or count columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from lendwatch import schema
from lendwatch.functions.names import quoted, string_array_literal
from lendwatch.functions.numeric import count_occurrences
from lendwatch.functions.parsing import loan_type_list
from lendwatch.operators.encoding import INDICATOR_PREFIXES, counts_to_array
from lendwatch.schema import APPLICATION_KEY, CUSTOMER, LOAN, MONTH

# Count columns are named after free-text loan types. Names that could collide with other kinds
# of columns are escaped with this prefix.
ESCAPE_PREFIX = "loan_type_"
_RESERVED_NAMES = (*schema.FEATURES.names, *schema.PII_COLUMNS, LOAN, "label")
_NEEDS_ESCAPE_PATTERN = rf"\A(?:(?:{'|'.join(_RESERVED_NAMES)})\z|{'|'.join((ESCAPE_PREFIX, *INDICATOR_PREFIXES))})"


def loan_type_lists(raw_financials: DataFrame) -> DataFrame:
    """Parse each financials row's free-text loan list into the sorted array `loan_types`."""
    loan_types = loan_type_list(col("type_of_loan"))
    return raw_financials.select(*APPLICATION_KEY, loan_types.alias("loan_types"))


def to_count_column_names(loan_types: Column) -> Column:
    """Map an array of loan types to their count column names, escaping where needed."""
    return transform(
        loan_types,
        lambda name: when(
            name.rlike(_NEEDS_ESCAPE_PATTERN), concat(lit(ESCAPE_PREFIX), name)
        ).otherwise(name),
    )


def parse_loan_type(column_name: str) -> str:
    """Return the loan type for a count column name."""
    return column_name.removeprefix(ESCAPE_PREFIX)


def _get_count_columns(wide_df: DataFrame) -> dict[str, str]:
    return {
        name: parse_loan_type(name)
        for name in wide_df.columns
        if name not in APPLICATION_KEY
    }


def wide_to_lists(wide_df: DataFrame) -> DataFrame:
    """Convert the stored count columns back to the array format of `loan_type_lists`."""
    return wide_df.select(
        *APPLICATION_KEY,
        counts_to_array(_get_count_columns(wide_df)).alias("loan_types"),
    )


def loan_type_counts(lists_df: DataFrame) -> DataFrame:
    """Explode each list into counts per loan type. An empty list yields a null type with count 0."""
    loan_types = col("loan_types")
    type_counts = transform(
        array_distinct(loan_types),
        lambda name: struct(
            name.alias("loan_type"),
            count_occurrences(loan_types, name).alias("n_loans"),
        ),
    )
    return lists_df.select(*APPLICATION_KEY, inline_outer(type_counts)).fillna(
        0, "n_loans"
    )


def loan_type_frequencies(lists_df: DataFrame) -> DataFrame:
    """Return occurrence counts, distinct customers and month coverage for each loan type."""
    return (
        loan_type_counts(lists_df)
        .dropna(subset="loan_type")
        .groupBy("loan_type")
        .agg(
            F.sum("n_loans").alias("n_mentions"),
            F.count("*").alias("n_rows"),
            count_distinct(CUSTOMER).alias("n_customers"),
            count_distinct(MONTH).cast("int").alias("n_months"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
        )
    )


def profile_count_columns(wide_df: DataFrame) -> DataFrame:
    """Return the null, zero and positive row counts and the sum of each stored count column."""
    columns = _get_count_columns(wide_df)
    counts = map_from_arrays(
        string_array_literal(columns.values()),
        array(*map(quoted, columns)).cast("array<int>"),
    )
    count = col("count")
    return (
        wide_df.select(explode(counts).alias("loan_type", "count"))
        .groupBy("loan_type")
        .agg(
            count_if(count.isNull()).alias("n_null"),
            count_if(count == 0).alias("n_zero"),
            count_if(count > 0).alias("n_positive"),
            F.sum(count).alias("total"),
        )
    )
