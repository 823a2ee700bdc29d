"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in `df`, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def digest(*cols: Column) -> Column:
    """Compute a 128-bit hash, used in place of large values to reduce shuffle size."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a composite key that tolerates null or duplicate ids and sorts by id, nulls last."""
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    fields = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` and set the columns returned by `derive_columns`.

    `derive_columns` receives the matching row as a struct, or null if there is no match.
    `lookup_df` must be unique on its `key` column. If it is materialized, both sides of the join
    are plain shuffles, which lets AQE split a skewed key across tasks.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "match")
    matches_df = lookup_df.select(
        col("key").alias(key_col),
        struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    joined_df = df.withColumn(key_col, join_key).join(matches_df, key_col, "left")
    return joined_df.withColumns(dict(derive_columns(col(match_col)))).drop(
        key_col, match_col
    )
