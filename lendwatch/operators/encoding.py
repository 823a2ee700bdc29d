"""Categorical encoding: indicator names, frequency indexes and one-hot vectors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    lit,
    lower,
    sort_array,
    zip_with,
)

from lendwatch.frames import broadcast_if_small
from lendwatch.functions.names import quoted, string_array_literal
from lendwatch.operators.ordering import with_group_index, with_row_numbers
from lendwatch.schema import CATEGORICAL_COLUMNS, MONTH

INDICATOR_PREFIXES = tuple(f"{feature}_" for feature in CATEGORICAL_COLUMNS)


def indicator_name(feature: Column, category: Column) -> Column:
    """Return a category's indicator column name, such as `credit_mix_good`. Propagates nulls."""
    return concat(feature, lit("_"), lower(category))


def active_indicators() -> Column:
    """Return the sorted names of the indicators that are 1 for a row's categorical features."""
    names = (
        indicator_name(lit(feature), col(feature)) for feature in CATEGORICAL_COLUMNS
    )
    return sort_array(array_compact(array(*names)))


def counts_to_array(item_by_column: Mapping[str, str]) -> Column:
    """Convert count columns to a sorted array, repeating each column's item by its count.

    `item_by_column` maps column names to items. A null count, from a month without the column, is
    treated as 0.
    """
    columns = sorted(item_by_column, key=item_by_column.get)
    repeated_items = zip_with(
        string_array_literal(item_by_column[name] for name in columns),
        array(*map(quoted, columns)).cast("array<int>"),
        lambda item, count: array_repeat(item, coalesce(count, lit(0))),
    )
    return flatten(repeated_items)


def index_by_frequency(values: DataFrame) -> DataFrame:
    """Index each month's categories from 0 by descending frequency, with nulls last.

    `values` must have the columns `snapshot_date`, `column_name`, `value` and `weight`.
    """
    category = col("category")
    counts = values.groupBy(MONTH, "column_name", col("value").alias("category")).agg(
        F.sum("weight").alias("n_rows")
    )
    sort_keys = [category.isNull(), desc("n_rows"), category]
    indexed = with_group_index(
        counts, [MONTH, "column_name"], sort_keys, "category_index"
    )
    return indexed.withColumns(
        {
            "category_index": col("category_index").cast("int"),
            "indicator": indicator_name(col("column_name"), category),
        }
    )


def fit_vocabulary(df: DataFrame) -> DataFrame:
    """Index the distinct non-null values of `category` from 0 by descending frequency."""
    counts = df.dropna(subset="category").groupBy("category").count()
    ranked, _ = with_row_numbers(counts, [desc("count"), "category"])
    index = (col("row_position") - 1).cast("int")
    return ranked.select("category", index.alias("category_index"))


def with_one_hot(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a `one_hot` vector over the vocabulary. A null or unseen `category` gives all zeros."""
    lookup = broadcast_if_small(vocabulary.select("category", "category_index"))
    size = lookup.count()
    index = col("category_index")

    def zeros(count: Column | int) -> Column:
        return array_repeat(lit(0), count)

    encoded = concat(zeros(index), array(lit(1)), zeros(size - 1 - index))
    one_hot = coalesce(encoded, zeros(size)).alias("one_hot")
    return df.join(lookup, "category", "left").select(*df.columns, one_hot)
