"""Numeric and array expressions shared by the statistics and model code."""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    bround,
    coalesce,
    exp,
    lit,
    map_from_entries,
    nanvl,
    rint,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from lendwatch.functions.names import quoted

REPORTED_DECIMALS = 4

_COLUMNS_PER_METHOD = 25


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def reported(value: Column, decimals: int = REPORTED_DECIMALS) -> Column:
    """Round a double half to even, for reporting scores and metrics.

    The result always matches `bround`. That function allocates a BigDecimal for each value, so
    it is only called near a tie, where floating-point arithmetic could round the wrong way.
    """
    scaled = value * 10.0**decimals
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.49) & (F.abs(scaled) < 1e12)
    rounded = nearest.cast("long") / 10.0**decimals
    return when(use_fast_path, rounded).otherwise(bround(value, decimals))


def count_occurrences(items: Column, item: Column | str) -> Column:
    """Count the occurrences of `item` in an array."""
    return size(items) - size(array_remove(items, item))


def count_map(items: Column) -> Column:
    """Build a map from each distinct array element to its count."""
    entries = transform(
        array_distinct(items), lambda item: struct(item, count_occurrences(items, item))
    )
    return map_from_entries(entries)


def get_count(counts: Column, key: str) -> Column:
    """Look up `key` in a `count_map`, defaulting to 0, and alias the result as `key`."""
    return coalesce(counts[key], lit(0)).alias(key)


def zero_filled(value: Column) -> Column:
    """Replace null and NaN feature values with 0."""
    return coalesce(nanvl(value, lit(0.0)), lit(0.0))


def linear_margin(
    features: Column, coefficients: Sequence[float], intercept: float
) -> Column:
    """Return `intercept + dot(features, coefficients)`, treating null and NaN features as 0."""
    weights = lit(np.array(coefficients, dtype=float))
    terms = zip_with(
        features, weights, lambda value, weight: weight * zero_filled(value)
    )
    return aggregate(terms, lit(float(intercept)), lambda acc, term: acc + term)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def column_array(names: Sequence[str], available_cols: Collection[str]) -> Column:
    """Combine the named columns into a double array, with null for any not in `available_cols`.

    The array is built as a SQL string: a model has dozens of features, and every Column call
    would be a round trip to the JVM.
    """
    exprs = (quoted(name) if name in available_cols else "null" for name in names)
    elements_sql = ", ".join(f"double({expr})" for expr in exprs)
    return F.expr(f"cast(array({elements_sql}) as array<double>)")


def zero_filled_array(names: Sequence[str], available_cols: Collection[str]) -> Column:
    """Build a `column_array` with 0 for null, NaN and missing columns.

    Each column is filled separately because higher-order array functions do not support codegen.
    The array is built in chunks so the code generated for a wide table is small enough to compile.
    """
    exprs = [
        _zero_fill_sql(quoted(name)) if name in available_cols else "0d"
        for name in names
    ]
    chunks = (
        _force_codegen_split(
            f"array({', '.join(exprs[start : start + _COLUMNS_PER_METHOD])})"
        )
        for start in range(0, max(len(exprs), 1), _COLUMNS_PER_METHOD)
    )
    return F.expr(f"concat({', '.join(chunks)})").cast(
        ArrayType(DoubleType(), containsNull=False)
    )


def _zero_fill_sql(value: str) -> str:
    """Return the SQL equivalent of `zero_filled`."""
    return f"coalesce(nanvl(double({value}), 0d), 0d)"


def _force_codegen_split(value: str) -> str:
    """Repeat an expression so that subexpression elimination moves it into its own method.

    This keeps each generated method small enough for the JVM to compile.
    """
    return f"least({value}, {value})"
