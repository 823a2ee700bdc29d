"""Equal-width histograms that use exact decimal arithmetic to bin boundary values correctly."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    log10,
    map_from_entries,
    raise_error,
    sequence,
    struct,
    try_element_at,
    when,
)

from lendwatch.frames import broadcast_if_small
from lendwatch.sources.scratch import materialize

# Padding added to each side of the range when all values in a group are equal.
ZERO_RANGE_PADDING = Decimal("0.5")

DECIMAL_PRECISION = 24


def equal_width_histogram(
    df: DataFrame, group_col: str, value: Column, bins: int, decimals: int
) -> DataFrame:
    """Compute the edges, `n_rows` and `density` for each group and `bin`, including empty bins.

    Values are rounded to `decimals` places and missing values are dropped. Each group is binned
    over its own range. Bins include their lower edge; only the last also includes its upper edge.
    Groups that would overflow the decimal type are scaled down by a power of ten. Infinite values
    raise an error.
    """
    rounded = df.select(
        group_col, F.round(value.cast("double"), decimals).alias("value")
    ).dropna()
    counts = materialize(rounded.groupBy(group_col, "value").count())
    max_abs = F.max(F.abs("value"))
    unit = col("unit")
    excess_digits = floor(log10(max_abs)) + 1 + decimals - DECIMAL_PRECISION
    unit_expr = (
        when(max_abs == float("inf"), raise_error("an infinite value fits into no bin"))
        .when(excess_digits > 0, F.pow(10.0, excess_digits + 1))
        .otherwise(1.0)
    )

    def to_scaled_decimal(name: str) -> Column:
        return (col(name) / unit).cast(f"decimal({DECIMAL_PRECISION}, {decimals})")

    min_val = to_scaled_decimal("least")
    max_val = to_scaled_decimal("greatest")
    padding = when(min_val == max_val, lit(ZERO_RANGE_PADDING)).otherwise(0)
    stats = counts.groupBy(group_col).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        unit_expr.alias("unit"),
        F.sum("count").alias("total"),
    )
    ranges = stats.withColumns(
        {"low": min_val - padding, "span": max_val - min_val + 2 * padding}
    )
    low, span = col("low"), col("span")
    unclamped_bin = call_function(
        "div", (to_scaled_decimal("value") - low) * bins, span
    )
    value_bin = least(unclamped_bin, lit(bins - 1))
    bin_counts = (
        counts.join(broadcast_if_small(ranges), group_col)
        .groupBy(*ranges.columns, value_bin.cast("int").alias("bin"))
        .agg(F.sum("count").alias("n"))
        .groupBy(*ranges.columns)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("filled"))
    )
    all_bins = bin_counts.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    bin_index = col("bin")
    n_rows = coalesce(try_element_at("filled", bin_index), lit(0))

    def compute_edge(edge_index: Column) -> Column:
        return (low * bins + span * edge_index).cast("double") / bins * unit

    return all_bins.select(
        group_col,
        "bin",
        compute_edge(bin_index).alias("lower_edge"),
        compute_edge(bin_index + 1).alias("upper_edge"),
        n_rows.alias("n_rows"),
        (n_rows / (col("total") * span.cast("double") / bins) / unit).alias("density"),
    )
