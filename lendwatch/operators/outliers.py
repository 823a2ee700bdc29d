"""Cap outliers at a monthly percentile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from lendwatch.frames import broadcast_if_small
from lendwatch.operators.quantiles import values_at_ranks
from lendwatch.schema import CAPPED_COLUMNS, MONTH
from lendwatch.sources.scratch import materialize

CAP_PERCENTILE = 97

# A 0.1% rank error leaves headroom for the extra error from merging many partial sketches.
SKETCH_ACCURACY = 1_000

_GROUP_KEYS = [MONTH, "column_name"]


def cap_outliers(df: DataFrame, columns: Sequence[str] = CAPPED_COLUMNS) -> DataFrame:
    """Cap integer columns at their exact monthly 97th percentile, preserving nulls.

    The percentile is the smallest value with at least 97% of the month's values at or below it.
    """
    caps = _compute_exact_caps(_unpivot_columns(df, columns).withColumn("n", lit(1)))
    monthly_caps = caps.groupBy(MONTH).agg(
        map_from_entries(collect_list(struct("column_name", "cap"))).alias("_caps")
    )
    capped_columns = {
        name: _apply_cap(col(name), col("_caps")[name]) for name in columns
    }
    with_caps = df.join(broadcast_if_small(monthly_caps), MONTH, "left")
    return with_caps.withColumns(capped_columns).drop("_caps")


def cap_report(df: DataFrame, columns: Sequence[str] = CAPPED_COLUMNS) -> DataFrame:
    """Report the exact cap, capped count and mean before and after capping per month and column."""
    grouped = _unpivot_columns(df, columns).groupBy(*_GROUP_KEYS, "value")
    counts = materialize(grouped.agg(count("*").alias("n")))
    value = col("value").cast("double")
    cap = col("cap")
    n_values = F.sum(when(value.isNotNull(), col("n")).otherwise(0))
    return (
        counts.join(
            broadcast_if_small(_compute_exact_caps(counts)), _GROUP_KEYS, "left"
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            n_values.alias("n_values"),
            F.max(cap).alias("cap"),
            F.sum(when(value > cap, col("n")).otherwise(0)).alias("n_capped"),
            try_divide(F.sum(value * col("n")), n_values).alias("mean_before"),
            try_divide(F.sum(_apply_cap(value, cap) * col("n")), n_values).alias(
                "mean_after"
            ),
        )
    )


def approximate_cap_report(
    df: DataFrame, columns: Sequence[str] = CAPPED_COLUMNS
) -> DataFrame:
    """Report an approximate cap and the exact count of values above it per month and column.

    Only quantile sketches and counters are shuffled, regardless of cardinality.
    """
    values = _unpivot_columns(df, columns)
    approx_cap = percentile_approx("value", CAP_PERCENTILE / 100, SKETCH_ACCURACY)
    caps = values.groupBy(*_GROUP_KEYS).agg(approx_cap.cast("double").alias("cap"))
    return (
        values.join(broadcast_if_small(caps), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("value").alias("n_values"),
            F.max("cap").alias("cap"),
            count_if(col("value") > col("cap")).alias("n_capped"),
        )
    )


def _apply_cap(value: Column, cap: Column) -> Column:
    return when(value > cap, cap).otherwise(value.cast("double"))


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot(MONTH, list(columns), "column_name", "value")


def _cap_rank(total: Column) -> Column:
    """Compute the zero-based rank ceil(total * 97 / 100) - 1 using integer arithmetic."""
    return array(call_function("div", total * CAP_PERCENTILE - 1, lit(100)))


def _compute_exact_caps(values: DataFrame) -> DataFrame:
    percentiles = values_at_ranks(values.dropna(subset="value"), _GROUP_KEYS, _cap_rank)
    return percentiles.select(
        *_GROUP_KEYS, col("values")[0].cast("double").alias("cap")
    )
