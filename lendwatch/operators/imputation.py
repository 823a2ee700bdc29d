"""Impute missing values in numeric features with the monthly mean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when

from lendwatch.frames import broadcast_if_small
from lendwatch.schema import APPLICATION_NUMERIC_TYPES, INT, MONTH


def _fill_value(mean: Column, is_integer: Column) -> Column:
    """Return the mean, truncated for integer features, or 0 if the month has no values."""
    return coalesce(when(is_integer, mean.cast("long")).otherwise(mean), lit(0.0))


def impute_monthly_means(df: DataFrame) -> DataFrame:
    """Replace nulls in the numeric application features with monthly means. Scans `df` twice."""
    fill_values = df.groupBy(MONTH).agg(
        *(
            _fill_value(avg(name), lit(dtype == INT)).cast(dtype).alias(f"_fill_{name}")
            for name, dtype in APPLICATION_NUMERIC_TYPES.items()
        )
    )
    imputed = {
        name: coalesce(name, f"_fill_{name}") for name in APPLICATION_NUMERIC_TYPES
    }
    return (
        df.join(broadcast_if_small(fill_values), MONTH)
        .withColumns(imputed)
        .select(df.columns)
    )


def imputation_report(values: DataFrame) -> DataFrame:
    """Report the present and missing counts and the fill value, per month and feature.

    `values` must have the columns `snapshot_date`, `column_name`, `value` and `weight`.
    """
    value = col("value").cast("double")
    weight = col("weight")
    n_present = F.sum(when(value.isNotNull(), weight).otherwise(0))
    int_cols = [
        name for name, dtype in APPLICATION_NUMERIC_TYPES.items() if dtype == INT
    ]
    is_integer = col("column_name").isin(int_cols)
    return (
        values.groupBy(MONTH, "column_name")
        .agg(
            n_present.alias("n_present"),
            (F.sum(weight) - n_present).alias("n_missing"),
            try_divide(F.sum(value * weight), n_present).alias("mean"),
        )
        .withColumn("fill_value", _fill_value(col("mean"), is_integer))
    )
