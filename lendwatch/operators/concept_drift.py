"""Concept drift detection: changes in the relationship between features and the default label.

A stability index only measures changes in distribution. A feature can keep its distribution while
its relationship with the label weakens or reverses, making a model stale without a stability alert.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import atanh, col, count, sqrt, tanh, when

from lendwatch.functions.numeric import reported
from lendwatch.operators.exploration import CORRELATION_DECIMALS, correlation_with_label
from lendwatch.operators.matrix import (
    feature_cells,
    get_feature_names,
    feature_name_at_position,
)
from lendwatch.schema import MONTH

# Seventy features over two years make about 1,600 tests, so the usual threshold of two standard
# errors would give too many false positives.
SHIFT_THRESHOLD = 4.0


def correlation_shifts(
    labelled: DataFrame, z_threshold: float = SHIFT_THRESHOLD
) -> DataFrame:
    """Compare each feature's monthly `correlation` with the label against earlier months.

    `earlier_correlation` averages those months using the Fisher z-transformation, weighted by
    `n_rows - 3`. `z_score` is the difference in standard errors, and the feature is flagged as
    `shifted` if its absolute value is at least `z_threshold`.

    Missing values are treated as 0, as they are in a model. A month is excluded from comparisons if
    it has fewer than four rows, or its correlation is undefined or perfect. The input is scanned
    once, and only a few partial aggregates per month and feature are shuffled.
    """
    n_rows = col("n_rows")
    correlation = col("correlation")
    monthly = (
        feature_cells(labelled, MONTH, "label")
        .groupBy("position", MONTH)
        .agg(count("*").alias("n_rows"), correlation_with_label())
    )
    is_valid = (n_rows > 3) & (F.abs(correlation) < 1)
    fisher_z = when(is_valid, atanh(correlation))
    weight = when(is_valid, n_rows - 3)
    baseline_window = Window.partitionBy("position").orderBy(MONTH)
    baseline_window = baseline_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_weight = F.sum(weight).over(baseline_window)
    baseline = F.sum(weight * fisher_z).over(baseline_window) / baseline_weight
    z_score = (fisher_z - baseline) / sqrt(1 / weight + 1 / baseline_weight)
    return monthly.withColumns({"earlier": baseline, "z_score": z_score}).select(
        MONTH,
        feature_name_at_position(get_feature_names(labelled)),
        n_rows,
        correlation,
        reported(tanh("earlier"), CORRELATION_DECIMALS).alias("earlier_correlation"),
        reported(col("z_score")).alias("z_score"),
        (F.abs("z_score") >= z_threshold).eqNullSafe(True).alias("shifted"),
    )
