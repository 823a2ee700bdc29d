"""Scorecard table: weight of evidence (WoE) and information value of bucketed features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bround,
    ceil,
    col,
    count_if,
    get,
    isnan,
    least,
    lit,
    log,
    when,
)

from lendwatch.frames import broadcast_if_small
from lendwatch.functions.numeric import reported
from lendwatch.operators.matrix import (
    get_feature_names,
    feature_name_at_position,
    unpivot_raw_features,
)
from lendwatch.operators.quantiles import values_at_ranks
from lendwatch.operators.stability import DEFAULT_N_BINS, SMOOTHING

MISSING_BUCKET = -1
WOE_DECIMALS = 6


def compute_woe_by_bucket(
    labelled_df: DataFrame, n_bins: int = DEFAULT_N_BINS
) -> DataFrame:
    """Compute the value range, class counts, `woe` and `information_value` per feature and bucket.

    Upper bucket edges are the feature's exact quantiles, so equal values share a bucket. Missing
    values get their own bucket. WoE is the log of the bucket's share of all good loans over its
    share of all defaults. The result is empty unless both classes are present. `labelled_df` is
    scanned several times, and only counts are shuffled.
    """

    def get_quantile_ranks(total: Column) -> Column:
        return array(*(ceil(total * i / n_bins) - 1 for i in range(1, n_bins)))

    value = col("value")
    unpivoted = unpivot_raw_features(labelled_df, "label").withColumn(
        "value", when(~isnan(value), value)
    )
    non_null_values = unpivoted.filter(value.isNotNull()).withColumn("n", lit(1))
    edges = values_at_ranks(non_null_values, ["position"], get_quantile_ranks).select(
        "position", array_distinct("values").alias("edges")
    )
    n_edges_below = sum(
        when(get("edges", i) < value, 1).otherwise(0) for i in range(n_bins - 1)
    )
    bucket = when(value.isNull(), MISSING_BUCKET).otherwise(n_edges_below)
    counts = (
        unpivoted.join(broadcast_if_small(edges), "position", "left")
        .groupBy("position", bucket.alias("bucket"))
        .agg(
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            count_if(col("label") == 0).alias("n_good"),
            count_if(col("label") == 1).alias("n_default"),
        )
    )
    feature_window = Window.partitionBy("position")
    classes = ("good", "default")
    with_totals = counts.withColumns(
        {name: F.sum(f"n_{name}").over(feature_window) for name in classes}
    )
    good_share, bad_share = (
        col(f"n_{name}") / (col(name) + SMOOTHING) + SMOOTHING for name in classes
    )
    woe = log(good_share / bad_share)
    information_value = F.sum((good_share - bad_share) * woe).over(feature_window)
    return with_totals.filter(least(*classes) > 0).select(
        feature_name_at_position(get_feature_names(labelled_df)),
        *counts.drop("position").columns,
        reported(woe, WOE_DECIMALS).alias("woe"),
        bround(information_value, WOE_DECIMALS).alias("information_value"),
    )
