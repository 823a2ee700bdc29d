"""Population stability index (PSI): how far a distribution has drifted from a baseline month.

The baseline's quantiles define `n_bins` buckets (deciles by default), and the PSI compares the two
months' proportions in each bucket. All months are processed in one job: edges are computed per
month, and a window over those few rows attaches each month's baseline edges and counts.

Each stability function returns one row per series and month, with `baseline_date`, the baseline's
`edges`, `baseline_counts`, `current_counts`, `n_baseline`, `n_current`, `psi` and `psi_status`.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    expr,
    first,
    floor,
    get,
    lag,
    lit,
    log,
    percentile_approx,
    posexplode,
    transform,
    when,
    zip_with,
)

from lendwatch.frames import broadcast_if_small
from lendwatch.functions.numeric import reported
from lendwatch.functions.policy import psi_status
from lendwatch.operators.matrix import (
    feature_cells,
    get_feature_names,
    feature_name_at_position,
)
from lendwatch.operators.quantiles import RanksFn, few_values_at_ranks, values_at_ranks
from lendwatch.schema import MONTH

DEFAULT_N_BINS = 10
EDGE_DECIMALS = 8
CONTRIBUTION_DECIMALS = 6

# Keeps the logarithm finite for an empty bucket.
SMOOTHING = 1e-6

# A 0.1% rank error, leaving headroom within the 1% bound for error added by merging many sketches.
SKETCH_ACCURACY = 1_000

_FEATURE_KEYS = ("position", MONTH)

# A window function that selects the baseline month from a series ordered by date.
BaselineFn = Callable[[str], Column]
PREVIOUS_MONTH: BaselineFn = lag
FIRST_MONTH: BaselineFn = first


def score_counts(
    scores: DataFrame, series_keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count each probability per series and month. Supports batch and streaming DataFrames.

    Scores are published with four decimals, so each group has at most 10,001 rows.
    """
    count = F.count("*") if weight is None else F.sum(weight)
    value = reported(col("probability")).alias("value")
    return scores.groupBy(*series_keys, MONTH, value).agg(count.alias("n"))


def score_stability(
    counts: DataFrame,
    series_keys: Sequence[str] = (),
    baseline_fn: BaselineFn = PREVIOUS_MONTH,
    n_bins: int = DEFAULT_N_BINS,
) -> DataFrame:
    """Compute the score PSI from `score_counts` output. It is null for months with no baseline."""
    rank_values = few_values_at_ranks(
        counts, [*series_keys, MONTH], _interpolation_ranks(n_bins)
    )
    return _compute_psi(
        counts,
        _interpolate_edges(rank_values, n_bins),
        series_keys,
        baseline_fn,
        n_bins,
    )


def feature_stability(features: DataFrame, n_bins: int = DEFAULT_N_BINS) -> DataFrame:
    """Compute each feature's month-over-month PSI using exact quantiles of its rounded values."""
    long_df = _unpivot_with_counts(features).withColumn("value", reported(col("value")))
    rank_values = values_at_ranks(long_df, _FEATURE_KEYS, _interpolation_ranks(n_bins))
    return _compute_feature_psi(
        features, long_df, _interpolate_edges(rank_values, n_bins), n_bins
    )


def approximate_feature_stability(
    features: DataFrame, n_bins: int = DEFAULT_N_BINS
) -> DataFrame:
    """Compute each feature's month-over-month PSI using approximate quantiles.

    Takes two scans: one to sketch the quantiles and one to count. Each edge is a baseline value
    within 1% rank error of its quantile, and the PSI is exact for those edges.
    """
    long_df = _unpivot_with_counts(features)
    probabilities = [index / n_bins for index in _edge_indices(n_bins)]
    approx_edges = percentile_approx("value", probabilities, SKETCH_ACCURACY).alias(
        "own_edges"
    )
    return _compute_feature_psi(
        features, long_df, long_df.groupBy(*_FEATURE_KEYS).agg(approx_edges), n_bins
    )


def explode_buckets(stability: DataFrame) -> DataFrame:
    """Return one row per compared month and bucket, with its edges, counts and PSI contribution."""
    bucket = col("bucket")
    return (
        stability.dropna(subset="baseline_date")
        .select("*", posexplode(_psi_contributions()).alias("bucket", "part"))
        .select(
            MONTH,
            "baseline_date",
            bucket,
            get("edges", bucket - 1).alias("lower_edge"),
            get("edges", bucket).alias("upper_edge"),
            get("baseline_counts", bucket).alias("n_baseline"),
            get("current_counts", bucket).alias("n_current"),
            reported(col("part"), CONTRIBUTION_DECIMALS).alias("contribution"),
        )
    )


def _unpivot_with_counts(features: DataFrame) -> DataFrame:
    return feature_cells(features, MONTH).withColumn("n", lit(1))


def _compute_feature_psi(
    features: DataFrame, long_df: DataFrame, edges: DataFrame, n_bins: int
) -> DataFrame:
    psi_df = _compute_psi(long_df, edges, ["position"], PREVIOUS_MONTH, n_bins)
    named_df = psi_df.select(feature_name_at_position(get_feature_names(features)), "*")
    return named_df.dropna(subset="baseline_date").drop("position")


def _edge_indices(n_bins: int) -> list[int]:
    if n_bins < 2:
        raise ValueError(f"a stability index needs at least two buckets, not {n_bins}")
    return list(range(1, n_bins))


def _interpolation_ranks(n_bins: int) -> RanksFn:
    """Return a function for the floor and ceiling ranks of each position (n - 1) * k / n_bins."""
    round_fns = (floor, ceil)
    indices = _edge_indices(n_bins)
    return lambda n: array(
        *(round_fn((n - 1) * k / n_bins) for k in indices for round_fn in round_fns)
    )


def _interpolate_edges(rank_values: DataFrame, n_bins: int) -> DataFrame:
    """Replace the values at `_interpolation_ranks` with interpolated quantiles in `own_edges`."""

    def interpolate_edge(index: Column) -> Column:
        lower = get("values", 2 * index - 2)
        upper = get("values", 2 * index - 1)
        fraction = (col("total") - 1) * index % n_bins / n_bins
        interpolated = when(lower == upper, lower).otherwise(
            lower + (upper - lower) * fraction
        )
        return F.round(interpolated, EDGE_DECIMALS)

    edges = transform(lit(_edge_indices(n_bins)), interpolate_edge)
    return rank_values.withColumn("own_edges", edges).drop("total", "values")


def _bucket_counts(edges_col: str, n_bins: int) -> Column:
    """Aggregate row counts per bucket. A value's bucket is the number of edges at or below it.

    Unlike Spark's `Bucketizer`, this allows duplicate edges, which produce empty buckets.
    """
    tail_counts = [
        f"sum(if(value >= {edges_col}[{index}], n, 0))" for index in range(n_bins - 1)
    ]
    counts = (
        f"{from_lower} - {from_upper}"
        for from_lower, from_upper in pairwise(["sum(n)", *tail_counts, "0"])
    )
    return expr(f"array({', '.join(counts)})")


def _psi_contributions() -> Column:
    def compute_contribution(baseline_count: Column, current_count: Column) -> Column:
        baseline_share = baseline_count / (col("n_baseline") + SMOOTHING) + SMOOTHING
        current_share = current_count / (col("n_current") + SMOOTHING) + SMOOTHING
        return (current_share - baseline_share) * log(current_share / baseline_share)

    return zip_with("baseline_counts", "current_counts", compute_contribution)


def _compute_psi(
    value_counts: DataFrame,
    quantiles: DataFrame,
    series_keys: Sequence[str],
    baseline_fn: BaselineFn,
    n_bins: int,
) -> DataFrame:
    keys = [*series_keys, MONTH]
    window = Window.partitionBy(*series_keys).orderBy(MONTH)
    edges = broadcast_if_small(
        quantiles.withColumn("edges", baseline_fn("own_edges").over(window))
    )
    counts_df = (
        value_counts.join(edges, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_current"),
            _bucket_counts("own_edges", n_bins).alias("own_counts"),
            _bucket_counts("edges", n_bins).alias("current_counts"),
        )
    )
    comparison_df = counts_df.join(edges, keys).select(
        *keys,
        baseline_fn(MONTH).over(window).alias("baseline_date"),
        "edges",
        baseline_fn("own_counts").over(window).alias("baseline_counts"),
        "current_counts",
        baseline_fn("n_current").over(window).alias("n_baseline"),
        "n_current",
    )
    psi = aggregate(_psi_contributions(), lit(0.0), lambda acc, x: acc + x)
    return (
        comparison_df.withColumn("psi", psi)
        .withColumn("psi", reported(col("psi")))
        .withColumn("psi_status", psi_status(col("psi")))
    )
