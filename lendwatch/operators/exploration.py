"""Statistics for the exploratory report, computed on one observation per labelled customer."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    isnan,
    isnull,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from lendwatch.functions.names import column, quoted
from lendwatch.functions.numeric import reported, safe_divide
from lendwatch.operators.histogram import equal_width_histogram
from lendwatch.operators.labels import get_earliest_labels
from lendwatch.operators.matrix import (
    feature_cells,
    get_feature_names,
    feature_name_at_position,
    unpivot_raw_features,
)
from lendwatch.operators.skew import prefilter_by_keys
from lendwatch.schema import CUSTOMER, MONTH

TOP_FEATURES = 15
HISTOGRAM_BINS = 40
CORRELATION_DECIMALS = 6

FLAG_THRESHOLD_PERCENT = 10
DROP_THRESHOLD_PERCENT = 40

# The histogram panel shows the first of these columns that is present in the features.
HISTOGRAM_FEATURES = (
    "outstanding_debt",
    "credit_utilization_ratio",
    "delay_from_due_date",
    "annual_income",
)

CREDIT_MIX_PREFIX = "credit_mix_"


def build_observations(
    features: DataFrame, labels: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Join each customer's earliest feature row to their earliest label; `only` selects features.

    Ties within a month are broken by feature values in column order. Columns after the last
    selected one cannot affect the result, so they are not read.
    """
    names = get_feature_names(features)
    selected = [name for name in names if only is None or name in only]
    tiebreakers = names[: names.index(selected[-1]) + 1] if selected else ()
    candidates = prefilter_by_keys(features, labels, CUSTOMER)
    earliest = candidates.groupBy(CUSTOMER).agg(
        F.min(struct(MONTH, *map(quoted, tiebreakers))).alias("first")
    )
    labelled = earliest.join(
        get_earliest_labels(labels).select(CUSTOMER, "label"), CUSTOMER
    )
    return labelled.selectExpr(
        CUSTOMER, "label", *(f"first.{quoted(name)}" for name in selected)
    )


def compute_class_distribution(observations: DataFrame) -> DataFrame:
    """Compute the count and share of defaulters and non-defaulters."""
    n_customers = col("count")
    return (
        observations.groupBy("label")
        .count()
        .select(
            "label",
            when(col("label") == 1, "Default")
            .otherwise("No Default")
            .alias("class_name"),
            n_customers.alias("n_customers"),
            (n_customers / F.sum(n_customers).over(Window.partitionBy())).alias(
                "share"
            ),
        )
    )


def profile_missing_values(observations: DataFrame) -> DataFrame:
    """Return the features with the most nulls or NaNs, and whether to keep, flag or drop each."""
    n_missing = count_if(isnull("value") | isnan("value"))
    percent = col("missing_pct")
    feature_stats = (
        unpivot_raw_features(observations)
        .groupBy("position")
        .agg(
            n_missing.alias("n_missing"),
            (n_missing * 100 / count("*")).alias("missing_pct"),
        )
    )
    band = when(percent > DROP_THRESHOLD_PERCENT, "drop").when(
        percent > FLAG_THRESHOLD_PERCENT, "flag"
    )
    return _rank_top_features(feature_stats, col("n_missing"), observations).withColumn(
        "band", band.otherwise("ok")
    )


def correlation_with_label() -> Column:
    """Aggregate the rounded Pearson `correlation` of `value` and `label`; null unless both vary."""
    both_vary = (F.min("value") < F.max("value")) & (F.min("label") < F.max("label"))
    # The built-in `corr` fails on a constant column when ANSI mode is on.
    pearson = try_divide(
        covar_pop("value", "label"), stddev_pop("value") * stddev_pop("label")
    )
    return bround(when(both_vary, pearson), CORRELATION_DECIMALS).alias("correlation")


def get_top_correlations(observations: DataFrame) -> DataFrame:
    """Return the top features by absolute Pearson correlation with the label, keeping the sign."""
    feature_stats = (
        feature_cells(observations, "label")
        .groupBy("position")
        .agg(correlation_with_label())
    )
    return _rank_top_features(
        feature_stats.dropna(), F.abs("correlation"), observations
    )


def select_histogram_feature(features: DataFrame) -> str | None:
    """Return the feature to plot in the report's histogram, or None if none is available."""
    return next((name for name in HISTOGRAM_FEATURES if name in features.columns), None)


def compute_class_densities(observations: DataFrame) -> DataFrame:
    """Compute a density histogram per label for the selected feature, rounded to two decimals."""
    name = select_histogram_feature(observations)
    value = column(name) if name else lit(None)
    return equal_width_histogram(
        observations, "label", value, HISTOGRAM_BINS, decimals=2
    )


def get_indicator_columns(
    features: DataFrame, prefix: str = CREDIT_MIX_PREFIX
) -> list[str]:
    """Return the indicator column names for one categorical feature."""
    return [name for name in get_feature_names(features) if name.startswith(prefix)]


def default_rate_by_category(
    observations: DataFrame, prefix: str = CREDIT_MIX_PREFIX
) -> DataFrame:
    """Compare the default rate per category of a one-hot encoded feature with the overall rate."""

    def build_category_stats(name: str) -> Column:
        category = name.removeprefix(prefix)
        in_category = column(name) == 1
        return struct(
            lit(category[:1].upper() + category[1:]),
            count_if(in_category),
            avg(when(in_category, col("label"))),
        )

    categories = array(
        *map(build_category_stats, get_indicator_columns(observations, prefix))
    ).cast("array<struct<category: string, n_customers: bigint, default_rate: double>>")
    return (
        observations.agg(
            categories.alias("categories"), avg("label").alias("overall_rate")
        )
        .select(inline("categories"), "overall_rate")
        .filter(col("n_customers") > 0)
        .withColumn("below_overall", col("default_rate") < col("overall_rate"))
    )


def build_summary(observations: DataFrame, top_feature: str | None) -> DataFrame:
    """Return the report's summary metrics as a single row, or no rows if the input is empty."""
    n_total = count("*")
    n_default = count_if(col("label") == 1)
    return observations.agg(
        n_total.alias("n_total"),
        n_default.alias("n_default"),
        reported(safe_divide(n_default, n_total)).alias("default_rate"),
        reported(safe_divide(n_total - n_default, n_default), 2).alias(
            "imbalance_ratio"
        ),
        lit(len(get_feature_names(observations))).alias("n_features"),
        lit(top_feature).cast("string").alias("top_feature"),
    ).filter(col("n_total") > 0)


def _rank_top_features(
    feature_stats: DataFrame, score: Column, observations: DataFrame
) -> DataFrame:
    """Return the top features by `score` with their names and ranks; column order breaks ties."""
    sort_keys = (score.desc(), "position")
    return (
        feature_stats.orderBy(*sort_keys)
        .limit(TOP_FEATURES)
        .select(
            feature_name_at_position(get_feature_names(observations)),
            row_number().over(Window.orderBy(*sort_keys)).alias("rank"),
            *(name for name in feature_stats.columns if name != "position"),
        )
    )
