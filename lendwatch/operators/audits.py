"""Data quality audits for ingestion, cleaning and joins."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    expr,
    isnull,
    least,
    length,
    lit,
    months_between,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from lendwatch import schema
from lendwatch.frames import union_all
from lendwatch.functions.delinquency import is_past_due
from lendwatch.functions.names import quoted
from lendwatch.functions.parsing import is_blank, iso_date
from lendwatch.operators import cleaning
from lendwatch.operators.labels import STANDARD_DEFINITION, LabelDefinition
from lendwatch.schema import APPLICATION_KEY, CUSTOMER, MONTH
from lendwatch.sources import feeds

LOADED = "loaded"

# 2^14 hashes: exact up to 16,384 customers, and a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14

# Maps each feed whose cleaning can reject values to its parser and the columns it validates.
VALIDATED_COLUMNS: dict[str, tuple[Callable[[DataFrame], DataFrame], Sequence[str]]] = {
    feeds.ATTRIBUTES.name: (cleaning.parse_attributes, ("age", "occupation")),
    feeds.FINANCIALS.name: (
        cleaning.parse_financials,
        (*schema.FINANCIAL_NUMERIC_TYPES, "credit_mix"),
    ),
    feeds.CLICKSTREAM.name: (cleaning.parse_clickstream, schema.CLICK_MEASURES),
}


def union_with_source(
    frames: Mapping[str, DataFrame], source_col: str = "feed"
) -> DataFrame:
    """Union named DataFrames, adding each row's source name as the first column."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in frames.items()
    )


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({quoted(name)} is null)" for name in columns))


def load_status(months: Sequence[date]) -> Column:
    """Return a raw row's status: `loaded`, or the reason it is skipped when loading `months`."""
    raw_date = col(MONTH)
    parsed_date = iso_date(raw_date)
    return (
        when(feeds.is_in_months(months), LOADED)
        .when(is_blank(raw_date), "missing")
        .when(parsed_date.isNull(), "malformed")
        .when(dayofmonth(parsed_date) != 1, "mid_month")
        .otherwise("outside_schedule")
    )


def ingested_volume(bronze: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Count rows, nulls and characters per month and file, to reconcile bronze with its source."""
    char_count = length(concat_ws("", *feed.columns))
    return bronze.groupBy(MONTH, "source_file").agg(
        count("*").alias("n_rows"),
        F.sum(count_nulls(feed.columns)).alias("n_null_cells"),
        F.sum(char_count).alias("n_chars"),
    )


def customer_volume(df: DataFrame, group_col: str, *extra_aggs: Column) -> DataFrame:
    """Compute row counts, distinct customers and any `extra_aggs` per `group_col` and month."""
    return df.groupBy(group_col, MONTH).agg(
        count("*").alias("n_rows"),
        count_distinct(CUSTOMER).alias("n_customers"),
        *extra_aggs,
    )


def estimated_customer_volume(df: DataFrame, group_col: str) -> DataFrame:
    """Count rows and estimate monthly and cumulative distinct customers per `group_col` and month.

    Each month is aggregated into a theta sketch, and the sketches are merged for the cumulative
    count. A sketch depends only on the set of IDs, not on their order or on duplicates.
    """
    customer = col(CUSTOMER)
    # Hash first because sketches ignore empty strings, which are valid IDs here.
    hashed = when(customer.isNotNull(), xxhash64(customer))
    monthly = df.groupBy(group_col, MONTH).agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(hashed, SKETCH_SIZE_LOG2).alias("sketch"),
    )
    merged = theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    cumulative_sketch = merged.over(Window.partitionBy(group_col).orderBy(MONTH))
    return monthly.select(
        group_col,
        MONTH,
        "n_rows",
        theta_sketch_estimate("sketch").alias("n_customers"),
        theta_sketch_estimate(cumulative_sketch).alias("n_customers_to_date"),
    )


def cleaning_losses(raw: DataFrame, feed_name: str) -> DataFrame:
    """Count values missing at the source, rejected by cleaning or kept, per month and column."""
    parse, columns = VALIDATED_COLUMNS[feed_name]
    parsed = parse(
        raw.withColumn("blank", array(*(is_blank(col(name)) for name in columns)))
    )
    null_flags = array(*map(isnull, columns))
    exploded = parsed.select(
        MONTH, "blank", posexplode(null_flags).alias("position", "is_null")
    )
    was_blank = col("blank")[col("position")]
    is_null = col("is_null")
    counts = exploded.groupBy(MONTH, "position").agg(
        count_if(was_blank).alias("n_missing"),
        count_if(is_null & ~was_blank).alias("n_rejected"),
        count_if(~is_null & ~was_blank).alias("n_kept"),
    )
    column_name = lit(list(columns))[col("position")].alias("column_name")
    return counts.select(MONTH, column_name, "n_missing", "n_rejected", "n_kept")


def label_lags(
    features: DataFrame, labels: DataFrame, months_to_mature: int = 6
) -> DataFrame:
    """Count the feature-label pairs a join on customer alone would give, by feature month and lag.

    Both sides are pre-aggregated by customer and month, so the pairs are never materialized.
    """
    label_months = (
        labels.groupBy(*APPLICATION_KEY)
        .agg(count("*").alias("n"))
        .groupBy(CUSTOMER)
        .agg(
            collect_list(struct(MONTH, "n")).alias("months"),
            F.sum("n").alias("n_labels"),
        )
    )
    n_rows = col("count")
    n_labels = coalesce("n_labels", lit(0))

    def count_pairs(lag_predicate: Callable[[Column], Column]) -> Column:
        matching = F.filter(
            "months", lambda x: lag_predicate(months_between(x[MONTH], MONTH))
        )
        n_matches = aggregate(
            matching["n"], lit(0).cast("long"), lambda acc, n: acc + n
        )
        return F.sum(n_rows * coalesce(n_matches, lit(0)))

    return (
        features.groupBy(*APPLICATION_KEY)
        .count()
        .join(label_months, CUSTOMER, "left")
        .groupBy(MONTH)
        .agg(
            F.sum(n_rows).alias("n_feature_rows"),
            F.sum(when(n_labels == 0, n_rows).otherwise(0)).alias("n_unlabelled"),
            F.sum(when(n_labels > 1, n_rows).otherwise(0)).alias("n_multiplied"),
            count_pairs(lambda lag: lag <= 0).alias("n_known"),
            count_pairs(lambda lag: (lag > 0) & (lag < months_to_mature)).alias(
                "n_early"
            ),
            count_pairs(lambda lag: lag >= months_to_mature).alias("n_matured"),
        )
    )


def diff_ledgers(
    current: DataFrame,
    corrected: DataFrame,
    definition: LabelDefinition = STANDARD_DEFINITION,
) -> DataFrame:
    """Compare statements and default counts between two cleaned ledgers, per month.

    Statements are compared on all columns and duplicates are counted individually, so a correction
    counts as one statement removed and one added.
    """
    before = col("before")
    after = col("after")
    is_current = col("version") == "current"
    defaulted = (col("mob") == definition.mob) & is_past_due(col("dpd"), definition.dpd)
    return (
        union_with_source({"current": current, "corrected": corrected}, "version")
        .groupBy(*current.columns)
        .agg(count_if(is_current).alias("before"), count_if(~is_current).alias("after"))
        .groupBy(MONTH)
        .agg(
            F.sum(least(before, after)).alias("n_kept"),
            F.sum(before - least(before, after)).alias("n_removed"),
            F.sum(after - least(before, after)).alias("n_added"),
            F.sum(when(defaulted, before).otherwise(0)).alias("n_defaults_before"),
            F.sum(when(defaulted, after).otherwise(0)).alias("n_defaults_after"),
        )
    )


def monthly_totals(calendar: DataFrame, *measures: DataFrame) -> DataFrame:
    """Left join the monthly sum of each column in `measures` to `calendar`, defaulting to 0."""
    unioned = union_all(measures)
    columns = [name for name in unioned.columns if name != MONTH]
    totals = unioned.groupBy(MONTH).agg(*(F.sum(name).alias(name) for name in columns))
    return calendar.join(totals, MONTH, "left").fillna(0, columns)
