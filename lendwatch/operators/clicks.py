"""Point-in-time clickstream means that use only the data available when a loan started.

The means are defined over all pairs of a click row and a later or simultaneous loan start for the
same customer, so a click before two starts counts twice. The pairs are never materialized. Each
click is assigned to the period that ends at the customer's next loan start, and each period is
weighted by the number of loans starting at or after its end. A customer has at most one period per
month, regardless of their number of clicks and loans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lead, when

from lendwatch.operators.cleaning import parse_clickstream
from lendwatch.operators.skew import prefilter_by_keys, salted_join
from lendwatch.schema import (
    APPLICATION_KEY,
    CLICK_MEANS,
    CLICK_MEASURES,
    CUSTOMER,
    MONTH,
    STRING,
)


def click_means_before_loans(clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute `n_pairs` and the twenty means over all loans of each borrower with prior clicks."""
    means = _weighted_means("double({})", "int({} is not null)")
    weighted = _join_clicks_to_periods(
        clicks, _build_loan_periods(ledger)
    ).withColumnRenamed("loans_ahead", "weight")
    return weighted.groupBy(CUSTOMER).agg(F.sum("weight").alias("n_pairs"), *means)


def click_means_as_of(
    applications: DataFrame, clicks: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute the twenty means per customer and application month, over loans started by then.

    Clicks and statements of other customers are filtered out before any shuffle. A shuffle hash
    join against the much smaller periods table avoids sorting the remaining clicks.
    """
    clicks, ledger = (
        prefilter_by_keys(df, applications, CUSTOMER) for df in (clicks, ledger)
    )
    periods = _build_loan_periods(ledger)
    totals = (
        _join_clicks_to_periods(clicks, periods.hint("shuffle_hash"))
        .groupBy(CUSTOMER, "loans_ahead")
        .agg(
            *(expr(f"sum(double({name})) as sum_{name}") for name in CLICK_MEASURES),
            *(expr(f"count({name}) as n_{name}") for name in CLICK_MEASURES),
        )
    )
    n_future_loans = when(col("period_end") > col(MONTH), col("loans_ahead")).otherwise(
        0
    )
    future_loan_counts = (
        applications.select(*APPLICATION_KEY)
        .distinct()
        .join(periods, CUSTOMER)
        .groupBy(*APPLICATION_KEY)
        .agg(F.max(n_future_loans).alias("later_loans"))
    )
    return (
        totals.join(future_loan_counts, CUSTOMER)
        .withColumn("weight", col("loans_ahead") - col("later_loans"))
        .filter("weight > 0")
        .groupBy(*APPLICATION_KEY)
        .agg(*_weighted_means("sum_{}", "n_{}"))
    )


def running_click_means(clicks: DataFrame) -> DataFrame:
    """Compute each customer's means over all clicks to date. Supports batch and streaming input."""
    means = (
        avg(measure).alias(mean) for measure, mean in zip(CLICK_MEASURES, CLICK_MEANS)
    )
    return (
        clicks.dropna(subset=CUSTOMER)
        .groupBy(CUSTOMER)
        .agg(count("*").alias("n_rows"), F.max(MONTH).alias("last_month"), *means)
    )


def _build_loan_periods(ledger: DataFrame) -> DataFrame:
    """Build the periods between a customer's loan starts, counting starts at or after each end."""
    opening_statements = ledger.filter((col("mob") == 0) & col(CUSTOMER).isNotNull())
    loan_starts = opening_statements.groupBy(
        CUSTOMER, col(MONTH).alias("period_end")
    ).count()
    desc_window = Window.partitionBy(CUSTOMER).orderBy(desc("period_end"))
    return loan_starts.select(
        CUSTOMER,
        lead("period_end").over(desc_window).alias("previous_end"),
        "period_end",
        F.sum("count").over(desc_window).alias("loans_ahead"),
    )


def _join_clicks_to_periods(clicks: DataFrame, periods: DataFrame) -> DataFrame:
    """Inner join clicks to their periods. String measures are parsed only after the join."""
    month = col(MONTH)
    previous_end = col("previous_end")
    in_period = (month <= col("period_end")) & (
        previous_end.isNull() | (month > previous_end)
    )
    measures = clicks.selectExpr(*APPLICATION_KEY, *CLICK_MEASURES)
    joined = salted_join([measures], [CUSTOMER], lookup=periods, how="inner").filter(
        in_period
    )
    return (
        parse_clickstream(joined)
        if joined.schema[CLICK_MEASURES[0]].dataType == STRING
        else joined
    )


def _weighted_means(sum_sql: str, count_sql: str) -> list[Column]:
    """Build weighted mean aggregates from SQL templates for a measure's per-row sum and count."""
    mean_sql = f"try_divide(sum(weight * {sum_sql}), sum(double(weight) * {count_sql})) as {{}}"
    measure_aliases = zip(CLICK_MEASURES, CLICK_MEANS)
    return [
        expr(mean_sql.format(measure, measure, alias))
        for measure, alias in measure_aliases
    ]
