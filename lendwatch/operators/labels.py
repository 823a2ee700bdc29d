"""Default labels and the delinquency metrics used to choose a default definition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    least,
    lit,
    struct,
    trunc,
    when,
)

from lendwatch import schema
from lendwatch.frames import create_local_df
from lendwatch.functions.delinquency import is_past_due
from lendwatch.schema import CUSTOMER, LOAN, MONTH


@dataclass(frozen=True)
class LabelDefinition:
    """A loan has defaulted if it is `dpd` or more days past due after `mob` months on book."""

    mob: int = 6
    dpd: int = 30

    @property
    def name(self) -> str:
        """The definition name stored with each label."""
        return f"{self.dpd}dpd_{self.mob}mob"


STANDARD_DEFINITION = LabelDefinition()

# Roll rates put loans with at least this many missed installments in a single bucket.
MAX_MISSED_INSTALLMENTS = 4


def label_loans(
    ledger: DataFrame, definition: LabelDefinition = STANDARD_DEFINITION
) -> DataFrame:
    """Return one label per cleaned statement at the definition's months on book."""
    return ledger.filter(col("mob") == definition.mob).select(
        LOAN,
        CUSTOMER,
        is_past_due(col("dpd"), definition.dpd).cast("int").alias("label"),
        lit(definition.name).alias("label_def"),
        MONTH,
    )


def label_sort_key() -> Column:
    """Return a sortable struct whose minimum is a customer's earliest label."""
    return struct(MONTH, LOAN, "label", "label_def")


def get_earliest_labels(labels: DataFrame) -> DataFrame:
    """Return each customer's earliest label, label count and a flag for conflicting labels.

    Uses min(struct) instead of ranking so that hot keys are partially aggregated before the shuffle.
    """
    per_customer = (
        labels.dropna(subset=CUSTOMER)
        .groupBy(CUSTOMER)
        .agg(
            F.min(label_sort_key()).alias("first"),
            count("*").alias("n_labels"),
            (F.min("label") != F.max("label")).alias("is_mixed"),
        )
    )
    fields = (f"first.{name}" for name in (LOAN, "label", "label_def", MONTH))
    return per_customer.select(CUSTOMER, *fields, "n_labels", "is_mixed")


def default_rates(
    ledger: DataFrame, definitions: Sequence[LabelDefinition]
) -> DataFrame:
    """Compute monthly label counts and default rates for each definition in one ledger scan."""
    definitions_df = create_local_df(
        ledger.sparkSession,
        (
            {"label_def": defn.name, "mob": defn.mob, "dpd": defn.dpd}
            for defn in definitions
        ),
        schema.struct(label_def=schema.STRING, mob=schema.INT, dpd=schema.INT),
    )
    statement_counts = (
        ledger.filter(col("mob").isin(sorted({defn.mob for defn in definitions})))
        .groupBy(MONTH, "mob", col("dpd").alias("days"))
        .agg(count("*").alias("n"))
    )
    default_count = when(is_past_due(col("days"), col("dpd")), col("n")).otherwise(0)
    return (
        statement_counts.join(broadcast(definitions_df), "mob")
        .groupBy("label_def", MONTH, "mob", "dpd")
        .agg(F.sum("n").alias("n_labels"), F.sum(default_count).alias("n_defaults"))
        .withColumn("default_rate", col("n_defaults") / col("n_labels"))
    )


def vintage_curves(ledger: DataFrame, dpd: int = STANDARD_DEFINITION.dpd) -> DataFrame:
    """Compute delinquency metrics by origination month and months on book."""
    past_due = is_past_due(col("dpd"), dpd)
    return (
        ledger.dropna(subset="loan_start_date")
        .groupBy(trunc("loan_start_date", "month").alias("vintage"), "mob")
        .agg(
            count("*").alias("n_statements"),
            count_distinct(LOAN).alias("n_loans"),
            count_if(past_due).alias("n_past_due"),
            (count_if(past_due) / count("*")).alias("past_due_rate"),
            F.sum(when(past_due, col("overdue_amt")).otherwise(0.0)).alias(
                "overdue_total"
            ),
        )
    )


def roll_rates(ledger: DataFrame) -> DataFrame:
    """Compute month-over-month transition rates between missed-installment buckets.

    `roll_rate` is the fraction of loans in `missed_before` that moved to `missed_now`. A low cure
    rate indicates that a bucket is a sound definition of default. Each loan is counted once per
    month, using its most delinquent statement, and only if it has a statement in both months.
    """
    bucket = least(
        greatest(F.max("installments_missed"), lit(0)), lit(MAX_MISSED_INSTALLMENTS)
    )
    states = (
        ledger.dropna(subset=LOAN).groupBy(LOAN, MONTH).agg(bucket.alias("missed_now"))
    )
    loan_window = Window.partitionBy(LOAN).orderBy(MONTH)
    is_consecutive = lag(MONTH).over(loan_window) == add_months(MONTH, -1)
    previous_bucket = when(is_consecutive, lag("missed_now").over(loan_window))
    previous_bucket_window = Window.partitionBy(MONTH, "missed_before")
    return (
        states.withColumn("missed_before", previous_bucket)
        .dropna(subset="missed_before")
        .groupBy(MONTH, "missed_before", "missed_now")
        .agg(count("*").alias("n_loans"))
        .withColumn(
            "roll_rate", col("n_loans") / F.sum("n_loans").over(previous_bucket_window)
        )
    )


def balances_at_risk(
    ledger: DataFrame, dpd_thresholds: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Compute the monthly outstanding loan count, total `balance` and portfolio at risk (PAR).

    Adds one column per threshold, e.g. `par_30` is the fraction of the balance owed on loans 30 or
    more days past due. Each loan is counted once per month, using its maximum balance and days past
    due. Statements without a loan ID are dropped because they cannot be deduplicated.
    """
    max_aggs = (F.max(name).alias(name) for name in ("balance", "dpd"))
    outstanding = (
        ledger.dropna(subset=LOAN)
        .groupBy(LOAN, MONTH)
        .agg(*max_aggs)
        .filter("balance > 0")
    )

    def compute_par(threshold: int) -> Column:
        at_risk = when(is_past_due(col("dpd"), threshold), col("balance")).otherwise(
            0.0
        )
        return (F.sum(at_risk) / F.sum("balance")).alias(f"par_{threshold}")

    return outstanding.groupBy(MONTH).agg(
        count("*").alias("n_loans"),
        F.sum("balance").alias("balance"),
        *map(compute_par, dpd_thresholds),
    )


def latest_loan_status(ledger: DataFrame) -> DataFrame:
    """Return each loan's latest statement and maximum days past due, in batch or streaming."""
    fields = (MONTH, "mob", "overdue_amt", "installments_missed", "dpd")
    per_loan = (
        ledger.dropna(subset=LOAN)
        .groupBy(LOAN)
        .agg(
            F.max(struct(*fields)).alias("newest"),
            count("*").alias("n_statements"),
            F.max("dpd").alias("max_dpd"),
        )
    )
    return per_loan.select(LOAN, "newest.*", "n_statements", "max_dpd")
