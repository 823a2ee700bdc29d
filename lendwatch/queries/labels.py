"""Jobs that build loan default labels and analyse their definition and use."""

from pyspark.sql import DataFrame, SparkSession

from lendwatch.operators import audits, labels
from lendwatch.plans import gold
from lendwatch.queries import inputs
from lendwatch.queries.inputs import RUN_MONTHS

COMPARED_DEFINITIONS = [
    labels.LabelDefinition(mob, dpd) for mob in (3, 6, 9) for dpd in (30, 60, 90)
]


def gold_label_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each loan's default label: 30+ days past due at six months on book.

    A label takes the date of its source statement. Arrears with nothing due are not a default.
    """
    mart = inputs.get_output_mart(spark, out_dir)
    gold.write_labels(mart, inputs.load_clean_ledger(spark, data_dir), RUN_MONTHS)
    return mart.labels.read()


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly default rates for nine combinations of months on book and days past due.

    Use this to check the default rate's sensitivity to the label definition before training.
    """
    return labels.default_rates(
        inputs.load_clean_ledger(spark, data_dir), COMPARED_DEFINITIONS
    )


def vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly vintage curves by months on book, showing when defaults emerge and plateau."""
    return labels.vintage_curves(inputs.load_clean_ledger(spark, data_dir))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between delinquency buckets, showing how many loans cure."""
    return labels.roll_rates(inputs.load_clean_ledger(spark, data_dir))


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's outstanding balance at 30+, 60+ and 90+ days past due.

    Unlike a default rate, this is weighted by balance and is available before labels mature.
    """
    return labels.balances_at_risk(inputs.load_clean_ledger(spark, data_dir))


def first_label_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest label, as used by monitoring.

    Using the earliest keeps the label stable as later ones arrive. `is_mixed` flags customers with
    conflicting labels.
    """
    return labels.get_earliest_labels(inputs.book_labels(spark, data_dir))


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training pairs per month whose label was already known or not yet mature.

    Training joins features to all of a customer's labels, including those of earlier loans. A pair
    is mature if its label is dated at least six months after its features.
    """
    return audits.label_lags(*inputs.load_features_and_labels(spark, data_dir))
