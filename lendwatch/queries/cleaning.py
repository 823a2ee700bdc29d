"""Jobs that clean the raw feeds and audit the effects of ingestion and cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.frames import rebalance_if_small
from lendwatch.operators import audits, loan_types, outliers
from lendwatch.operators.cleaning import parse_financials, require_no_personal_data
from lendwatch.plans import bronze, silver
from lendwatch.queries.inputs import RUN_MONTHS, load_dated_feed, get_output_mart
from lendwatch.schema import APPLICATION_KEY
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.feeds import FEEDS, FINANCIALS
from lendwatch.sources.monthly import staged_by_month


def _write_and_read_silver(mart: Datamart, data_dir: str, name: str) -> DataFrame:
    """Clean one feed directly from its export, write it partitioned by month and read it back."""
    feed, _ = silver.SILVER_TABLES[name]
    raw_df = rebalance_if_small(load_dated_feed(mart.spark, data_dir, feed))
    silver.write_silver_table(mart, name, raw_df, RUN_MONTHS)
    return require_no_personal_data(mart.silver(name).read())


def _write_and_read_loan_types(mart: Datamart, data_dir: str) -> DataFrame:
    raw_df = load_dated_feed(mart.spark, data_dir, FINANCIALS).select(
        *APPLICATION_KEY, "type_of_loan"
    )
    with staged_by_month(raw_df, RUN_MONTHS) as staged_df:
        silver.write_silver_table(mart, "loan_types", staged_df, RUN_MONTHS)
    return mart.silver("loan_types").read()


def silver_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return validated customer attributes with PII removed.

    Age is the integer part of the first number in the raw string, and is valid from 0 to 120.
    """
    return _write_and_read_silver(
        get_output_mart(spark, out_dir), data_dir, "attributes"
    )


def silver_clickstream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the clickstream with its metrics cast to integers.

    Only plain decimals are parsed. A malformed value such as `57_` becomes null; its row is kept.
    """
    return _write_and_read_silver(
        get_output_mart(spark, out_dir), data_dir, "clickstream"
    )


def silver_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the financials with numeric values parsed, validated and capped.

    Five count-like columns contain extreme outliers and are capped at their monthly 97th
    percentile. Credit history and payment behaviour are each split into two components.
    """
    return _write_and_read_silver(
        get_output_mart(spark, out_dir), data_dir, "financials"
    )


def silver_loan_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the typed loan statements with their delinquency status.

    Arrears determine the number of missed installments, from which the first missed date and then
    days past due are derived. Labels are based on days past due.
    """
    return _write_and_read_silver(
        get_output_mart(spark, out_dir), data_dir, "loan_ledger"
    )


def silver_loan_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one count column per loan type; return the counts unpivoted to one row per type held.

    An applicant with no loans gets a single row with a null type.
    """
    wide_df = _write_and_read_loan_types(get_output_mart(spark, out_dir), data_dir)
    return loan_types.loan_type_counts(loan_types.wide_to_lists(wide_df))


def monthly_schema_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write loan types with a schema per month, merge the schemas on read and profile the result.

    A null count means no applicant listed the type that month; 0 means only other applicants did.
    """
    wide_df = _write_and_read_loan_types(get_output_mart(spark, out_dir), data_dir)
    return loan_types.profile_count_columns(wide_df)


def silver_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest and clean every run month; count the rows, customers and nulls per silver table."""
    mart = get_output_mart(spark, out_dir)
    bronze.ingest_feeds(mart, data_dir, RUN_MONTHS)
    silver.build_silver(mart, RUN_MONTHS)

    def count_nulls_per_row(name: str) -> DataFrame:
        # Count columns are never null within their own month, so only check the declared columns.
        table = mart.silver(name)
        null_count = audits.count_nulls(table.schema.names).alias("nulls")
        return require_no_personal_data(table.read()).select(
            *APPLICATION_KEY, null_count
        )

    null_counts_by_table = {
        f"silver_{name}": count_nulls_per_row(name) for name in silver.SILVER_TABLES
    }
    combined_df = audits.union_with_source(null_counts_by_table, "table_name")
    return audits.customer_volume(
        combined_df, "table_name", F.sum("nulls").alias("n_null_cells")
    )


def unloaded_rows_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count raw rows by load status or skip reason, and quarantine those that monthly loads skip.

    Loads filter on an exact match of the date string, so without this audit a change in a feed's
    date format would just look like a drop in volume.
    """
    return bronze.quarantine_unloaded(get_output_mart(spark, out_dir), data_dir)


def cleaning_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty, rejected and valid input values per feed, month and column.

    Cleaning never fails on an invalid value, so use this profile to detect a broken export.
    """
    return audits.union_with_source(
        {
            name: audits.cleaning_losses(
                load_dated_feed(spark, data_dir, FEEDS[name]), name
            )
            for name in audits.VALIDATED_COLUMNS
        }
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per feed as a cheap check on loads."""
    keys_by_feed = {
        name: load_dated_feed(spark, data_dir, feed).select(*APPLICATION_KEY)
        for name, feed in FEEDS.items()
    }
    return audits.estimated_customer_volume(
        audits.union_with_source(keys_by_feed), "feed"
    )


def outlier_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact monthly caps of the outlier-prone financial columns and their effect."""
    return outliers.cap_report(
        parse_financials(load_dated_feed(spark, data_dir, FINANCIALS))
    )


def outlier_caps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly caps from quantile sketches, with a rank error of at most 1%."""
    financials = parse_financials(load_dated_feed(spark, data_dir, FINANCIALS))
    return outliers.approximate_cap_report(financials)


def loan_type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct loan types in the free-text lists, with frequencies and months seen."""
    loan_types_df = loan_types.loan_type_lists(
        load_dated_feed(spark, data_dir, FINANCIALS)
    )
    return loan_types.loan_type_frequencies(loan_types_df)
