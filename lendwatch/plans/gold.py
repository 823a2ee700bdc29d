"""Build the label store and the feature store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lendwatch.frames import rebalance_by_month, filter_months
from lendwatch.models.dataset import join_labels
from lendwatch.operators.cleaning import require_no_personal_data
from lendwatch.operators.features import (
    CleanFeeds,
    join_applications,
    wide_column_names,
)
from lendwatch.operators.imputation import impute_monthly_means
from lendwatch.operators.labels import STANDARD_DEFINITION, LabelDefinition, label_loans
from lendwatch.operators.loan_types import wide_to_lists
from lendwatch.schedule import DEFAULT_SCHEDULE, Schedule
from lendwatch.schema import CLICK_MEANS, TRAINING_DATE
from lendwatch.sources.datamart import Datamart
from lendwatch.sources.monthly import staged_by_month
from lendwatch.sources.wide import COUNTED_NAMES_COLUMN, overwrite_with_counts


def write_labels(
    mart: Datamart,
    ledger: DataFrame,
    months: Sequence[date],
    definition: LabelDefinition = STANDARD_DEFINITION,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> None:
    """Overwrite labels for `months` from a cleaned ledger, skipping months too early to label."""
    label_months = [month for month in months if schedule.has_labels(month)]
    labels = label_loans(filter_months(ledger, label_months), definition)
    mart.labels.replace(rebalance_by_month(labels), label_months)


def read_silver_feeds(mart: Datamart, months: Sequence[date]) -> CleanFeeds:
    """Read the silver data needed to build features for `months`, excluding later months.

    Fails if silver is missing a requested month, or the history of an earlier month with features.
    """
    last_month = max(months)
    clicks = mart.silver("clickstream")
    ledger = mart.silver("loan_ledger")
    for table in (clicks, ledger):
        table.require(
            [
                *months,
                *(month for month in mart.features.months() if month < last_month),
            ]
        )
    return CleanFeeds(
        attributes=mart.silver("attributes").read_built(months),
        financials=mart.silver("financials").read_built(months),
        loan_types=wide_to_lists(mart.silver("loan_types").read_built(months)),
        clicks=clicks.read_up_to(last_month),
        ledger=ledger.read_up_to(last_month),
    )


def write_features(mart: Datamart, feeds: CleanFeeds, months: Sequence[date]) -> None:
    """Overwrite features for `months`. Each gets columns for its own loan types and categories."""
    applications = require_no_personal_data(join_applications(feeds))
    features = applications.select(
        *mart.features.schema.names, wide_column_names().alias(COUNTED_NAMES_COLUMN)
    )
    with staged_by_month(features, months) as staged:
        overwrite_with_counts(mart.features, impute_monthly_means(staged), months)


def write_training_table(
    mart: Datamart, features: DataFrame, labels: DataFrame, training_date: date
) -> DataFrame:
    """Write the labelled features to the `training_date` partition and return the stored rows."""
    labelled_df = join_labels(features, labels).fillna(0.0, list(CLICK_MEANS))
    training_df = labelled_df.withColumn(TRAINING_DATE, lit(training_date))
    table = mart.training_table(training_df.schema)
    table.replace(training_df, [training_date])
    return table.read([training_date]).drop(TRAINING_DATE)
