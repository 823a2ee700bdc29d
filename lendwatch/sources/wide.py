"""Writer for wide tables whose columns vary by month, depending on the data."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer

from lendwatch.frames import MAX_SMALL_ROWS, collect_small, filter_months
from lendwatch.functions.numeric import get_count, count_map
from lendwatch.schema import MONTH
from lendwatch.session import map_concurrently
from lendwatch.sources.monthly import MonthlyTable

COUNTED_NAMES_COLUMN = "counted_names"


def overwrite_with_counts(
    table: MonthlyTable, rows: DataFrame, months: Sequence[date]
) -> None:
    """Overwrite month partitions, pivoting the `COUNTED_NAMES_COLUMN` array into count columns.

    Each partition only gets columns for the names that occur in it, so its schema does not depend
    on which months are written together. Months with the same columns share one write. There can
    be several writes, so `rows` should be cheap to read when filtered by month.
    """
    months_by_columns = _group_months_by_columns(rows, months)
    count_map_df = rows.withColumn(
        COUNTED_NAMES_COLUMN, count_map(col(COUNTED_NAMES_COLUMN))
    )
    count_cols = {
        name: get_count(col(COUNTED_NAMES_COLUMN), name)
        for name in set().union(*months_by_columns)
    }
    base_cols = [col(name) for name in table.schema.names]

    def write_partitions(columns: tuple[str, ...]) -> None:
        table.replace(
            count_map_df.select(*base_cols, *(count_cols[name] for name in columns)),
            months_by_columns[columns],
        )

    map_concurrently(table.spark, write_partitions, months_by_columns)


def _group_months_by_columns(
    rows: DataFrame, months: Sequence[date]
) -> dict[tuple[str, ...], list[date]]:
    # With plain `explode`, Spark would evaluate each array twice because it adds a non-empty check.
    names_df = (
        filter_months(rows, months)
        .select(MONTH, explode_outer(COUNTED_NAMES_COLUMN))
        .dropna()
        .distinct()
    )
    names_by_month = defaultdict(list)
    for month, name in collect_small(
        names_df, "count columns", MAX_SMALL_ROWS * len(months)
    ):
        names_by_month[month].append(name)
    months_by_columns = defaultdict(list)
    for month in months:
        months_by_columns[tuple(sorted(names_by_month[month]))].append(month)
    return months_by_columns
