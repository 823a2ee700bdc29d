"""Builders for small test datasets. All customers, names and numbers are synthetic."""

import csv
import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lendwatch import schema
from lendwatch.frames import create_local_df
from lendwatch.models.classifiers import TrainingConfig
from lendwatch.schedule import DEFAULT_SCHEDULE, month_range
from lendwatch.sources import feeds

MONTHS = DEFAULT_SCHEDULE.months
JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG = MONTHS[:8]

# Fast training config for testing job outputs and scheduling. Accuracy tests use the standard one.
QUICK_RECIPE = TrainingConfig(
    ranking_trees=5, forest_trees=5, forest_depth=3, boosting_rounds=3
)

SCORES_SCHEMA = schema.struct(
    loan_id=schema.STRING, **{c.name: c.dataType for c in schema.PREDICTIONS}
)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values,
    data_type=schema.STRING,
):
    """Apply a column function to each value and collect the results."""
    df = create_local_df(
        spark, ({"value": value} for value in values), schema.struct(value=data_type)
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    df_schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, (dict(zip(df_schema.names, row)) for row in rows), df_schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_raw_feed(
    spark: SparkSession, feed: feeds.Feed, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a raw feed DataFrame of strings. Rows default to customer A and January."""
    return create_local_df(spark, map(_stringify_row, rows), feed.text_schema)


def make_dated_feed(
    spark: SparkSession, feed: feeds.Feed, rows: Iterable[Mapping]
) -> DataFrame:
    """Create input for the cleaning step: `make_raw_feed` rows filtered to the scheduled months."""
    return feeds.filter_to_months(make_raw_feed(spark, feed, rows), MONTHS)


def write_csv(path: Path, columns: Sequence[str], rows: Iterable[Mapping]) -> str:
    """Write a CSV export with an upper-case header, without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(name.upper() for name in columns)
        writer.writerows(
            [row.get(name) for name in columns] for row in map(_stringify_row, rows)
        )
    return str(path)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a label store DataFrame from (customer, loan, month, label) tuples."""
    columns = ("customer_id", "loan_id", "snapshot_date", "label")
    records = ({"label_def": "30dpd_6mob", **dict(zip(columns, row))} for row in rows)
    return create_local_df(spark, records, schema.LABELS)


def make_scores(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create one model's predictions from (customer, loan, month, probability) tuples."""
    columns = ("customer_id", "loan_id", "snapshot_date", "probability")
    model_metadata = {"model_name": "random_forest", "training_date": JAN}
    records = (
        {**model_metadata, "prediction": int(row[3] > 0.5), **dict(zip(columns, row))}
        for row in rows
    )
    return create_local_df(spark, records, SCORES_SCHEMA)


def make_features_and_labels(
    spark: SparkSession, last: date, per_month: int = 80, shifted_from: date = date.max
) -> tuple[DataFrame, DataFrame]:
    """Generate features, and labels dated one month later that depend only on `debt`.

    `debt_again` is collinear with `debt`, `noise` is uninformative and `constant` has zero variance.
    Starting at `shifted_from`, the debt distribution shifts sharply upward.
    """
    rng = random.Random(1)
    feature_rows = []
    label_rows = []
    for month in month_range(JAN, last):
        for i in range(per_month):
            customer_id = f"{month}/{i:04}"
            debt = rng.gauss(2 if month >= shifted_from else 0, 1)
            noise = rng.choice([None, math.nan, rng.random(), rng.random()])
            feature_rows.append((customer_id, month, debt, 3 * debt + 1, noise, 7))
            defaulted = rng.random() < 1 / (1 + math.exp(1 - 3 * debt))
            label_rows.append(
                (customer_id, customer_id, _next_month(month), int(defaulted))
            )
    base_ddl = "customer_id string, snapshot_date date, debt double, debt_again double"
    return make_df(
        spark, f"{base_ddl}, noise double, constant int", feature_rows
    ), labels(spark, label_rows)


def write_csv_feeds(folder: Path, last: date, per_month: int = 40) -> str:
    """Write the four CSV feeds from January on. High-debt loans are overdue from the first month.

    Increasing `last` only adds rows. The occupation "Pilot" first appears in May.
    """
    rng = random.Random(2)
    rows_by_feed = {feed: [] for feed in feeds.FEEDS.values()}
    for month in month_range(JAN, last):
        for i in range(per_month):
            key = {"customer_id": f"{month}/{i:03}", "snapshot_date": month}
            debt = rng.randrange(5_000)
            occupation = "Pilot" if month >= MAY else "Baker"
            attributes = {"name": "Made, Up", "ssn": "000-00-0000", "age": f"{20 + i}_"}
            rows_by_feed[feeds.ATTRIBUTES].append(
                {**key, **attributes, "occupation": occupation}
            )
            loan_types = {
                "type_of_loan": rng.choice([None, "Boat Loan, and Pawn Loan"])
            }
            rows_by_feed[feeds.FINANCIALS].append(
                {**key, **loan_types, "outstanding_debt": debt}
            )
            rows_by_feed[feeds.CLICKSTREAM].append({**key, "fe_1": rng.randrange(100)})
            loan = {**key, "loan_id": key["customer_id"], "due_amt": 100}
            overdue_amt = 200 if debt + rng.gauss(0, 500) > 3_000 else 0
            rows_by_feed[feeds.LEDGER].append({**loan, "installment_num": 0})
            if month < last:
                outcome = {
                    "snapshot_date": _next_month(month),
                    "overdue_amt": overdue_amt,
                }
                rows_by_feed[feeds.LEDGER].append(
                    {**loan, **outcome, "installment_num": 1}
                )
    for feed, rows in rows_by_feed.items():
        write_csv(folder / f"{feed.name}.csv", feed.columns, rows)
    return str(folder)


def files_in(folder: str) -> dict[Path, int]:
    """Map each Parquet file under `folder` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def _stringify_row(row: Mapping) -> dict[str, str | None]:
    row_with_defaults = {"customer_id": "A", "snapshot_date": JAN, **row}
    return {
        name: None if value is None else str(value)
        for name, value in row_with_defaults.items()
    }


def _next_month(month: date) -> date:
    return MONTHS[MONTHS.index(month) + 1]
