"""Definitions of the four raw feeds, and helpers to locate and read their exports."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
)
from pyspark.sql.types import StructType

from lendwatch import schema
from lendwatch.frames import collect_small
from lendwatch.functions.names import column, quoted
from lendwatch.schema import CUSTOMER, LOAN, MONTH
from lendwatch.sources import filesystem

# RFC 4180: quotes are escaped by doubling; backslashes and whitespace are preserved. Spark maps
# CSV columns by position, so enforceSchema is disabled to fail on files with mismatched headers.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
}


class MissingColumnsError(ValueError):
    """Raised when an export is missing columns that its feed requires."""


@dataclass(frozen=True)
class Feed:
    """A feed's name and required columns."""

    name: str
    columns: tuple[str, ...]

    @property
    def text_schema(self) -> StructType:
        """The raw feed schema, with every column as a string."""
        return schema.struct(**dict.fromkeys(self.columns, schema.STRING))

    @property
    def bronze_schema(self) -> StructType:
        """The bronze schema: string columns, a date partition column and ingestion metadata."""
        columns = dict.fromkeys(self.columns, schema.STRING) | {MONTH: schema.DATE}
        return schema.struct(
            **columns, source_file=schema.STRING, ingestion_timestamp=schema.TIMESTAMP
        )


ATTRIBUTES = Feed(
    "customer_attributes", (CUSTOMER, "name", "age", "ssn", "occupation", MONTH)
)
FINANCIALS = Feed(
    "customer_financials",
    (
        CUSTOMER,
        *schema.FINANCIAL_NUMERIC_TYPES,
        "type_of_loan",
        "credit_mix",
        "credit_history_age",
        "payment_of_min_amount",
        "payment_behaviour",
        MONTH,
    ),
)
CLICKSTREAM = Feed("customer_clickstream", (CUSTOMER, MONTH, *schema.CLICK_MEASURES))
LEDGER = Feed(
    "loan_ledger",
    (
        LOAN,
        CUSTOMER,
        "loan_start_date",
        "tenure",
        "installment_num",
        *schema.LEDGER_AMOUNTS,
        MONTH,
    ),
)

FEEDS = {feed.name: feed for feed in (ATTRIBUTES, FINANCIALS, CLICKSTREAM, LEDGER)}


def get_feed(name: str) -> Feed:
    """Look up a feed by name."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; the feeds are {', '.join(FEEDS)}")
    return FEEDS[name]


def find_export(spark: SparkSession, directory: str, name: str) -> str:
    """Return the path of `<name>.csv` in `directory`, falling back to `<name>.parquet`."""
    for path in (f"{directory}/{name}.csv", f"{directory}/{name}.parquet"):
        if filesystem.exists(spark, path):
            return path
    raise FileNotFoundError(f"{directory} holds neither {name}.csv nor {name}.parquet")


@dataclass(frozen=True)
class Exports:
    """Feed export locations: explicit `paths` by feed name, with `folder` as the fallback.

    `multiline` is passed to `read_export`.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    multiline: bool | None = None

    def __post_init__(self) -> None:
        for name in self.paths:
            get_feed(name)

    def path_of(self, spark: SparkSession, feed: Feed) -> str:
        """Return the path of a feed's export file or directory."""
        if feed.name in self.paths:
            return self.paths[feed.name]
        if self.folder is None:
            raise ValueError(
                f"landing needs a path for {feed.name}, or a folder of exports"
            )
        return find_export(spark, self.folder, feed.name)


def read_export(
    spark: SparkSession, feed: Feed, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read an export file or directory, lowercasing column names and casting values to string.

    Paths ending in `.parquet` are read as Parquet, all others as CSV with LF or CRLF line endings.
    `multiline` specifies whether quoted values may contain line breaks. If it is None, an initial
    scan detects this per file.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = _read_csv(spark, path, multiline)
    missing = set(feed.columns) - {name.lower() for name in df.columns}
    if missing:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(sorted(missing))}"
        )
    return df.selectExpr(
        *(
            f"cast({quoted(name)} as string) as {quoted(name.lower())}"
            for name in df.columns
        )
    )


def _read_csv(spark: SparkSession, path: str, multiline: bool | None) -> DataFrame:
    """Read CSV files in parallel splits, except for multiline files, which are not splittable."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    if multiline and df.columns:
        return _read_multiline_csv(spark, [path], df.columns)
    multiline_files = _find_multiline_files(spark, path) if multiline is None else []
    if not multiline_files:
        return df
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in multiline_files
    ]
    single_line_df = df.filter(~col("_metadata.file_path").isin(multiline_files))
    return single_line_df.unionByName(
        _read_multiline_csv(spark, escaped_paths, df.columns)
    )


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Find files with line breaks in quoted values by looking for lines with an odd quote count."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    files = (
        spark.read.text(path)
        .filter(quote_count % 2 == 1)
        .select("_metadata.file_path")
        .distinct()
    )
    return [
        row.file_path for row in collect_small(files, "files with quoted line breaks")
    ]


def _read_multiline_csv(
    spark: SparkSession, paths: list[str], columns: list[str]
) -> DataFrame:
    """Read LF-delimited records, stripping a trailing CR from the last column's name and values.

    By default, the multiline parser accepts only the first line ending style it finds in a file.
    """
    header = spark.read.text(paths, lineSep="\n").first()
    last_col = columns[-1] + "\r" * header.value.endswith("\r")
    csv_schema = schema.struct(
        **dict.fromkeys([*columns[:-1], last_col], schema.STRING)
    )
    df = spark.read.options(**CSV_OPTIONS, multiLine=True, lineSep="\n").csv(
        paths, csv_schema
    )
    is_blank = column(last_col).isNull() & (
        concat_ws("", *map(column, df.columns)) == "\r"
    )
    trimmed = nullif(regexp_replace(column(last_col), r"\r\z", ""), lit(""))
    return df.filter(~is_blank).withColumn(last_col, trimmed).toDF(*columns)


def read_feed(spark: SparkSession, directory: str, feed: Feed) -> DataFrame:
    """Find and read a feed's export in `directory`."""
    return read_export(spark, feed, find_export(spark, directory, feed.name))


def is_in_months(months: Iterable[date]) -> Column:
    """Return a predicate for raw rows whose date string exactly matches one of the month starts.

    Comparing the string without a cast allows predicate pushdown.
    """
    return col(MONTH).isin([month.isoformat() for month in months])


def filter_to_months(raw_df: DataFrame, months: Iterable[date]) -> DataFrame:
    """Filter raw rows to the given months and cast the snapshot date from string to date."""
    return raw_df.filter(is_in_months(months)).withColumn(
        MONTH, col(MONTH).try_cast("date")
    )
