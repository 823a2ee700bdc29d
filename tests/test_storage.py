"""Tests for export ingestion and monthly partition overwrites. All data is synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, count_distinct

from lendwatch import schema
from lendwatch.plans import bronze, silver
from lendwatch.sources import feeds, scratch
from lendwatch.sources.feeds import ATTRIBUTES
from lendwatch.sources.monthly import MonthlyTable, MonthNotBuiltError
from tests.builders import (
    FEB,
    JAN,
    MAR,
    write_csv_feeds,
    files_in,
    make_df,
    collect_sorted,
    write_csv,
)

EDGE_CASE_NAMES = [
    'Made "Up", Jr.',
    "back\\slash\\",
    '\\"',
    "  padded  ",
    "Zoë 😀",
    "#hash",
    "two\nlines",
    "two\r\nlines",
    "null",
    "x" * 100_000,
]


@pytest.fixture
def numbers(spark, tmp_path) -> MonthlyTable:
    table_schema = schema.struct(n=schema.INT, snapshot_date=schema.DATE)
    table = MonthlyTable(spark, str(tmp_path / "numbers"), table_schema)
    table.replace(
        make_snapshot_df(spark, (1, JAN), (2, FEB), (3, MAR)), [JAN, FEB, MAR]
    )
    return table


def make_snapshot_df(spark, *rows):
    return make_df(spark, "n int, snapshot_date date", rows)


def test_csv_ingestion_preserves_values_and_maps_columns_by_header(mart, tmp_path):
    rows = [{"name": name, "age": ""} for name in EDGE_CASE_NAMES]
    other_date_rows = [
        {"snapshot_date": value} for value in ("2023-1-1", "2023-01-01 ", FEB, None)
    ]
    path = write_csv(
        tmp_path / "people.csv", ATTRIBUTES.columns[::-1], [*rows, *other_date_rows]
    )
    bronze.ingest_export(mart, ATTRIBUTES, path, [JAN])
    bronze_df = mart.bronze(ATTRIBUTES).read()
    assert collect_sorted(
        bronze_df, "name", "age", "customer_id", "snapshot_date", "source_file"
    ) == [(name, None, "A", JAN, "people.csv") for name in sorted(EDGE_CASE_NAMES)]
    assert bronze_df.filter("ingestion_timestamp is null").isEmpty()


def test_only_multiline_csv_files_are_read_unsplit(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    name_by_file = {"plain.csv": 'Made "Up", Jr.', "odd [1].csv": "two\nlines"}
    for filename, name in name_by_file.items():
        write_csv(tmp_path / filename, ATTRIBUTES.columns, [{"name": name}] * 1_000)
    export_df = feeds.read_export(spark, ATTRIBUTES, str(tmp_path))
    tasks_by_name = export_df.selectExpr(
        "name", "spark_partition_id() as task"
    ).groupBy("name")
    assert collect_sorted(
        tasks_by_name.agg(count("*"), count_distinct("task") > 1)
    ) == [
        ('Made "Up", Jr.', 1_000, True),
        ("two\nlines", 1_000, False),
    ]


@pytest.mark.parametrize("multiline", [None, False, True])
@pytest.mark.parametrize("ends", [("\n", "\r\n"), ("\r\n", "\n")])
def test_mixed_line_endings_parse_identically_in_all_multiline_modes(
    spark, tmp_path, multiline, ends
):
    lines = [
        "ID,NOTE",
        "1,a",
        "2,b",
        '3,"c,"',
        '4,"d,"',
        "5,",
        "6,",
        "",
        "",
        "7, e ",
        "8, f ",
    ]
    path = tmp_path / "notes.txt"
    path.write_bytes(
        "".join(line + ends[i % 2] for i, line in enumerate(lines)).encode()
    )
    export_df = feeds.read_export(
        spark, feeds.Feed("notes", ("id", "note")), str(path), multiline
    )
    assert collect_sorted(export_df) == list(
        zip("12345678", ["a", "b", "c,", "d,", None, None, " e ", " f "])
    )


def test_ingestion_rejects_export_with_missing_columns(mart, tmp_path):
    path = write_csv(
        tmp_path / "people.csv", ["customer_id", "name", "ssn", "snapshot_date"], [{}]
    )
    with pytest.raises(feeds.MissingColumnsError, match="age, occupation"):
        bronze.ingest_export(mart, ATTRIBUTES, path, [JAN])


def test_errors_identify_unknown_feed_and_missing_export(mart, tmp_path):
    with pytest.raises(ValueError, match="unknown feed 'weather'"):
        silver.build_silver(mart, [JAN], ["weather"])
    with pytest.raises(FileNotFoundError, match="customer_attributes.csv"):
        feeds.read_feed(mart.spark, str(tmp_path), ATTRIBUTES)


def test_rejected_rows_are_quarantined_without_pii(spark, mart, tmp_path):
    feeds_dir = write_csv_feeds(tmp_path, JAN, per_month=1)
    mid_month_row = {"snapshot_date": "2023-01-15", "name": "Made Up", "age": "41"}
    write_csv(
        tmp_path / f"{ATTRIBUTES.name}.csv", ATTRIBUTES.columns, [{}, mid_month_row]
    )
    bronze.quarantine_unloaded(mart, feeds_dir)
    quarantined_df = spark.read.parquet(mart.quarantine_folder)
    assert collect_sorted(quarantined_df, "feed", "status", "age") == [
        (ATTRIBUTES.name, "mid_month", "41")
    ]
    assert not {"name", "ssn"} & set(quarantined_df.columns)


def test_replace_overwrites_only_requested_partitions(spark, numbers):
    files_before = files_in(numbers.folder(JAN))
    numbers.replace(
        make_snapshot_df(spark, (10, JAN), (20, FEB), (20, FEB)), [FEB, MAR]
    )
    assert collect_sorted(numbers.read()) == [(1, JAN), (20, FEB), (20, FEB)]
    assert files_in(numbers.folder(JAN)) == files_before


def test_partition_can_be_cleared_and_reloaded(spark, numbers):
    numbers.replace(make_snapshot_df(spark), [JAN])
    assert collect_sorted(numbers.read_up_to(FEB)) == [(2, FEB)]
    numbers.replace(make_snapshot_df(spark, (5, JAN)), [JAN])
    assert collect_sorted(numbers.read([JAN])) == [(5, JAN)]


def test_read_built_accepts_empty_partition_and_rejects_missing_partition(mart):
    mart.features.replace(mart.features.read(), [JAN])
    assert mart.features.read_built([JAN]).isEmpty()
    with pytest.raises(MonthNotBuiltError, match=str(FEB)):
        mart.features.read_built([JAN, FEB])


def test_staged_tables_are_deleted_on_context_exit(spark):
    with scratch.staging(spark) as stage:
        staged_df = stage(spark.range(10).repartition(2))
        files = [Path(path.removeprefix("file:")) for path in staged_df.inputFiles()]
        materialized_df = scratch.materialize(staged_df)
    assert files and not any(path.exists() for path in files)
    assert materialized_df.count() == 10
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"


def test_failed_write_leaves_partition_unchanged(spark, numbers):
    failing_df = (
        make_snapshot_df(spark, (0, JAN))
        .repartition(1)
        .selectExpr("1 % n as n", schema.MONTH)
    )
    with pytest.raises(Exception, match="BY_ZERO"):
        numbers.replace(failing_df, [JAN])
    assert collect_sorted(numbers.read([JAN])) == [(1, JAN)]


def test_unwritten_table_reads_as_empty_with_schema(mart):
    assert mart.features.read().schema == schema.FEATURES
    assert mart.features.read().isEmpty()


def test_temporary_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch.temporary_folder(spark) as temp_dir:
        local_path = Path(temp_dir.removeprefix("file:"))
        assert local_path.exists()
        raise ZeroDivisionError
    assert not local_path.exists() and local_path.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
