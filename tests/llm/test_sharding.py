"""Test rendezvous hashing invariants and contiguous slot numbering."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, spark_partition_id

from lendwatch.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.builders import CONFLICTING_COLUMNS, make_documents


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = spark.range(40_000).select(
        shard_for_key(col("id"), {3: 1, 5: 2.0, 8: 5.0, 9: 0})
    )
    counts = Counter(shard for shard, in shards.collect())
    assert counts == pytest.approx({3: 5_000, 5: 10_000, 8: 25_000}, rel=0.05)


def test_records_move_only_to_added_or_from_removed_shards(spark):
    keys = spark.range(22_000).toDF("doc_id")
    moved_on_add = find_moved_records(keys, 10, 11).collect()
    assert {row.to_shard for row in moved_on_add} == {10}
    assert len(moved_on_add) == pytest.approx(2_000, rel=0.1)
    moved_on_remove = find_moved_records(keys, 3, {0: 1, 2: 1}).collect()
    assert {(row.from_shard, row.to_shard) for row in moved_on_remove} == {
        (1, 0),
        (1, 2),
    }


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    keys = spark.range(2_000).toDF("doc_id")
    baseline = sorted(assign_shards(keys, 7).collect())
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    int_keys = keys.repartition(5).select(col("doc_id").cast("int"))
    assert sorted(assign_shards(int_keys, 7).collect()) == baseline
    slots_by_shard = defaultdict(list)
    for row in baseline:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_slot_assignment_spreads_skewed_null_key_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(None, None), (None, ""), (None, "long " * 100_000)] + [
        (None, "copy")
    ] * 297
    docs = make_documents(spark, rows).withColumn("slot", lit("old"))
    actual = assign_shards(docs, 4).withColumn("task", spark_partition_id()).collect()
    assert sorted(row.slot for row in actual) == list(range(300))
    assert len({row.shard for row in actual}) == 1 < len({row.task for row in actual})
    assert all(row[name] == "mine" for row in actual for name in CONFLICTING_COLUMNS)


def test_write_shards_round_trips_and_rejects_existing_path(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50).toDF("doc_id"), 3)
    path = str(tmp_path / "shards")
    write_shards(sharded_df, path)
    stored_df = spark.read.parquet(path).select(sharded_df.columns)
    assert sorted(stored_df.collect()) == sorted(sharded_df.collect())
    with pytest.raises(AnalysisException):
        write_shards(sharded_df, path)


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(col("doc_id"), shards)
