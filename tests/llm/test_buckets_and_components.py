"""Tests for tiled candidate pair generation and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from lendwatch.llm.buckets import assign_tiles, map_tiles
from lendwatch.llm.components import connected_components, find_local_roots
from tests.llm.builders import make_dataframe, reference_connected_components


def test_skewed_bucket_splits_into_small_tiles_and_emits_each_pair_once(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [(n, 0 if n < 120 else n // 3, n % 3 != 0, n % 4 != 0) for n in range(180)]
    entries_df = make_dataframe(
        spark, rows, "item long, bucket long, probing boolean, indexed boolean"
    )

    def generate_pairs(tiles):
        for left, right in tiles.pairs("item"):
            items = tiles.values("item")
            yield pa.record_batch([items[left], items[right]], ["one", "other"])

    tiled_df = assign_tiles(entries_df, "item", rows_per_slice=10)
    actual_pairs = map_tiles(tiled_df, generate_pairs, "one long, other long").collect()
    same_bucket_pairs = [(a, b) for a in rows for b in rows if a != b and a[1] == b[1]]
    assert sorted(actual_pairs) == [
        (a[0], b[0]) for a, b in same_bucket_pairs if a[2] and b[3]
    ]
    assert max(Counter(row.tile for row in tiled_df.collect()).values()) < 40


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(-12, 12), 24)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (7, 7),
        (99, 50),
    ]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(45)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    actual = connected_components(
        make_dataframe(spark, edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert dict(zip(*find_local_roots(*np.array(edges).T))) == expected
