"""Test cross-polytope LSH nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lendwatch.llm.neighbours import (
    CrossPolytope,
    SearchConfig,
    measure_recall,
    find_nearest_neighbours,
    pseudo_rotate,
)
from tests.llm.builders import make_embeddings


def test_pseudo_rotation_is_product_of_signed_hadamard_matrices():
    hadamard = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(8)] for i in range(8)]
    )
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (3, 8))
    expected = np.linalg.multi_dot(
        [np.diag(row) @ hadamard / math.sqrt(8) for row in signs]
    )
    assert pseudo_rotate(np.eye(8), signs) == pytest.approx(expected)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    index = CrossPolytope(width=8, bits=6, tables=2, seed=0)
    vectors = pa.array(np.random.default_rng(0).standard_normal((20, 7)).tolist())
    probes = index.probe(vectors, 64)
    assert (probes[:, :, :1] == index.probe(vectors, 1)).all()
    assert all(sorted(row.ravel()) == list(range(128)) for row in probes)


def test_recall_with_varying_norms_and_concatenated_hashes(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3_000, 24)) * rng.uniform(0.7, 1.4, (3_000, 1))
    embeddings = make_embeddings(
        spark, ((n, vector, 0) for n, vector in enumerate(matrix.tolist()))
    )
    queries = embeddings.where("vec_id % 10 = 0")
    result_df = find_nearest_neighbours(
        embeddings, queries, SearchConfig(rows_per_bucket=8)
    )

    hits = 0
    for query_id, ranked in (
        result_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        assert ranked["rank"].tolist() == list(range(1, 11))
        assert ranked.distance.is_monotonic_increasing
        assert ranked.distance.tolist() == pytest.approx(
            distances[ranked.vec_id], rel=1e-12
        )
        hits += len(set(ranked.vec_id) & set(np.argsort(distances)[1:11]))
    assert hits / 3_000 >= 0.9
    assert measure_recall(result_df, embeddings, queries) == pytest.approx(hits / 3_000)


def test_breaks_ties_by_id_and_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, [1.0, 2.0], None) for n in range(10, 70)]
    rows += [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(None, [1.0, 2.0], 0), (11, [1.0, 2.0], 0)]
    rows += [(80, [1.0, 2.0, 3.0], 0), (81, [1.0, 2.0, 5.0], 0)]
    df = make_embeddings(spark, rows)
    actual = find_nearest_neighbours(
        df, df, SearchConfig(k=3, tables=2, rows_per_slice=16)
    ).collect()

    expected = [(80, 1, 81, 2.0), (81, 1, 80, 2.0)]
    for query_id in range(10, 70):
        neighbour_ids = [n for n in range(10, 14) if n != query_id][:3]
        expected += [
            (query_id, rank, vec_id, 0.0)
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    assert sorted(actual) == sorted(expected)


def test_handles_empty_input(spark):
    result_df = find_nearest_neighbours(
        make_embeddings(spark, []), make_embeddings(spark, [])
    )
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "distance"],
        0,
    )
