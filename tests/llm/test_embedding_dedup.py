"""Tests for near-duplicate embedding detection against a brute-force all-pairs reference."""

import math
from collections import Counter

import numpy as np
import pytest

from lendwatch.llm.embedding_dedup import (
    Crowds,
    QuantisationConfig,
    fit_projection,
    find_near_duplicate_vectors,
)
from tests.llm.builders import make_embeddings, reference_connected_components


def test_fit_projection_reduces_quantisation_error_and_balances_bits():
    sample = np.random.default_rng(0).standard_normal((2_000, 24)) * np.linspace(
        0.2, 3, 24
    )
    initial, fitted = (
        fit_projection(sample, 16, QuantisationConfig(iterations=n)) for n in (0, 30)
    )

    def quantisation_error(projection: np.ndarray) -> float:
        return np.square(np.sign(sample @ projection) - sample @ projection).sum()

    assert fitted.T @ fitted == pytest.approx(np.eye(16))
    assert quantisation_error(fitted) < quantisation_error(initial)
    assert (sample @ fitted > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((150, 32))
    near_threshold = np.repeat(centres[:60], 3, axis=0) + 0.28 * rng.standard_normal(
        (180, 32)
    )
    nearby_centres = centres[100] + 0.25 * rng.standard_normal((5, 32))
    dense_clusters = np.repeat(nearby_centres, 40, axis=0) + 0.08 * rng.standard_normal(
        (200, 32)
    )
    dense_clusters = np.vstack(
        (dense_clusters, centres[100] + 0.25 * rng.standard_normal((100, 32)))
    )
    vectors = np.vstack(
        (
            centres,
            near_threshold,
            5 * dense_clusters,
            np.repeat(centres[:2], 20, axis=0),
        )
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    embeddings_df = make_embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    config = QuantisationConfig(miss_rate=1e-5, rows_per_slice=32)
    actual = sorted(
        find_near_duplicate_vectors(embeddings_df, 0.93, ["label"], config).collect()
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert len(Crowds.find(np.unique(unit_vectors, axis=0), 0.93).centres) == 5
    assert actual == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_handles_edge_case_vectors_ids_and_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    expected += [(20, 0, 20, True), (21, 0, 21, True), (22, 0, 22, True)]
    rows += [(30, [1.0, 2.0], 0), (30, [1.0, 2.0], 0), (None, [1e200, 2.1e200], 0)]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    rows += [(40, [1.0, 2.0, 0.0], 0), (41, [1.0, 2.0, 0.1], 0)]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    actual = find_near_duplicate_vectors(
        make_embeddings(spark, rows), within=["label"]
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_handles_empty_input(spark):
    result_df = find_near_duplicate_vectors(make_embeddings(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
