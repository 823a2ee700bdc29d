"""Test SimHash against a reference implementation and check the covering mask guarantee."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from lendwatch.llm.simhash import (
    SimHashConfig,
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)
from tests.llm.builders import (
    make_documents,
    generate_text,
    reference_connected_components,
)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\vTWO",
        "a b c d",
        "É a b\x1c c\r\nd a b a b a b",
    ]
    texts.append(generate_text(0, 70_000))
    actual = (
        make_documents(spark, enumerate(texts))
        .select(fingerprint(col("text")))
        .collect()
    )
    assert [value % 2**64 for value, in actual] == [
        reference_simhash(text) for text in texts
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    texts = [None, "", *[generate_text(9, 50)] * 100]
    for seed in range(3):
        for _ in range(60):
            words = generate_text(seed, 400).split()
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    hashes = [reference_simhash(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= 2]
    expected = reference_connected_components(range(len(texts)), edges)

    actual = simhash_groups(
        make_documents(spark, enumerate(texts)), SimHashConfig(rows_per_slice=4)
    ).collect()
    assert sorted((row.doc_id, row.component_id) for row in actual) == sorted(
        expected.items()
    )
    assert any(
        (hashes[node] ^ hashes[root]).bit_count() > 2 for node, root in expected.items()
    )


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 30) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper().replace("Ü", "ü")),
        (None, text_a),
        (5, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (9, None), (8, " ")]
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = Counter((row.doc_id, row.text) for row in deduped_df.collect())
    assert actual == Counter([(5, text_a), (5, text_b), (None, text_c), (8, " ")])


def test_handles_empty_input(spark):
    assert simhash_groups(make_documents(spark, [])).collect() == []
