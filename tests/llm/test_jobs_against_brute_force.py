"""Compare the built-in jobs (default settings) with Python references on small edge-case tables."""

import math
import re
import struct
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from lendwatch.llm import queries
from lendwatch.llm.neighbours import deduplicate_vectors
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    get_physical_plan,
    generate_text,
    reference_connected_components,
)

BODY = generate_text(0, 3_000)
FOOTER = generate_text(1, 10)

# Synthetic texts: a long one with an exact and a near duplicate, a shared footer, and edge cases.
TEXTS = dict(
    enumerate(
        [
            BODY,
            BODY,
            f"{BODY} x",
            f"{generate_text(2, 30)}\n{FOOTER}",
            f"{generate_text(3, 30)}\n\n{FOOTER}.",
            None,
            "",
            " \t\n",
            "Two\vWORDS",
            "two words",
            "İ 😀\u00a0Ω  \r\n\x00",
        ]
    )
)


def generate_vectors() -> dict[int, tuple[list | None, int | None]]:
    """Return (vector, label) by ID: 20 clusters, a third of the vectors identical, plus edge cases."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16))
    values = centres[np.arange(900) // 45] + rng.normal(0, 0.1, (900, 16))
    values[::3] = values[0]
    rows = {n: (vector, n % 2) for n, vector in enumerate(values.tolist())}
    invalid_vectors = [
        None,
        [0.0] * 16,
        [math.nan] * 16,
        [math.inf] * 16,
        [None] + [1.0] * 15,
    ]
    rows |= {1_000 + 100 * n: (vector, 0) for n, vector in enumerate(invalid_vectors)}
    return rows | {2_000: (rows[1][0], None)}


VECTORS = generate_vectors()
VALID_VECTORS = {
    n: np.array(vector) for n, (vector, _) in VECTORS.items() if n < 1_000 or n == 2_000
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    table_dir = tmp_path_factory.mktemp("tables")
    documents = [{"doc_id": n, "text": text} for n, text in TEXTS.items()]
    embeddings = [
        {"vec_id": n, "embedding": v, "label": label}
        for n, (v, label) in VECTORS.items()
    ]
    for name, rows in (("documents", documents), ("embeddings", embeddings)):
        rows_with_conflicts = [
            row | dict.fromkeys(CONFLICTING_COLUMNS, "mine") for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(rows_with_conflicts), table_dir / f"{name}.parquet"
        )
    return str(table_dir)


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_dropout_segmentations_vary_and_round_trip(spark, tables):
    model = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    rows = {
        row.doc_id: row
        for row in queries.dropout_segmentations(spark, tables).collect()
    }
    decoded = {
        n: None if row.ids is None else model.decode(row.ids) for n, row in rows.items()
    }
    assert decoded == TEXTS
    assert all(row.round_trip for row in rows.values())
    assert rows[0].ids != rows[1].ids and rows[0].n_tokens > len(model.encode(BODY))


def test_neighbours_are_exact_for_duplicates_and_have_high_recall(spark, tables):
    actual = defaultdict(list)
    for row in queries.embedding_neighbours(spark, tables).collect():
        actual[row.query_id].append(row.vec_id)
        assert row["rank"] == len(actual[row.query_id])
        assert row.score == pytest.approx(
            math.dist(VALID_VECTORS[row.query_id], VALID_VECTORS[row.vec_id])
        )

    def find_exact_neighbours(query_id: int) -> list[int]:
        candidates = VALID_VECTORS.keys() - {query_id}
        return sorted(
            candidates,
            key=lambda n: (math.dist(VALID_VECTORS[query_id], VALID_VECTORS[n]), n),
        )[:10]

    expected = {n: find_exact_neighbours(n) for n in VALID_VECTORS if n % 100 == 0}
    assert actual.keys() == expected.keys()
    assert all(
        actual[duplicate_id] == expected[duplicate_id] for duplicate_id in (0, 300, 600)
    )
    assert np.mean([len({*actual[n]} & {*expected[n]}) for n in expected]) >= 9


def test_duplicate_vectors_are_pruned_before_shuffle(spark):
    rows = [(n, [1.0, 2.0]) for n in range(1_000)] + [(1_000, [2.0, 1.0])]
    deduped_df = deduplicate_vectors(
        make_dataframe(spark, rows, "id long, vector array<double>"), k=2
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial",
        get_physical_plan(deduped_df),
        re.DOTALL,
    )
    assert sorted(row.id for row in deduped_df.collect()) == [0, 1, 2, 1_000]


def test_embedding_groups_match_brute_force(spark, tables):
    unit_vectors = {
        n: vector / np.linalg.norm(vector) for n, vector in VALID_VECTORS.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if VECTORS[a][1] == VECTORS[b][1] and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = np.bincount(np.ravel(edges), minlength=max(VECTORS) + 1)
    components = reference_connected_components(VECTORS, edges)
    expected = [(n, degrees[n], components[n], components[n] == n) for n in VECTORS]
    assert sorted(queries.embedding_duplicates(spark, tables).collect()) == expected


def test_simhash_groups_match_brute_force(spark, tables):
    hashes = {n: reference_simhash(text) for n, text in TEXTS.items()}
    edges = [
        (a, b)
        for a, b in combinations(TEXTS, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    components = reference_connected_components(TEXTS, edges)
    assert [components[n] for n in (2, 7, 9)] == [0, 5, 8]
    expected = [(n, f"{hashes[n]:016x}", components[n]) for n in TEXTS]
    assert sorted(queries.simhash_duplicates(spark, tables).collect()) == expected


def test_removes_only_duplicate_lines(spark, tables):
    rows = queries.deduplicated_lines(spark, tables).collect()
    changed_texts = {1: "", 2: "", 4: f"{generate_text(3, 30)}\n"}
    assert {row.doc_id: row.text for row in rows} == TEXTS | changed_texts
    assert {row.doc_id: row.n_near_removed for row in rows if row.n_removed} == {
        1: 0,
        2: 1,
        4: 1,
    }


def test_packed_chunks_cover_every_token_once_without_gaps(spark, tables):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    )
    encoded = tokenizer.encode_batch(
        [t or "" for t in TEXTS.values()], add_special_tokens=False
    )
    ids = {n: [*encoding.ids, 1] for n, encoding in zip(TEXTS, encoded)}
    chunks = queries.packed_pieces(spark, tables).collect()

    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *token_ids)
        )
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {n: len(token_ids) for n, token_ids in ids.items()}
    assert max(sequence_lengths.values()) == 2_048
