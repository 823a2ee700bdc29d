"""Test tokenization against the `tokenizers` library and check harmonic bin packing invariants."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendwatch.llm.packing import PackingConfig, Chunk, pack_documents, unpack_sequences
from lendwatch.llm.queries import BYTE_TOKENIZER_FILE, get_tokenizer_path
from lendwatch.llm.tokenizing import BatchEncoder
from tests.llm.builders import make_documents, get_physical_plan, generate_text

FRAGMENTS = [
    *"aZ1 \n\t.,'é× \u0085　日🙂\x1f",
    "'s",
    "'ll",
    "  ",
    "\r\n",
    "<|endoftext|>",
]


def unpack_token_ids(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = BatchEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert encoder.by_word == (name == BYTE_TOKENIZER_FILE)

    @settings(max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            unpack_token_ids(tokens)
            for tokens in encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize(("max_waste", "most_padding"), [(0.01, 0.015), (1.0, 0.25)])
def test_size_class_k_sequence_contains_k_chunks_of_that_class(max_waste, most_padding):
    config = PackingConfig(max_waste=max_waste)
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(6, 1.2)) + 1 for _ in range(3_000)] + [
        1,
        2_048,
        2_049,
    ]
    chunks = [
        Chunk(n, size, *span, b"")
        for n, size in enumerate(sizes)
        for span in config.cut(size)
    ]
    sequences = list(config.fill(chunks))

    assert (
        sorted(chunk for _, sequence_chunks in sequences for chunk in sequence_chunks)
        == chunks
    )
    for size_class, sequence_chunks in sequences:
        assert sum(chunk.length for chunk in sequence_chunks) <= 2_048
        if size_class:
            assert [2_048 // chunk.length for chunk in sequence_chunks] == [
                size_class
            ] * size_class
    assert sum(size_class is None for size_class, _ in sequences) < 50
    assert 1 - sum(sizes) / (2_048 * len(sequences)) < most_padding
    assert max_waste < 1 or len(chunks) == sum(-(-size // 2_048) for size in sizes)


def test_pack_unpack_round_trip(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER_FILE)
    texts = [
        None,
        "",
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(1, 80)),
    ]
    sequences = pack_documents(
        make_documents(spark, enumerate(texts)), path, PackingConfig(capacity=100)
    )
    assert "Exchange" not in get_physical_plan(sequences)

    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        ends = np.cumsum([chunk.length for chunk in row.pieces]).tolist()
        assert [chunk.offset for chunk in row.pieces] + [row.n_tokens] == [0, *ends]
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert unpack_token_ids(row.tokens)[row.n_tokens :] == [0] * padding

    reconstructed = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for chunk in sorted(
        unpack_sequences(sequences).collect(), key=lambda chunk: chunk.start
    ):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += unpack_token_ids(chunk.tokens)
    assert reconstructed == {
        n: tokenizer.encode(text or "").ids + [1] for n, text in enumerate(texts)
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER_FILE)
    chunks = unpack_sequences(
        pack_documents(make_documents(spark, [(1, "a"), (1, "a"), (None, None)]), path)
    )
    actual = Counter((row.doc_id, row.doc_tokens) for row in chunks.collect())
    assert actual == {(1, 2): 2, (None, 1): 1}
    assert pack_documents(make_documents(spark, []), path).collect() == []
