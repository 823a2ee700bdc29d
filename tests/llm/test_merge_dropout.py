"""Test BPE merge dropout against the SentencePiece library and check encode/decode round trips."""

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from lendwatch.llm import merge_dropout
from lendwatch.llm.merge_dropout import SentencePieceModel, decode, encode
from lendwatch.llm.queries import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from tests.llm.builders import (
    make_documents,
    make_dataframe,
    get_physical_plan,
    generate_text,
)

TEXTS = [
    "",
    " ",
    "  Two leading spaces,\ta tab\r\nand 2024 digits.   ",
    "naïve ﬁsh 日本語のテキスト 🙂 \x00 <s> </s> <0x41>",
    "a" * 301,
    " " * 150 + "indented",
    "internationalization" * 30,
    generate_text(1, 40_000),
]


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


def collect_token_ids(docs, model, **options) -> list:
    encoded_df = docs.select(
        "doc_id", encode(col("text"), col("doc_id"), model, **options)
    )
    return [ids for _, ids in sorted(encoded_df.collect())]


def test_token_ids_match_sentencepiece_without_dropout(spark, model, library):
    assert collect_token_ids(
        make_documents(spark, enumerate(TEXTS)), model, dropout=0
    ) == library.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip(spark, model, library, dropout):
    texts = [*TEXTS, "a literal ▁ mark▁", None]
    docs = make_documents(spark, [(None, text) for text in texts])
    encoded_df = docs.withColumn(
        "ids", encode(col("text"), col("doc_id"), model, dropout)
    )
    rows = encoded_df.select("ids", decode(col("ids"), model).alias("again")).collect()
    assert [row.again for row in rows] == texts
    assert [library.decode(row.ids) for row in rows[1:-1]] == texts[1:-1]
    assert (rows[0].ids, rows[-1].ids) == ([], None)


def test_segmentations_depend_on_seed_and_key_but_not_partitioning(spark, model):
    docs = make_documents(
        spark, [(doc_id, generate_text(2, 200)) for doc_id in (1, 1, 2)]
    )
    baseline = collect_token_ids(docs, model, seed=1)
    assert baseline[0] == baseline[1] != baseline[2]
    assert collect_token_ids(docs.repartition(3), model, seed=1) == baseline
    assert collect_token_ids(docs, model, seed=2)[0] != baseline[0]


def test_merges_are_skipped_at_dropout_rate(spark, model):
    (ids,) = collect_token_ids(
        make_documents(spark, [(0, " ".join(["a"] * 5_000))]), model, dropout=0.3
    )
    assert (len(ids) - 5_000) / 5_000 == pytest.approx(0.3, abs=0.03)


def test_heap_and_linear_scan_skip_same_merges(spark, model, monkeypatch):
    docs = make_documents(spark, enumerate([*TEXTS[:-1], generate_text(3, 500)]))
    monkeypatch.setattr(merge_dropout, "LONGEST_SCANNED_RUN", 10_000)
    linear_scan_ids = collect_token_ids(docs, model, dropout=0.3)
    monkeypatch.setattr(merge_dropout, "LONGEST_SCANNED_RUN", 0)
    assert collect_token_ids(docs, model, dropout=0.3) == linear_scan_ids


def test_decode_skips_control_and_invalid_ids_and_replaces_invalid_utf8(
    spark, model, library
):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xE2>")
    df = make_dataframe(
        spark,
        [([1, *hello_ids, None, -5, 10**6, 2],), ([lead_byte_id],)],
        "ids array<int>",
    )
    assert [text for text, in df.select(decode(col("ids"), model)).collect()] == [
        "hello",
        "�",
    ]


def test_encode_handles_blank_input_and_does_not_shuffle(spark, model):
    assert collect_token_ids(make_documents(spark, []), model) == []
    blank_df = make_documents(spark, [(0, None), (1, "")])
    assert collect_token_ids(blank_df, model) == [None, []]
    assert "Exchange" not in get_physical_plan(
        blank_df.select(encode(col("text"), col("doc_id"), model))
    )
