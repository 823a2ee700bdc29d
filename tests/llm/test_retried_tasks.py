"""Test that every operator returns the same rows when tasks fail midway and Spark retries them."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds

from lendwatch.llm import merge_dropout
from lendwatch.llm.embedding_dedup import find_near_duplicate_vectors
from lendwatch.llm.licenses import scan_licenses
from lendwatch.llm.line_dedup import dedup_lines
from lendwatch.llm.neighbours import find_nearest_neighbours
from lendwatch.llm.packing import pack_documents
from lendwatch.llm.queries import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from lendwatch.llm.sharding import assign_shards
from lendwatch.llm.simhash import simhash_groups
from lendwatch.llm.toxicity import fit_toxicity, score_toxicity
from lendwatch.llm.url_filter import flag_blocked_captures
from tests.llm.builders import make_dataframe, generate_text
from tests.test_retried_tasks import fail_first_task_attempt


@pytest.fixture
def corpus(spark) -> DataFrame:
    """Build a corpus with four copies of each synthetic page; every fifth has a made-up insult."""
    vectors = np.random.default_rng(0).standard_normal((100, 16)).tolist()
    rows = []
    for doc_id in range(400):
        page, toxic = doc_id % 100, int(doc_id % 5 == 0)
        text = f"{generate_text(page, 30)}{' grumbleworm' * toxic}\nUnder the MIT License, part {page}"
        rows.append(
            (
                doc_id,
                text,
                toxic,
                vectors[page],
                f"http://host{page % 7}.example/{page}",
            )
        )
    schema = "doc_id long, text string, toxic int, embedding array<double>, url string"
    return make_dataframe(spark, rows, schema)


def encoded(rows: DataFrame) -> DataFrame:
    model = merge_dropout.SentencePieceModel(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return rows.withColumn(
        "ids", merge_dropout.encode(col("text"), col("doc_id"), model)
    )


def neighbours(rows: DataFrame) -> DataFrame:
    return find_nearest_neighbours(
        rows, rows.filter("doc_id % 30 = 0"), id_column="doc_id"
    )


def judged(rows: DataFrame) -> DataFrame:
    entries = rows.filter("doc_id % 3 = 0").selectExpr(
        "'spam' AS list_name",
        "parse_url(url, 'HOST') AS pattern",
        "if(toxic = 1, 'block', 'allow') AS action",
        "timestamp_seconds(doc_id * 1000) AS effective_at",
    )
    fetched_at = timestamp_seconds(col("doc_id") * 1_000)
    return flag_blocked_captures(rows.withColumn("fetched_at", fetched_at), entries)


def vector_groups(rows: DataFrame) -> DataFrame:
    return find_near_duplicate_vectors(rows, id_column="doc_id")


def toxic_spans(rows: DataFrame) -> DataFrame:
    scored_df = score_toxicity(rows, fit_toxicity(rows, rows))
    return scored_df.select("doc_id", F.round("score", 6), "spans.start", "spans.end")


def packed(rows: DataFrame) -> DataFrame:
    return pack_documents(rows, get_tokenizer_path(BYTE_TOKENIZER_FILE))


def sharded(rows: DataFrame) -> DataFrame:
    return assign_shards(rows, 5)


OPERATORS = (
    encoded,
    neighbours,
    judged,
    vector_groups,
    scan_licenses,
    toxic_spans,
    simhash_groups,
    dedup_lines,
    packed,
    sharded,
)


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_do_not_change_results(corpus, operator):
    baseline, retried = (
        operator(rows).collect() for rows in (corpus, fail_first_task_attempt(corpus))
    )
    assert baseline and Counter(map(repr, retried)) == Counter(map(repr, baseline))
