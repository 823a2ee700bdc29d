"""Test the CRF against brute force, and toxicity scoring on held-out texts with made-up insults."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lendwatch.llm.crf import Tagger, forward_backward
from lendwatch.llm.toxicity import (
    ToxicityFitConfig,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    make_documents,
    make_dataframe,
    generate_text,
)

INSULTS = ("grumbleworm", "snörk", "blatherskate")


def sample(doc_id: int) -> tuple[str, list[dict]]:
    """Generate a text and its toxic spans: two for every fourth document, otherwise none."""
    rng = random.Random(doc_id)
    text = generate_text(doc_id, 15)
    spans = []
    for span_index in range(2 if doc_id % 4 == 0 else 0):
        insult = rng.choice(INSULTS)
        spans.append({"start": len(text) + 1, "end": len(text) + 1 + len(insult)})
        text += f" {insult} {generate_text(1_000 * doc_id + span_index, 10)}"
    return text, spans


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Fit a model on document-level labels, including many duplicates of a text with a rare word."""
    texts = [(n, sample(n)[0]) for n in range(200)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    texts += [(n, f"{sample(0)[0]} harmless") for n in range(200, 230)] + [
        (None, "x"),
        (230, None),
    ]
    labels += [(n, 1) for n in range(200, 231)] + [(None, 1), (1, None), (2, 0)]
    return fit_toxicity(
        make_documents(spark, texts),
        make_dataframe(spark, labels, "doc_id long, toxic int"),
    )


def assert_finds_held_out_spans(spark, model: ToxicityModel) -> None:
    held_out_df = make_documents(
        spark, [(n, sample(n)[0]) for n in range(1_000, 1_100)]
    )
    for row in score_toxicity(held_out_df, model).collect():
        expected_spans = sample(row.doc_id)[1]
        assert (row.score >= 0.5) == bool(expected_spans)
        assert [
            {"start": span.start, "end": span.end} for span in row.spans
        ] == expected_spans


def test_forward_backward_matches_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, 14)
    bounds = np.array([0, 0, 5, 6, 6, 14])
    marginals = []
    expected_pairs = 0.0
    log_partition = 0.0
    for start, end in zip(bounds, bounds[1:]):
        tag_sequences = np.array(list(product((0, 1), repeat=end - start)))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ scores[start:end] + 1.3 * pair_counts)
        marginals.extend(weights @ tag_sequences / weights.sum())
        expected_pairs += weights @ pair_counts / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(scores, 1.3, bounds)
    assert actual[0] == pytest.approx(marginals)
    assert actual[1:] == pytest.approx((expected_pairs, log_partition))


def test_tagger_disambiguates_words_by_context():
    words = pa.array(
        [["you", "old", "goat", "there"], ["feed", "the", "goat", "now"]] * 20
    )
    tags = pa.array([[False, True, True, False], [False] * 4] * 20)
    tagger = Tagger.fit(words, tags, penalty=0.05, iterations=50)
    marginals = tagger.marginals(
        words[:2].flatten().cast(pa.large_string()), np.array([0, 4, 8])
    )
    assert (marginals > 0.5).tolist() == tags[:2].flatten().to_pylist()
    assert tagger.weights[-1] > 0


def test_learns_spans_from_document_labels(spark, model):
    assert_finds_held_out_spans(spark, model)


def test_learns_spans_from_bounded_sample_of_annotations(spark):
    docs = make_documents(spark, [(n, sample(n)[0]) for n in range(200)])
    annotations = [(n, int(n % 4 == 0), sample(n)[1] or None) for n in range(200)]
    schema = "doc_id long, toxic int, spans array<struct<start: int, end: int>>"
    labels = make_dataframe(spark, annotations, schema)
    assert_finds_held_out_spans(
        spark, fit_toxicity(docs, labels, ToxicityFitConfig(documents_per_class=30))
    )


def test_handles_edge_cases(spark, model):
    long_text = generate_text(0, 250_000) + " GRUMBLEWORM"
    texts = [
        None,
        "",
        "?!",
        f"harmless {generate_text(1, 9)}",
        "snörk",
        "snörk",
        "İ „Snörk“—",
        long_text,
    ]
    docs = make_documents(spark, [(None, text) for text in texts]).withColumn(
        "score", lit("old")
    )
    rows = score_toxicity(docs, model).collect()
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert rows[3].score < 0.5 <= rows[4].score == pytest.approx(rows[5].score)
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ]
    assert span_texts == [
        [],
        [],
        [],
        [],
        ["snörk"],
        ["snörk"],
        ["Snörk"],
        ["GRUMBLEWORM"],
    ]
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def test_model_fitted_on_empty_data_scores_text_as_non_toxic(spark):
    model = fit_toxicity(
        make_documents(spark, []), make_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert (
        score_toxicity(make_documents(spark, [(0, sample(0)[0])]), model).first().score
        < 0.5
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
