"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels, taken from annotated spans when available and otherwise inferred
from document-level labels. Training uses a bounded sample; scoring covers every word of every text
in a single pass without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    greatest,
    lit,
    log,
    make_valid_utf8,
    sequence,
    size,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from lendwatch.functions.names import column
from lendwatch.llm.arrays import sizes_to_offsets, list_array, string_array
from lendwatch.llm.columns import with_struct_fields
from lendwatch.llm.crf import Tagger, minimise_lbfgs
from lendwatch.llm.texts import find_true_runs, newline_terminated_bytes, make_text_udf
from lendwatch.sources.scratch import Stage, staging

WINDOW_WORDS = 16
STEM_LENGTHS = (3, 4, 5, 6)

# A cue is redundant if more than this fraction of its documents have the same strongest word.
EXPLAINED_SHARE = 0.8

# Fallback count, density and intercept weights for when the labels are insufficient to calibrate.
# With these, a single toxic word makes a document toxic.
DEFAULT_CALIBRATION = (12.0, 0.0, -5.0)

_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_SPANS_TYPE = "array<struct<start: long, end: long, probability: double>>"


@dataclass(frozen=True)
class ToxicityFitConfig:
    """Training settings for the toxicity model.

    Up to `documents_per_class` documents per class (toxic and clean) are sampled by hash, and their
    full texts are split into 16-word windows. The optimiser receives up to `windows_per_class`
    windows with a toxic word, and as many without. Without span annotations, a word can be tagged
    as toxic only if it is at least `min_lift` times as common in toxic documents as in clean ones.
    """

    documents_per_class: int = 5_000
    windows_per_class: int = 15_000
    min_lift: float = 10.0
    penalty: float = 0.05
    iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map its marginals to a document score."""

    tagger: Tagger
    calibration: tuple[float, ...] = DEFAULT_CALIBRATION


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    settings: ToxicityFitConfig = ToxicityFitConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents that `labels_df` marks as `toxic` (1) or clean (0).

    If `labels_df` has `spans`, a list of `start` and `end` character offsets, words overlapping a
    span are tagged as toxic. Rows with a null id or label are ignored, duplicate rows count once,
    and a document with conflicting labels is treated as toxic. If the training data has no toxic
    tokens, the model classifies every text as clean.
    """
    has_spans = "spans" in labels_df.columns
    spans = col("spans") if has_spans else lit(None).cast(_SPANS_TYPE)
    doc_labels_df = (
        labels_df.select(column(id_column), col("toxic").cast("boolean"), spans)
        .toDF("id", "toxic", "spans")
        .dropna(subset=["id", "toxic"])
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"), F.max("spans").alias("spans"))
    )
    with staging(docs.sparkSession) as stage:
        doc_labels_df = stage(doc_labels_df)
        sampled_labels_df = broadcast(
            _sample_per_class(doc_labels_df, settings.documents_per_class)
        )
        texts_df = docs.select(column(id_column), make_valid_utf8(column(text_column)))
        labelled_df = texts_df.toDF("id", "text").join(sampled_labels_df, "id")
        sample_df = stage(
            labelled_df.withColumn("id", xxhash64("id", "text")).distinct()
        )
        tokens_df = (
            _tags_from_spans(sample_df)
            if has_spans
            else _infer_tags(sample_df, settings, stage)
        )
        tagger = _fit_tagger(tokens_df, settings, stage)
        if not len(tagger.values[0]):
            return ToxicityModel(tagger)
        return _calibrate(
            tagger, sample_df, dict(doc_labels_df.groupBy("toxic").count().collect())
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add the `predict_toxicity` fields as columns, replacing any columns with the same names."""
    return with_struct_fields(docs, predict_toxicity(column(text_column), model))


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of `score`, `n_words`, `toxic_words` and `spans` for the full text.

    `toxic_words` is the sum of the per-word marginal probabilities. `score` ranges from 0 to 1 and
    increases with that sum and its ratio to the word count. `spans` are runs of words with a
    marginal of at least 0.5, each with `start` and `end` character offsets and its maximum
    `probability`.

    A text that is null, empty or has no words scores 0 and has no spans. The result depends only on
    the text, so duplicate rows get the same score and other columns have no effect.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words, text_bounds, starts, ends = _split_words(texts)
        marginals = model.tagger.marginals(words, text_bounds)
        n_words = np.diff(text_bounds)
        row_indices = np.repeat(np.arange(len(texts)), n_words)
        toxic_words = np.bincount(row_indices, marginals, len(texts)).astype(np.float64)
        scores = _sigmoid(
            _calibration_features(toxic_words, n_words) @ model.calibration
        ) * (n_words > 0)

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        run_starts = np.flatnonzero(
            np.diff(toxic_indices + row_indices[toxic_indices], prepend=-2) > 1
        )
        first_indices = toxic_indices[run_starts]
        last_indices = np.maximum.reduceat(toxic_indices, run_starts)
        spans = pa.StructArray.from_arrays(
            [
                starts[first_indices],
                ends[last_indices],
                np.maximum.reduceat(marginals[toxic_indices], run_starts),
            ],
            ["start", "end", "probability"],
        )
        return pa.StructArray.from_arrays(
            [
                scores,
                n_words,
                toxic_words,
                list_array(spans, np.searchsorted(first_indices, text_bounds)),
            ],
            ["score", "n_words", "toxic_words", "spans"],
        )

    return_type = f"score double, n_words long, toxic_words double, spans {_SPANS_TYPE}"
    return make_text_udf(lambda: score_batch, return_type)(make_valid_utf8(text))


def _split_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased words, each text's word index bounds, and the words' character offsets."""
    data, offsets = newline_terminated_bytes(pc.utf8_lower(texts))
    is_word_byte = np.frombuffer(bytearray(data).translate(_WORD_BYTE_TABLE), bool)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    # Treat Latin-1 (C2), general (E2 80, E2 81) and CJK (E3 80) punctuation as separators.
    prefixes = (
        data[non_ascii_indices].astype(np.int32) << 8 | data[non_ascii_indices + 1]
    )
    is_word_byte[non_ascii_indices[prefixes >> 8 == 0xC2, None] + np.arange(2)] = False
    is_word_byte[
        non_ascii_indices[np.isin(prefixes, (0xE280, 0xE281, 0xE380)), None]
        + np.arange(3)
    ] = False
    starts, ends = find_true_runs(is_word_byte)
    words = string_array(data[is_word_byte], sizes_to_offsets(ends - starts))
    text_bounds = np.searchsorted(starts, offsets)
    continuation_indices = non_ascii_indices[data[non_ascii_indices] < 0xC0]
    starts, ends, offsets = (
        positions - np.searchsorted(continuation_indices, positions)
        for positions in (starts, ends, offsets)
    )
    text_starts = np.repeat(offsets[:-1], np.diff(text_bounds))
    return words, text_bounds, starts - text_starts, ends - text_starts


def _sample_per_class(df: DataFrame, max_per_class: int) -> DataFrame:
    """Take a stratified sample of the toxic and clean rows with the smallest id hashes.

    Rows are prefiltered by a hash threshold so the input to the final task stays bounded.
    """
    class_counts = dict(df.groupBy("toxic").count().collect())
    normalized_hash = xxhash64("id") / 2.0**64 + 0.5

    def sample_class(is_toxic: bool) -> DataFrame:
        hash_threshold = (2 * max_per_class + 100) / class_counts.get(is_toxic, 1)
        candidates_df = df.filter(
            (col("toxic") == is_toxic) & (normalized_hash <= hash_threshold)
        )
        return candidates_df.orderBy(normalized_hash).limit(max_per_class)

    return sample_class(True).union(sample_class(False))


def _tokenize(sample_df: DataFrame) -> DataFrame:
    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words, text_bounds, starts, ends = _split_words(texts)
        list_arrays = [
            list_array(values, text_bounds)
            for values in (words.cast(pa.string()), starts, ends)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["words", "starts", "ends"])

    return_type = "words array<string>, starts array<long>, ends array<long>"
    return with_struct_fields(
        sample_df, make_text_udf(lambda: tokenize_batch, return_type)(col("text"))
    )


def _tags_from_spans(sample_df: DataFrame) -> DataFrame:
    """Return `words` and `tags`, tagging the words that overlap an annotated span."""

    def overlaps_span(start: Column, end: Column) -> Column:
        has_overlap = exists(
            "spans", lambda span: (span["start"] < end) & (start < span["end"])
        )
        return coalesce(has_overlap, lit(False))

    return _tokenize(sample_df).select(
        "words", zip_with("starts", "ends", overlaps_span).alias("tags")
    )


def _infer_tags(
    sample_df: DataFrame, settings: ToxicityFitConfig, stage: Stage
) -> DataFrame:
    """Return `words` and `tags`, inferring the tags from document-level labels.

    A cue is a word or stem that is significantly more common in toxic documents. Every rare word
    in a heavily duplicated toxic text also meets that test. A cue is therefore kept only if it is
    the strongest in some toxic document, or does not consistently co-occur with one stronger word.
    """
    tokens_df = stage(_tokenize(sample_df).select("id", "toxic", "words"))
    doc_words_df = tokens_df.select(
        "id", "toxic", explode(array_distinct("words")).alias("word")
    )
    doc_freq_df = doc_words_df.groupBy("word").agg(
        count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias("in_clean")
    )
    cues_df = _find_strongest_cues(stage(doc_freq_df), settings.min_lift)
    candidates_df = stage(doc_words_df.filter("toxic").join(cues_df, "word"))
    strength_window = Window.partitionBy("id").orderBy(desc("strength"), "word")
    cooccurrence_df = (
        candidates_df.withColumn("leader", first("word").over(strength_window))
        .groupBy("cue", "leader")
        .agg(
            count("*").alias("n"), bool_or(col("word") == col("leader")).alias("leads")
        )
    )
    is_independent = bool_or("leads") | (F.max("n") <= EXPLAINED_SHARE * F.sum("n"))
    selected_cues_df = (
        cooccurrence_df.groupBy("cue")
        .agg(is_independent.alias("independent"))
        .filter("independent")
    )
    toxic_words_by_doc = candidates_df.join(broadcast(selected_cues_df), "cue").groupBy(
        "id"
    )
    tags = transform(
        "words", lambda word: array_contains("blamed", word).eqNullSafe(True)
    )
    joined_df = tokens_df.join(
        toxic_words_by_doc.agg(collect_set("word").alias("blamed")), "id", "left"
    )
    return joined_df.select("words", tags.alias("tags"))


def _find_strongest_cues(doc_freq_df: DataFrame, min_lift: float) -> DataFrame:
    """For each `word` with cues, return the best `cue` and its log-likelihood ratio as `strength`."""
    totals_df = doc_freq_df.agg(
        F.sum("in_toxic"), F.sum("in_clean"), count("*")
    ).fillna(0)
    toxic_total, clean_total, vocab_size = totals_df.first()
    base_rate = (toxic_total + 0.5) / (toxic_total + clean_total + 1)
    word = col("word")
    stems = (concat(substring(word, 1, length), lit("*")) for length in STEM_LENGTHS)
    word_cues_df = doc_freq_df.withColumn(
        "cue", explode(array_distinct(array(word, *stems)))
    )
    toxic_count = F.sum("in_toxic")
    clean_count = F.sum("in_clean") + 0.5
    toxic_rate = toxic_count / (toxic_count + clean_count)
    log_likelihood_ratio = toxic_count * log(
        toxic_rate / base_rate
    ) + clean_count * log((1 - toxic_rate) / (1 - base_rate))
    lift = toxic_count / clean_count * (1 - base_rate) / base_rate
    cue_scores_df = word_cues_df.groupBy("cue").agg(
        log_likelihood_ratio.alias("strength"), lift.alias("lift")
    )
    # Correct for multiple comparisons: about one word would reach this threshold by chance.
    significant_cues_df = cue_scores_df.filter(
        (col("lift") >= min_lift) & (col("strength") >= math.log(vocab_size + 1))
    )
    best_cue = F.max(struct("strength", "cue")).alias("best")
    matched_df = word_cues_df.filter("in_toxic > 0").join(significant_cues_df, "cue")
    return matched_df.groupBy("word").agg(best_cue).select("word", "best.*")


def _fit_tagger(
    tokens_df: DataFrame, settings: ToxicityFitConfig, stage: Stage
) -> Tagger:
    window_starts = sequence(lit(1), greatest(size("words"), lit(1)), lit(WINDOW_WORDS))
    windows_df = tokens_df.withColumn("start", explode(window_starts)).select(
        *(
            F.slice(name, col("start"), WINDOW_WORDS).alias(name)
            for name in ("words", "tags")
        )
    )
    labelled_df = windows_df.withColumns(
        {"id": xxhash64("words", "tags"), "toxic": array_max("tags")}
    )
    train_table = (
        _sample_per_class(stage(labelled_df.distinct()), settings.windows_per_class)
        .toArrow()
        .sort_by("id")
    )
    words, tags = (train_table[name].combine_chunks() for name in ("words", "tags"))
    return Tagger.fit(words, tags, settings.penalty, settings.iterations)


def _calibrate(
    tagger: Tagger, sample_df: DataFrame, class_counts: dict[bool, int]
) -> ToxicityModel:
    """Calibrate the score on the sample, reweighting classes to match the full label distribution."""
    scored_df = score_toxicity(sample_df, ToxicityModel(tagger))
    scored_table = (
        scored_df.select("toxic", "toxic_words", "n_words")
        .toArrow()
        .sort_by("toxic_words")
    )
    is_toxic, toxic_words, n_words = (
        values.to_numpy() for values in scored_table.columns
    )
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(tagger)
    sample_weights = np.where(
        is_toxic,
        class_counts[True] / is_toxic.sum(),
        class_counts[False] / np.sum(~is_toxic),
    )
    features = _calibration_features(toxic_words, n_words)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
        gradient = (sample_weights * (_sigmoid(log_odds) - is_toxic)) @ features
        return log_loss + weights @ weights / 2, gradient + weights

    weights = minimise_lbfgs(
        compute_loss_and_gradient,
        np.zeros(3),
        np.full(3, sample_weights.sum()),
        iterations=100,
    )
    return ToxicityModel(tagger, tuple(weights.tolist()))


def _calibration_features(toxic_words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: log1p of the toxic word count and percentage, plus an intercept."""
    toxic_percent = 100 * toxic_words / np.maximum(n_words, 1)
    return np.column_stack(
        (np.log1p(toxic_words), np.log1p(toxic_percent), np.ones(len(toxic_percent)))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
