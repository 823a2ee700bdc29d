"""Predefined corpus jobs, each applying one operator to a full table with standard settings.

Each job takes a session and a directory with the Parquet tables `documents`, `labels` and
`embeddings`. Tokenizer files are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    crc32,
    flatten,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
)

from lendwatch.frames import repartition_to_cores
from lendwatch.llm import merge_dropout
from lendwatch.llm.embedding_dedup import find_near_duplicate_vectors
from lendwatch.llm.licenses import scan_licenses
from lendwatch.llm.line_dedup import dedup_lines
from lendwatch.llm.neighbours import find_nearest_neighbours
from lendwatch.llm.packing import pack_documents, unpack_sequences
from lendwatch.llm.sharding import assign_shards, shard_for_key
from lendwatch.llm.simhash import simhash_groups
from lendwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16

# Notices that the licence report counts separately, in addition to reporting all findings.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def dropout_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with a BPE dropout of 0.1 and check that the ids decode to its text."""
    model = merge_dropout.SentencePieceModel(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    text, ids = col("text"), col("ids")
    docs = repartition_to_cores(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.withColumn(
        "ids", merge_dropout.encode(text, col("doc_id"), model)
    ).select(
        "doc_id",
        "ids",
        array_size(ids).alias("n_tokens"),
        merge_dropout.decode(ids, model).eqNullSafe(text).alias("round_trip"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = _table(spark, data_dir, "embeddings")
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 100 == 0)
    )
    return neighbours_df.withColumnRenamed("distance", "score").orderBy(
        "query_id", "rank"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        _table(spark, data_dir, "embeddings"), 0.93, within=["label"]
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence families, with their restrictiveness as `score`."""

    def format_families(findings: Column) -> Column:
        return array_join(
            sort_array(array_distinct(flatten(findings["families"]))), ","
        )

    scanned_df = scan_licenses(_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        format_families(base_findings).alias("base_labels"),
        format_families(col("findings")).alias("labels"),
        coalesce("restriction", lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and spans, excluding held-out labels from training."""
    docs = repartition_to_cores(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents by three-word shingles and group them at a Hamming distance of 2."""
    docs = repartition_to_cores(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_groups(docs).withColumn("fingerprint", hex_fingerprint)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within an edit distance of 2 of an earlier line."""
    removed_lines = col("removed_lines")
    return dedup_lines(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines",
        size(removed_lines).alias("n_removed"),
        size(F.filter(removed_lines, lambda line: line["edits"] > 0)).alias(
            "n_near_removed"
        ),
        removed_lines,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    docs = _table(spark, data_dir, "documents")
    sequences_df = pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    )
    return unpack_with_checksums(sequences_df).drop("tokens")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 equal shards, and its shard among 41."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = _table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(col("doc_id"), NUM_SHARDS + 1)
    return assign_shards(records_df, NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% holdout set."""
    train_labels_df = (
        _table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", "toxic")
    )
    return fit_toxicity(_table(spark, data_dir, "documents"), train_labels_df)


def unpack_with_checksums(sequences_df: DataFrame) -> DataFrame:
    """Unpack sequences into document chunks, each with its tokens and their CRC32 checksum."""
    checksum = crc32("tokens").alias("ids_crc32")
    return unpack_sequences(sequences_df).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
