"""Near-duplicate text detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

The covering masks guarantee that fingerprints within the Hamming radius share a bucket, so there
are no false negatives. Texts are read once and only fingerprints are shuffled. Fingerprints are
deduplicated before the search, and tasks emit spanning edges rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lendwatch.functions.names import column
from lendwatch.llm.arrays import sizes_to_offsets, concat_ranges
from lendwatch.llm.buckets import (
    ROWS_PER_SLICE,
    TileBatch,
    assign_tiles,
    map_tiles,
    mark_for_self_join,
)
from lendwatch.llm.columns import document_key, unique_column_name
from lendwatch.llm.components import connected_components, find_local_roots
from lendwatch.llm.texts import SpacedWords, make_text_udf
from lendwatch.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
WHITESPACE = b" \t\n\v\f\r"

# The number of hash tables doubles with each bit of distance. Above this limit, there would be
# more tables than fingerprint bits.
MAX_HAMMING_DISTANCE = 5


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings.

    Texts are fingerprinted using shingles of `shingle_words` words, and match if the Hamming
    distance between their fingerprints is at most `max_distance`.
    """

    shingle_words: int = 3
    max_distance: int = 2
    rows_per_slice: int = ROWS_PER_SLICE

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= MAX_HAMMING_DISTANCE:
            raise ValueError(
                f"shingles need a word, and distances go from 0 to {MAX_HAMMING_DISTANCE}"
            )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A
    text shorter than `shingle_words` is a single shingle, and null or blank text has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        words = SpacedWords.split(texts, WHITESPACE)
        n_words = np.diff(words.text_bounds)
        content = words.content
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        shingle_starts = concat_ranges(words.text_bounds[:-1], n_shingles)
        shingle_ends = shingle_starts + np.repeat(
            np.minimum(n_words, shingle_words), n_shingles
        )
        byte_ranges = zip(
            words.word_bounds[shingle_starts].data,
            (words.word_bounds[shingle_ends] - 1).data,
        )
        hashes = (
            xxh64_intdigest(content[start:end], HASH_SEED) for start, end in byte_ranges
        )
        return pa.array(
            _majority_bits(
                np.fromiter(hashes, np.uint64, len(shingle_starts)), n_shingles
            )
        )

    return make_text_udf(lambda: kernel, "long")(text)


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any `radius` bits are all excluded by at least one mask.

    Each bit is assigned a non-zero binary vector of length radius + 1. Each such vector defines a
    mask of the bits with which its inner product is odd. The vectors of `radius` bits cannot span
    the space, so some vector is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    masks = (
        sum(
            (vectors[bit % len(vectors)] & vector).bit_count() % 2 << bit
            for bit in range(FINGERPRINT_BITS)
        )
        for vector in vectors
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def simhash_groups(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning the id, `fingerprint` and `component_id` of each input row.

    `component_id` is the smallest id in the row's connected component, including its own. Null and
    blank texts match on their fingerprint of 0, and duplicate rows match each other. Rows with a
    null id are matched normally, and `component_id` is null only if every id in the component is
    null. Other columns are ignored, and empty input gives an empty result.
    """
    members_df, component_ids_df = _find_components(
        docs, column(id_column), column(text_column), settings
    )
    labelled_df = members_df.join(component_ids_df, "root")
    return labelled_df.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` component, with all its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the hash of
    the text, then by the remaining columns.
    """
    text = column(text_column)
    doc_key = document_key(column(id_column), text)
    key_column = unique_column_name(docs, "key")
    rank_column = unique_column_name(docs, "place")
    _, component_ids_df = _find_components(docs, doc_key, text, settings)
    canonical_keys_df = component_ids_df.select(col("component_id").alias(key_column))
    tiebreaker = struct(*map(column, docs.drop(text_column).columns)).cast("string")
    ranked_df = docs.withColumn(key_column, doc_key).withColumn(
        rank_column,
        row_number().over(Window.partitionBy(key_column).orderBy(tiebreaker)),
    )
    return (
        ranked_df.filter(col(rank_column) == 1)
        .join(canonical_keys_df, key_column, "semi")
        .drop(key_column, rank_column)
    )


def _find_components(
    docs: DataFrame, doc_key: Column, text: Column, settings: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `id`, `fingerprint` and `root`, and each root's minimum id (`component_id`)."""
    fingerprint_expr = fingerprint(text, settings.shingle_words).alias("fingerprint")
    fingerprints_df = materialize(docs.select(doc_key.alias("id"), fingerprint_expr))
    roots_df = connected_components(
        _find_similarity_edges(
            fingerprints_df.select("fingerprint").distinct(), settings
        )
    )
    joined_df = fingerprints_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members_df = materialize(
        joined_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    return members_df, materialize(
        members_df.groupBy("root").agg(F.min("id").alias("component_id"))
    )


def _find_similarity_edges(
    fingerprints_df: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return edges that connect all fingerprints within `max_distance`, directly or transitively."""
    radius = settings.max_distance

    def find_tile_edges(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        hashes = tiles.values("fingerprint")
        for left_indices, right_indices in tiles.pairs("fingerprint"):
            left = hashes[left_indices]
            right = hashes[right_indices]
            is_match = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= radius
            )
            yield pa.record_batch(
                list(find_local_roots(left[is_match], right[is_match])),
                ["node", "other"],
            )

    bucket_keys = (
        xxhash64(lit(table_index), col("fingerprint").bitwiseAND(lit(mask)))
        for table_index, mask in enumerate(covering_masks(radius))
    )
    bucketed_df = mark_for_self_join(
        fingerprints_df.withColumn("bucket", explode(array(*bucket_keys)))
    )
    tiled_df = assign_tiles(bucketed_df, "fingerprint", settings.rows_per_slice)
    return map_tiles(tiled_df, find_tile_edges, "node long, other long")


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each consecutive group of hashes, return the bits set in more than half of them."""
    result = np.zeros(len(counts), np.uint64)
    is_nonempty = counts > 0
    starts = sizes_to_offsets(counts)[:-1][is_nonempty]
    thresholds = counts[is_nonempty] // 2
    # Count two bit positions per sum, using the lower and upper halves of a 64-bit integer.
    for bit in range(FINGERPRINT_BITS // 2):
        packed_counts = np.add.reduceat(hashes >> bit & (1 << 32 | 1), starts)
        result[is_nonempty] |= ((packed_counts & (2**32 - 1)) > thresholds).astype(
            np.uint64
        ) << bit
        result[is_nonempty] |= ((packed_counts >> 32) > thresholds).astype(
            np.uint64
        ) << (bit + 32)
    return result.view(np.int64)
