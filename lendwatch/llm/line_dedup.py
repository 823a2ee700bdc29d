"""Corpus-wide line deduplication by exact match or bounded edit distance.

Near-duplicates are found with a partition-based similarity join (Li et al., 2011). Each line is
split into `max_edits + 1` segments, so any near-duplicate contains at least one segment unchanged
at a similar offset. Lines are indexed by length and segment, and probe the index with the
substrings that could match a segment.

The index stores only hashes, and each distinct line is indexed once. Text is fetched only for
candidate lines. Tasks emit the earliest match per line rather than all matching pairs. Skewed
buckets, such as those caused by templated lines, are re-segmented where their lines differ.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from lendwatch.frames import broadcast_if_small
from lendwatch.functions.names import column
from lendwatch.llm.arrays import sizes_to_offsets, list_array, iter_batch_slices
from lendwatch.llm.buckets import (
    ROWS_PER_SLICE,
    TileBatch,
    find_skewed_buckets,
    assign_tiles,
    map_tiles,
)
from lendwatch.llm.columns import digest, document_key, unique_column_name, with_lookup
from lendwatch.llm.edit_distance import bounded_edit_distance
from lendwatch.llm.texts import BATCH_BYTES, Kernel, make_text_udf
from lendwatch.sources.scratch import Stage, materialize, staging

# Approximate sample size per skewed bucket. The split points chosen from it do not affect recall.
SPLIT_POINT_SAMPLE_LINES = 64


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for matching duplicate lines.

    Lines of at least `min_length` characters match within `max_edits`. Shorter lines, such as
    `Chapter 1`, must match exactly because a single edit can change their meaning.
    """

    max_edits: int = 2
    min_length: int = 16
    rows_per_slice: int = ROWS_PER_SLICE

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.min_length < 1:
            raise ValueError(
                "max_edits cannot be negative, and min_length must be positive"
            )

    def substrings(self, length: int) -> list[tuple[int, int, int]]:
        """Return (index id, start, end) for each probe substring of a line of this length.

        There is one index per line length and segment number, with evenly sized segments. A line
        probes the indexes for its own length and shorter lengths. Its own segments come first.
        """
        num_segments, probes = self.max_edits + 1, []
        for indexed_length in range(
            length, max(self.min_length, length - self.max_edits) - 1, -1
        ):
            split_points = [
                indexed_length * i // num_segments for i in range(num_segments + 1)
            ]
            probes += [
                (indexed_length * num_segments + i, *span)
                for i, *span in self.shifted(split_points, length)
            ]
        return probes

    def shifted(
        self, split_points: Sequence[int], length: int
    ) -> list[tuple[int, int, int]]:
        """Return candidate (segment number, start, end) spans in a line, unshifted spans first.

        At least one unchanged segment has no more edits than segments on either side of it, so
        only a few shifts need to be checked.
        """
        length_diff, spans = length - split_points[-1], []
        for i, (start, end) in enumerate(pairwise(split_points)):
            remaining = self.max_edits - i
            for shift in range(
                max(-i, length_diff - remaining), min(i, length_diff + remaining) + 1
            ):
                if start + shift >= 0 and end + shift <= length:
                    spans.append((abs(shift), (i, start + shift, end + shift)))
        return [span for _, span in sorted(spans)]


def dedup_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that matches an earlier line in any document.

    Lines are split on line feeds and ordered by document id, then line number. The earlier line
    may itself be removed, so only the first in a chain of near-duplicates is kept. Whitespace-only
    lines are always kept.

    Returns all input rows and columns with the text cleaned. Adds or overwrites `n_lines` (the
    original line count) and `removed_lines`. Each removal records its zero-based `line` number,
    the `source_id` and `source_line` of its earliest match, and the edit distance as `edits`.

    Null text stays null and has zero lines; empty text stays empty. Rows with the same id and text
    are treated as one document and get the same result. Null ids sort last, and different texts
    with the same id are ordered by hash. Empty input returns an empty result.
    """
    text = column(text_column)
    doc_key = document_key(column(id_column), text)
    removals_df = _find_lines_to_remove(
        docs.select(doc_key.alias("key"), text.alias("text")), matching
    )
    empty_array = array().cast(removals_df.schema["removed"].dataType)

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            text_column: _remove_lines(text, match["removed"]),
            "n_lines": coalesce(array_size(split(text, "\n")), lit(0)),
            "removed_lines": coalesce(match["removed"], empty_array),
        }

    return with_lookup(docs, doc_key, removals_df, build_output_columns)


def drop_duplicate_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines like `dedup_lines`, without adding columns.

    A row is dropped if it had lines removed and its remaining text is empty or only whitespace.
    """
    text = column(text_column)
    unchanged_column = unique_column_name(docs, "intact")
    doc_key = document_key(column(id_column), text)
    removals_df = _find_lines_to_remove(
        docs.select(doc_key.alias("key"), text.alias("text")), matching
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            text_column: _remove_lines(text, match["removed"]),
            unchanged_column: match.isNull(),
        }

    cleaned_df = with_lookup(docs, doc_key, removals_df, build_output_columns)
    return cleaned_df.filter(col(unchanged_column) | text.rlike(r"\S")).drop(
        unchanged_column
    )


def _find_lines_to_remove(texts_df: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each affected document's `key` with its duplicate lines in a `removed` array."""
    lines_df = (
        texts_df.select("key", posexplode(split("text", "\n")).alias("line", "content"))
        .filter(col("content").rlike(r"\S"))
        .select(struct("key", "line").alias("place"), "content")
        .withColumn("digest", digest(col("content")))
    )
    with staging(texts_df.sparkSession) as stage:
        hashed_df = stage(
            lines_df.select("place", "digest", _bucket_keys(matching).alias("buckets"))
        )
        distinct_df = stage(
            hashed_df.groupBy("digest")
            .agg(
                F.min(struct("place", "buckets")).alias("first"),
                count("*").alias("copies"),
            )
            .select(
                "digest",
                "first.*",
                "copies",
                monotonically_increasing_id().alias("item"),
            )
        )
        near_duplicates_df = _find_earliest_matches(
            distinct_df, texts_df, matching, stage
        )
        sources_df = stage(
            distinct_df.join(near_duplicates_df, "item", "left")
            .filter("copies > 1 OR source IS NOT NULL")
            .select("digest", coalesce("source", "place").alias("source"), "edits")
        )
        removal = struct(
            col("place.line"),
            col("source.key.id").alias("source_id"),
            col("source.line").alias("source_line"),
            coalesce("edits", lit(0)).alias("edits"),
        )
        duplicates_by_doc = (
            hashed_df.join(sources_df, "digest")
            .filter("place != source")
            .groupBy("place.key")
        )
        return materialize(
            duplicates_by_doc.agg(sort_array(collect_set(removal)).alias("removed"))
        )


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed["line"]
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Pass the split text through transform so it is split once rather than once per line.
    cleaned_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(removed.isNull(), text).otherwise(cleaned_text)


def _bucket_keys(matching: LineMatchConfig) -> Column:
    """Hash each of a line's probe `substrings`, using its index id as the seed."""

    def make_kernel() -> Kernel:
        substrings = lru_cache(maxsize=4_096)(matching.substrings)

        def kernel(contents: pa.Array) -> pa.Array:
            lines = contents.to_pylist()
            hashes = [
                xxh3_64_intdigest(line[start:end].encode(), index_id)
                for line in lines
                for index_id, start, end in substrings(len(line))
            ]
            offsets = sizes_to_offsets([len(substrings(len(line))) for line in lines])
            return list_array(np.array(hashes, np.uint64).view(np.int64), offsets)

        return kernel

    return make_text_udf(make_kernel, "array<long>")(make_valid_utf8("content"))


def _find_earliest_matches(
    distinct_df: DataFrame, texts_df: DataFrame, matching: LineMatchConfig, stage: Stage
) -> DataFrame:
    """Return each near-duplicate `item` with the `source` and `edits` of its earliest match."""
    entries_df = _entries(distinct_df.withColumn("indexed", lit(True)), matching)
    skewed_buckets_df = find_skewed_buckets(entries_df, "item", matching.rows_per_slice)
    has_skew = not skewed_buckets_df.isEmpty()
    non_skewed_df = (
        entries_df.join(skewed_buckets_df, "bucket", "anti") if has_skew else entries_df
    )
    colliding_df = _filter_colliding_entries(
        non_skewed_df.withColumnRenamed("bucket", "tile")
    )
    if has_skew:
        skewed_entries_df = entries_df.join(skewed_buckets_df, "bucket", "semi")
        colliding_df = colliding_df.unionByName(
            skewed_entries_df.withColumnRenamed("bucket", "tile")
        )
    candidates_df = stage(
        colliding_df.join(distinct_df.select("item", "place"), "item")
    )
    contents_df = stage(_fetch_line_contents(candidates_df, texts_df))
    tiled_df = candidates_df.drop("place")
    if has_skew:
        tiled_df = _split_skewed_buckets(
            tiled_df, skewed_buckets_df, contents_df, matching, stage
        )

    max_edits = matching.max_edits
    location_type = distinct_df.schema["place"].dataType.simpleString()
    matches_df = map_tiles(
        tiled_df.join(contents_df, "item"),
        lambda tiles: [_verify_candidates(tiles, max_edits)],
        f"item long, source {location_type}, edits int",
    )
    earliest_df = matches_df.groupBy("item").agg(
        F.min(struct("source", "edits")).alias("match")
    )
    return earliest_df.select("item", "match.*")


def _entries(lines_df: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Explode `buckets` into probe entries, indexing only an indexed line's own segments."""
    is_segment = col("indexed") & (col("number") <= matching.max_edits)
    exploded_df = lines_df.select(
        "item", "indexed", posexplode("buckets").alias("number", "bucket")
    )
    return exploded_df.select(
        "item", "bucket", lit(True).alias("probing"), is_segment.alias("indexed")
    )


def _filter_colliding_entries(tiled_df: DataFrame) -> DataFrame:
    """Keep entries that collide with another entry in the same tile."""

    def select_collisions(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        yield tiles.rows.select(["item", "tile", "probing", "indexed"]).take(
            tiles.accompanied()
        )

    return map_tiles(
        tiled_df,
        select_collisions,
        "item long, tile long, probing boolean, indexed boolean",
    )


def _fetch_line_contents(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return the `place` and `content` of each candidate `item`."""
    requested_lines = collect_set(struct("item", "place")).alias("asked")
    return (
        texts_df.join(candidates_df.groupBy("place.key").agg(requested_lines), "key")
        .select(split(make_valid_utf8("text"), "\n").alias("lines"), "asked")
        .select("lines", inline("asked"))
        .select("item", "place", col("lines")[col("place.line")].alias("content"))
        .distinct()
    )


def _split_skewed_buckets(
    tiled_df: DataFrame,
    skewed_buckets_df: DataFrame,
    contents_df: DataFrame,
    matching: LineMatchConfig,
    stage: Stage,
) -> DataFrame:
    """Replace each skewed bucket's entries with those of a second segment join within the bucket."""

    def rehash(
        lines: pa.Array, split_points_per_line: pa.Array, buckets: pa.Array
    ) -> pa.Array:
        hashes = []
        sizes = []
        seeds = buckets.to_numpy().view(np.uint64).tolist()
        for line, split_points, seed in zip(
            lines.to_pylist(), split_points_per_line.to_pylist(), seeds
        ):
            spans = matching.shifted(split_points, len(line))
            hashes += [
                xxh3_64_intdigest(f"{i} {line[start:end]}".encode(), seed)
                for i, start, end in spans
            ]
            sizes.append(len(spans))
        return list_array(
            np.array(hashes, np.uint64).view(np.int64), sizes_to_offsets(sizes)
        )

    @arrow_udf("array<long>")
    def choose_split_points(samples: pa.Array) -> pa.Array:
        split_points = [
            _balanced_split_points(lines.as_py(), matching.max_edits + 1)
            for lines in samples
        ]
        return pa.array(split_points, pa.list_(pa.int64()))

    entries_df = tiled_df.withColumnRenamed("tile", "bucket")
    lines_df = entries_df.join(skewed_buckets_df, "bucket").join(contents_df, "item")
    sample_interval = ceil(
        col("indexed_slices") * (matching.rows_per_slice / SPLIT_POINT_SAMPLE_LINES)
    )
    sampled_lines_df = lines_df.filter(
        col("indexed") & (pmod(xxhash64("item"), sample_interval) == 0)
    )
    samples_df = sampled_lines_df.groupBy("bucket").agg(
        collect_list("content").alias("lines")
    )
    splits_df = broadcast_if_small(
        samples_df.select("bucket", choose_split_points("lines").alias("cuts"))
    )
    rehash_udf = make_text_udf(lambda: rehash, "array<long>")
    sub_buckets = rehash_udf(col("content"), col("cuts"), col("bucket"))
    rehashed_df = _entries(
        lines_df.join(splits_df, "bucket").withColumn("buckets", sub_buckets), matching
    )
    # A bucket with no sampled lines has many probes but few indexed segments, so tiling is enough.
    unsampled_df = entries_df.join(skewed_buckets_df, "bucket", "semi").join(
        splits_df, "bucket", "anti"
    )
    retiled_df = assign_tiles(
        stage(rehashed_df.unionByName(unsampled_df)), "item", matching.rows_per_slice
    )
    non_skewed_df = entries_df.join(
        skewed_buckets_df, "bucket", "anti"
    ).withColumnRenamed("bucket", "tile")
    return non_skewed_df.unionByName(_filter_colliding_entries(retiled_df))


def _balanced_split_points(lines: list[str], num_segments: int) -> list[int]:
    """Choose split points that divide equal-length lines into segments of similar entropy."""
    code_points = np.array(lines).view(np.uint32).reshape(len(lines), -1)
    match_rate = ((code_points[1:] == code_points[:-1]).sum(axis=0) + 0.999) / len(
        lines
    )
    cum_entropy = np.cumsum(-np.log(match_rate))
    inner_points = np.searchsorted(
        cum_entropy, cum_entropy[-1] * np.arange(1, num_segments) / num_segments
    )
    return [0, *inner_points.tolist(), len(lines[0])]


def _verify_candidates(tiles: TileBatch, max_edits: int) -> pa.RecordBatch:
    """Check each line's earlier candidates in order and return the first within `max_edits`."""
    lines = tiles.rows["content"].to_pylist()
    locations = tiles.rows["place"]
    sort_keys = pa.table({"place": locations}).flatten().flatten()
    sort_order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    # A line can appear in several tiles; map all its entries to the same rank and row.
    _, first_rows, inverse = np.unique(
        tiles.values("item"), return_index=True, return_inverse=True
    )
    row_by_rank = sort_order.to_numpy()
    parity = _letter_parities(lines)
    rank = np.argsort(row_by_rank)[first_rows][inverse]
    earliest = np.arange(len(lines))
    edits = np.zeros(len(lines), np.int32)
    for left, right in tiles.pairs("item"):
        later = np.maximum(rank[left], rank[right])
        earlier = np.minimum(rank[left], rank[right])
        passes_parity = np.bitwise_count(parity[left] ^ parity[right]) <= 2 * max_edits
        pair_keys = np.unique(
            (later * len(lines) + earlier)[passes_parity & (earlier < earliest[later])]
        )
        for line, candidate in zip(
            *(ranks.tolist() for ranks in np.divmod(pair_keys, len(lines)))
        ):
            if candidate < earliest[line]:
                distance = bounded_edit_distance(
                    lines[row_by_rank[line]], lines[row_by_rank[candidate]], max_edits
                )
                if distance is not None:
                    earliest[line], edits[line] = candidate, distance
    matched = np.flatnonzero(earliest < np.arange(len(lines)))
    items = tiles.rows["item"].take(row_by_rank[matched])
    sources = locations.take(row_by_rank[earliest[matched]])
    return pa.record_batch(
        [items, sources, edits[matched]], ["item", "source", "edits"]
    )


def _letter_parities(lines: list[str]) -> np.ndarray:
    """Return a bitmask per line of character count parities, grouped by code point modulo 64.

    A single edit flips at most two bits.
    """
    lengths = np.array([len(line) for line in lines])
    parities = np.empty(len(lines), np.uint64)
    for batch_slice in iter_batch_slices(lengths, BATCH_BYTES):
        code_points = np.frombuffer(
            "".join(lines[batch_slice]).encode("utf-32-le"), np.uint32
        )
        bits = np.uint64(1) << (code_points & 63)
        parities[batch_slice] = np.bitwise_xor.reduceat(
            bits, sizes_to_offsets(lengths[batch_slice])[:-1]
        )
    return parities
