"""Approximate nearest neighbour search with cross-polytope LSH (Andoni et al., 2015).

Each hash applies a pseudo-random rotation to a unit vector and returns the nearest signed axis.
Every vector is indexed in several hash tables. A query probes the buckets of its nearest axes,
and the candidates are reranked by exact distance.

The bucket count scales with the row count. The probe count is tuned to a target recall on a sample
of queries: clustered data needs few probes, while unstructured data needs many. Identical vectors
are deduplicated first, so query cost does not grow with the number of duplicates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    dense_rank,
    explode,
    lit,
    row_number,
    size,
    xxhash64,
)

from lendwatch.functions.names import column
from lendwatch.llm.arrays import list_array
from lendwatch.llm.buckets import ROWS_PER_SLICE, TileBatch, assign_tiles, map_tiles
from lendwatch.llm.vectors import (
    as_matrix,
    get_count_and_dimension,
    is_valid_vector,
    normalise_rows,
)
from lendwatch.sources.scratch import materialize, staging

SIGN_FLIPS = 3
MAX_CELLS_PER_BATCH = 2**20

_CANDIDATE_SCHEMA = "query_id long, vec_id long, distance double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for approximate nearest neighbour search.

    `fitting_queries` is the maximum number of queries sampled for brute-force search. Their exact
    neighbours are used to find the probe count that reaches `target_recall`.
    """

    k: int = 10
    tables: int = 8
    rows_per_bucket: int = 256
    target_recall: float = 0.97
    fitting_queries: int = 64
    rows_per_slice: int = ROWS_PER_SLICE
    seed: int = 0


@dataclass(frozen=True)
class CrossPolytope:
    """Hash tables of 2 ** `bits` buckets each, for vectors padded to `width`, a power of two."""

    width: int
    bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_rows: int, dimensions: int, config: SearchConfig
    ) -> "CrossPolytope":
        """Size tables for about `config.rows_per_bucket` rows per bucket, with at least one hash."""
        width = 1 << (dimensions - 1).bit_length()
        bits = max(
            width.bit_length(), (num_rows // config.rows_per_bucket).bit_length()
        )
        return cls(width, bits, config.tables, config.seed)

    def probe(self, vectors: pa.Array, num_probes: int) -> np.ndarray:
        """Return each vector's top `num_probes` buckets per table, starting with its own bucket."""
        unit_vectors = normalise_rows(as_matrix(vectors, self.width))
        batch_size = max(
            1,
            MAX_CELLS_PER_BATCH
            // max(self.width, num_probes * min(num_probes, 2 * self.width)),
        )
        buckets = np.empty((len(unit_vectors), self.tables, num_probes), np.int64)
        for start in range(0, len(unit_vectors), batch_size):
            for table in range(self.tables):
                codes = self._probe_table(
                    unit_vectors[start : start + batch_size], table, num_probes
                )
                buckets[start : start + batch_size, table] = codes * self.tables + table
        return buckets

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Concatenate hashes into `bits`-bit codes, keeping the top-scoring axis combinations."""
        rng = np.random.default_rng([self.seed, table])
        num_rows = len(unit_vectors)
        codes = np.zeros((num_rows, 1), np.int64)
        scores = np.zeros((num_rows, 1))
        for bits_used in range(0, self.bits, self.width.bit_length()):
            num_axes = min(self.width, 2 ** (self.bits - bits_used - 1))
            rotated = pseudo_rotate(
                unit_vectors, rng.choice([-1.0, 1.0], (SIGN_FLIPS, self.width))
            )
            vertices, similarity = _top_k_per_row(
                np.hstack((rotated[:, :num_axes], -rotated[:, :num_axes])), num_probes
            )
            combined_scores = (scores[:, :, None] + similarity[:, None, :]).reshape(
                num_rows, -1
            )
            combined_codes = (
                codes[:, :, None] * 2 * num_axes + vertices[:, None, :]
            ).reshape(num_rows, -1)
            top_indices, scores = _top_k_per_row(combined_scores, num_probes)
            codes = np.take_along_axis(combined_codes, top_indices, axis=1)
        return codes


def pseudo_rotate(matrix: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate each row by alternating sign flips with fast Hadamard transforms."""
    num_rows, width = matrix.shape
    rotated = matrix.T.copy()
    for flip in signs:
        rotated *= flip[:, None] / math.sqrt(width)
        for level in range(width.bit_length() - 1):
            halves = rotated.reshape(-1, 2, num_rows << level)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return rotated.T


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, a one-based `rank`, `vec_id` and `distance`. Distance is Euclidean, computed
    on the original vectors in double precision. Ties go to the smaller id, and the row with the
    query's own id is excluded. Ids must be integers.

    Rows on either side are skipped if the id is null or the vector is null, zero or contains
    non-finite values. Only vectors of equal dimension are compared. Duplicate ids keep their
    smallest vector. Other columns are ignored. The result is empty if either input is empty.
    """
    with staging(vectors_df.sparkSession) as stage:
        vectors_df = stage(
            deduplicate_vectors(
                _select_valid_vectors(vectors_df, id_column, vector_column), config.k
            )
        )
        queries_df = stage(_select_valid_vectors(queries_df, id_column, vector_column))
        index = CrossPolytope.sized_for(*get_count_and_dimension(vectors_df), config)
        num_probes = _tune_probe_count(index, vectors_df, queries_df, config)

        def rerank(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
            entries = tiles.rows.select(["id", "vector"])
            for probing, indexed in tiles.sides():
                yield from _batch_top_k(
                    entries.take(probing), entries.take(indexed), config.k
                )

        entries_df = _entries(vectors_df, index, 1, False).union(
            _entries(queries_df, index, num_probes, True)
        )
        candidates_df = map_tiles(
            assign_tiles(entries_df, "id", config.rows_per_slice),
            rerank,
            _CANDIDATE_SCHEMA,
        )
        return materialize(_rank_candidates(candidates_df, config.k))


def measure_recall(
    results_df: DataFrame,
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    sample_size: int = 1_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Compute recall@k of `results_df` against exact search on up to `sample_size` queries."""
    vectors_df, queries_df = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (vectors_df, queries_df)
    )
    ground_truth_df = _exact_neighbours(
        vectors_df, queries_df.orderBy(F.hash("id")).limit(sample_size), k
    )
    hits_df = results_df.select("query_id", "vec_id", lit(1).alias("hit"))
    joined_df = ground_truth_df.join(hits_df, ["query_id", "vec_id"], "left")
    num_hits, num_expected = joined_df.agg(count("hit"), count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


def deduplicate_vectors(vectors_df: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids for each distinct `vector`.

    This does not change search results: identical vectors tie on distance, ties go to the smaller
    `id`, and a query excludes only its own id. Each task applies the limit before the shuffle.
    """
    vector_window = Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    numbered_df = vectors_df.withColumn("copy", row_number().over(vector_window))
    return numbered_df.filter(col("copy") <= k + 1).drop("copy")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(column(id_column).cast("long"), column(vector_column)).toDF(
        "id", "vector"
    )
    valid_df = vectors_df.filter(col("id").isNotNull() & is_valid_vector(col("vector")))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _entries(
    df: DataFrame, index: CrossPolytope, num_probes: int, is_query: bool
) -> DataFrame:
    def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes_per_vector = index.tables * num_probes
        batch_size = max(1, MAX_CELLS_PER_BATCH // codes_per_vector)
        for vectors in batches:
            for start in range(0, len(vectors), batch_size):
                codes = index.probe(vectors[start : start + batch_size], num_probes)
                yield list_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes_per_vector
                )

    codes = explode(arrow_udf(probe, "array<long>")("vector"))
    return df.withColumn("code", codes).select(
        "id",
        "vector",
        xxhash64(size("vector"), "code").alias("bucket"),
        lit(is_query).alias("probing"),
        lit(not is_query).alias("indexed"),
    )


def _tune_probe_count(
    index: CrossPolytope,
    vectors_df: DataFrame,
    queries_df: DataFrame,
    config: SearchConfig,
) -> int:
    """Find a probe count per table that reaches the target recall on a sample of queries."""
    sample_df = queries_df.orderBy(xxhash64("id", lit(config.seed))).limit(
        config.fitting_queries
    )
    query_lookup_df = broadcast(sample_df.toDF("query_id", "query"))
    ground_truth_df = _exact_neighbours(vectors_df, sample_df, config.k).join(
        query_lookup_df, "query_id"
    )
    pairs = (
        vectors_df.toDF("vec_id", "vector")
        .join(broadcast(ground_truth_df), "vec_id")
        .toArrow()
    )
    neighbour_buckets = index.probe(pairs["vector"].combine_chunks(), 1)
    num_probes = 1
    missed = np.arange(pairs.num_rows)
    while num_probes < 2**index.bits:
        probed_buckets = index.probe(
            pairs["query"].combine_chunks().take(missed), num_probes
        )
        missed = missed[~(probed_buckets == neighbour_buckets[missed]).any(axis=(1, 2))]
        if len(missed) <= (1 - config.target_recall) * pairs.num_rows:
            break
        num_probes = min(math.ceil(num_probes * 1.2), 2**index.bits)
    return num_probes


def _exact_neighbours(
    vectors_df: DataFrame, query_sample_df: DataFrame, k: int
) -> DataFrame:
    """Run a single-pass brute-force search for a query sample small enough to collect."""
    query_batches = query_sample_df.toArrow().combine_chunks().to_batches()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_batch in query_batches:
                for dimension in pc.list_value_length(query_batch["vector"]).unique():
                    matches_dimension = (
                        pc.list_value_length(pc.field("vector")) == dimension
                    )
                    for candidates in (
                        pa.table(batch).filter(matches_dimension).to_batches()
                    ):
                        yield from _batch_top_k(
                            query_batch.filter(matches_dimension), candidates, k
                        )

    return _rank_candidates(
        vectors_df.mapInArrow(search_partition, _CANDIDATE_SCHEMA), k
    )


def _batch_top_k(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `k` nearest `candidates` for each query.

    A matrix product prunes most pairs, with a margin for rounding error. The remaining distances
    are summed sequentially, so a pair's distance is bit-identical in every table that finds it.
    """
    if not candidates.num_rows:
        return
    ids = candidates["id"].to_numpy()
    matrix = as_matrix(candidates["vector"])
    batch_size = max(1, MAX_CELLS_PER_BATCH // len(ids))
    kth = min(k, len(ids) - 1)
    for start in range(0, queries.num_rows, batch_size):
        query_batch = queries[start : start + batch_size]
        query_ids = query_batch["id"].to_numpy()
        query_matrix = as_matrix(query_batch["vector"])
        sq_norms = np.square(query_matrix).sum(axis=1)[:, None] + np.square(matrix).sum(
            axis=1
        )
        approx_sq_dist = sq_norms - 2 * query_matrix @ matrix.T
        margin = sq_norms * 1e-12
        cutoff = np.partition(approx_sq_dist + margin, kth, axis=1)[:, [kth]]
        left, right = np.nonzero(
            ~(approx_sq_dist - margin > cutoff) & (query_ids[:, None] != ids)
        )
        distance = np.empty(len(left))
        pairs_per_batch = max(1, MAX_CELLS_PER_BATCH // matrix.shape[1])
        for i in range(0, len(left), pairs_per_batch):
            diffs = (
                query_matrix[left[i : i + pairs_per_batch]]
                - matrix[right[i : i + pairs_per_batch]]
            )
            distance[i : i + pairs_per_batch] = np.sqrt(
                np.square(diffs).cumsum(axis=1)[:, -1]
            )
        order = np.lexsort((ids[right], distance, left))
        top_indices = order[np.arange(len(order)) - np.searchsorted(left, left) < k]
        yield pa.record_batch(
            [
                query_ids[left[top_indices]],
                ids[right[top_indices]],
                distance[top_indices],
            ],
            ["query_id", "vec_id", "distance"],
        )


def _rank_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` candidates per query, deduplicating pairs found in multiple tables."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    )
    return ranked_df.filter(col("rank") <= k).distinct()


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the `k` largest elements per row, in descending order."""
    top_indices = (
        values.argmax(axis=1)[:, None] if k == 1 else np.argsort(-values, axis=1)[:, :k]
    )
    return top_indices, np.take_along_axis(values, top_indices, axis=1)
