"""Near-duplicate embedding detection using iterative quantisation and multi-index Hamming search.

A learned rotation (Gong and Lazebnik, 2011) turns each vector into a balanced binary code. The code
is split into substrings, each of which keys one hash table (Norouzi et al., 2012). Vectors that
share a substring and lie within a Hamming radius are candidates, verified by exact cosine
similarity.

The tables store only codes, and vectors are fetched only for candidates. Tasks emit counts and
spanning edges rather than all pairs. Exact duplicates are counted and collapsed before the search.
Dense clusters of near duplicates need no internal comparisons either: by the triangle inequality,
all vectors within half the threshold angle of the same centre are linked.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    bit_get,
    coalesce,
    count,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from lendwatch.frames import broadcast_if_small
from lendwatch.functions.names import column
from lendwatch.llm.arrays import list_array
from lendwatch.llm.buckets import ROWS_PER_SLICE, TileBatch, assign_tiles, map_tiles
from lendwatch.llm.columns import digest
from lendwatch.llm.components import connected_components, find_local_roots
from lendwatch.llm.vectors import (
    as_matrix,
    get_count_and_dimension,
    is_valid_vector,
    normalise_rows,
)
from lendwatch.sources.scratch import materialize, staging

SKETCH_BITS = 128
MIN_SUBSTRING_BITS = 8
ROWS_PER_BUCKET = 128
MAX_CELLS_PER_BATCH = 2**20

# Centring balances the bits, but uncapped it would separate similar vectors close to the centre.
MAX_CENTRE_NORM = 0.25

# Dense clusters are detected in the sample. Missed ones fall back to pairwise comparison in tiles.
MAX_DENSE_CLUSTERS = 16
SAMPLES_PER_CLUSTER = 16
CLUSTER_SEEDS = 1_024

_ROLE_TYPE = "struct<meeting: int, probing: boolean, indexed: boolean>"


@dataclass(frozen=True)
class QuantisationConfig:
    """Configuration for the binary index.

    The rotation is learned from at most `sample_rows` distinct vectors. The number of hash tables
    is chosen to miss only `miss_rate` of the pairs at the threshold; recall is higher for more
    similar pairs.
    """

    sample_rows: int = 4_096
    iterations: int = 30
    miss_rate: float = 0.002
    rows_per_slice: int = ROWS_PER_SLICE
    seed: int = 0


@dataclass(frozen=True)
class Crowds:
    """Dense cluster centres and the minimum cosine similarity for membership (`reach`)."""

    centres: np.ndarray
    reach: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float) -> "Crowds":
        """Find the largest dense clusters in a sample of unit vectors."""
        min_similarity = math.sqrt((1 + threshold) / 2) + 1e-9
        centres = sample[:0]
        neighbours = sample[:CLUSTER_SEEDS] @ sample.T >= min_similarity
        while (
            len(centres) < MAX_DENSE_CLUSTERS
            and (neighbours.sum(axis=1) >= SAMPLES_PER_CLUSTER).any()
        ):
            members = neighbours[neighbours.sum(axis=1).argmax()]
            centres = np.vstack(
                (centres, normalise_rows(sample[members].sum(axis=0, keepdims=True)))
            )
            neighbours = neighbours & ~members & (sample @ centres[-1] < min_similarity)
        return cls(centres, min_similarity)

    def number_of(self, vectors: pa.Array) -> np.ndarray:
        """Return the index of the first cluster containing each vector, or -1 if there is none."""
        dimension = self.centres.shape[1]
        is_member = (
            normalise_rows(as_matrix(vectors, dimension)) @ self.centres.T >= self.reach
        )
        is_member &= pc.list_value_length(vectors).to_numpy()[:, None] == dimension
        return np.insert(is_member, 0, False, axis=1).argmax(axis=1) - 1

    def roles(self, cluster_id: Column) -> Column:
        """Return a vector's sub-buckets (`meeting`) with its `probing` and `indexed` flags in each.

        Every vector probes the unclustered vectors. Two clusters are compared in the sub-bucket for
        the highest bit in which their ids differ. Members of the same cluster are never compared.
        """
        levels = max(len(self.centres) - 1, 0).bit_length()
        roles = [struct(lit(0), lit(True), cluster_id < 0)]
        for level in range(levels):
            is_set = bit_get(cluster_id, lit(level)) == 1
            roles.append(
                struct(shiftright(cluster_id + 2**levels, level + 1), is_set, ~is_set)
            )
        role_array = array(*(role.cast(_ROLE_TYPE) for role in roles))
        return F.slice(role_array, 1, when(cluster_id < 0, 1).otherwise(len(roles)))


@dataclass(frozen=True)
class BinaryIndex:
    """A multi-index hashing model that encodes vectors and generates candidate pairs."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    substring_bits: int
    radius: int
    crowds: Crowds

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        threshold: float,
        config: QuantisationConfig,
    ) -> "BinaryIndex":
        """Size the hash tables for `n_vectors` and learn the codes from sampled unit vectors."""
        mean = sample.sum(axis=0) / max(len(sample), 1)
        centre = mean * MAX_CENTRE_NORM / max(np.linalg.norm(mean), MAX_CENTRE_NORM)
        # A bit differs with probability angle / pi, with the pair's angle measured from the centre.
        half_chord = math.sqrt((1 - threshold) / 2) / (1 - np.linalg.norm(centre))
        flip_prob = max(2 * math.asin(half_chord) / math.pi, 0.01)
        substring_bits = max(
            MIN_SUBSTRING_BITS, (n_vectors // ROWS_PER_BUCKET).bit_length()
        )
        n_tables = math.ceil(
            math.log(config.miss_rate)
            / math.log1p(-((1 - flip_prob) ** substring_bits))
        )
        radius = math.ceil(
            SKETCH_BITS * flip_prob
            + 4 * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
        )
        projection = fit_projection(
            sample - centre, max(SKETCH_BITS, n_tables * substring_bits), config
        )
        return cls(
            centre,
            projection,
            n_tables,
            substring_bits,
            radius,
            Crowds.find(sample, threshold),
        )

    def encode(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's substring per table and its first 128 code bits as two int64s."""
        codes = (
            normalise_rows(as_matrix(vectors, len(self.centre))) - self.centre
        ) @ self.projection > 0
        table_codes = codes[:, : self.tables * self.substring_bits].reshape(
            len(codes), self.tables, -1
        )
        sketch = np.packbits(codes[:, :SKETCH_BITS], axis=1).view(np.int64)
        return table_codes @ (1 << np.arange(self.substring_bits)), sketch

    def candidates(
        self, tiles: TileBatch, sketch: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each tile's pairs within the Hamming radius, omitting mirrored pairs."""
        nodes = tiles.values("node")
        cluster_ids = tiles.values("crowd")
        high, low = sketch.view(np.uint64).T
        for left, right in tiles.pairs("node"):
            distance = np.bitwise_count(high[left] ^ high[right])
            distance += np.bitwise_count(low[left] ^ low[right])
            is_candidate = (distance <= self.radius) & (
                (nodes[left] < nodes[right]) | (cluster_ids[left] >= 0)
            )
            yield left[is_candidate], right[is_candidate]


def fit_projection(
    centred: np.ndarray, n_bits: int, config: QuantisationConfig
) -> np.ndarray:
    """Return the principal axes, rotated to minimise the sample's binary quantisation error."""
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :n_bits]
    reduced = centred @ axes
    rng = np.random.default_rng(config.seed)
    rotation = _nearest_rotation(rng.standard_normal((axes.shape[1], n_bits)))
    for _ in range(config.iterations):
        codes = np.sign(reduced @ rotation)
        # The small regularisation term stabilises directions that the sample does not constrain.
        rotation = _nearest_rotation(reduced.T @ codes + 1e-6 * rotation)
    return axes @ rotation


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    within: Sequence[str] = (),
    config: QuantisationConfig = QuantisationConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near duplicates and return each input row's id, `n_links`, `component_id` and `kept`.

    Two rows are linked if the approximate search finds the pair, their cosine similarity is at
    least `threshold`, their vectors have the same dimension, and their `within` columns are equal
    and not null. `n_links` counts a row's direct links. `component_id` is the smallest id in its
    connected component, and rows with that id are marked `kept`.

    Null, zero and non-finite vectors are never linked. Duplicate rows link to each other. A row
    with a null id links like any other, but is kept only if all ids in its component are null.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError(
            f"near duplicates have a cosine from 0.5 to 1, not {threshold}"
        )
    vector = column(vector_column)
    group_cols = [column(name) for name in within]
    is_valid = array_min(
        array(is_valid_vector(vector), *(col.isNotNull() for col in group_cols))
    )
    keyed_rows = df.select(
        column(id_column).alias("id"),
        when(is_valid, digest(*group_cols, vector)).alias("key"),
        xxhash64(*group_cols, size(vector)).alias("group"),
        vector.alias("vector"),
    )
    duplicate_groups = keyed_rows.filter("key IS NOT NULL").groupBy(
        "key", "group", "vector"
    )
    with staging(df.sparkSession) as stage:
        nodes = stage(
            duplicate_groups.agg(
                count("*").alias("copies"), F.min("id").alias("first_id")
            ).withColumn("node", monotonically_increasing_id())
        )
        edges = stage(_find_similarity_edges(nodes, threshold, config))
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_others"))
        node_components = stage(
            nodes.join(connected_components(edges), "node", "left")
            .join(degrees, "node", "left")
            .select(
                "key",
                "first_id",
                coalesce("root", "node").alias("root"),
                (coalesce("n_others", lit(0)) + F.col("copies") - 1).alias("n_links"),
            )
        )
        min_ids = stage(
            node_components.groupBy("root").agg(F.min("first_id").alias("smallest"))
        )
        row_id = F.col("id")
        component_id = coalesce("smallest", "id")
        return materialize(
            keyed_rows.join(
                node_components.join(min_ids, "root"), "key", "left"
            ).select(
                row_id.alias(id_column),
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                row_id.eqNullSafe(component_id).alias("kept"),
            )
        )


def _find_similarity_edges(
    nodes: DataFrame, threshold: float, config: QuantisationConfig
) -> DataFrame:
    """Return spanning edges (`node`, `other`), each with a partial link count for `node`."""
    n_vectors, dimension = get_count_and_dimension(nodes)
    fraction = 2 * config.sample_rows / max(n_vectors, 1)
    sampled_nodes = nodes.filter(
        pmod("key.low", lit(2**40)) <= fraction * 2**40
    ).orderBy("key")
    sample = (
        sampled_nodes.limit(config.sample_rows).toArrow()["vector"].combine_chunks()
    )
    index = BinaryIndex.fit(
        normalise_rows(as_matrix(sample, dimension)), n_vectors, threshold, config
    )

    @arrow_udf("substrings array<long>, high long, low long, crowd long")
    def encode(vectors: pa.Array) -> pa.Array:
        substrings, sketch = index.encode(vectors)
        substring_lists = list_array(
            substrings.ravel(), np.arange(len(vectors) + 1) * index.tables
        )
        fields = [substring_lists, *sketch.T, index.crowds.number_of(vectors)]
        return pa.StructArray.from_arrays(
            fields, ["substrings", "high", "low", "crowd"]
        )

    def select_candidates(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(tiles.rows.num_rows, bool)
        sketch = np.column_stack((tiles.values("high"), tiles.values("low")))
        for left, right in index.candidates(tiles, sketch):
            is_candidate[left] = is_candidate[right] = True
        output_cols = ["node", "table", "crowd", "tile", "probing", "indexed"]
        yield tiles.rows.select(output_cols).filter(is_candidate)

    def rerank(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        lengths = pc.list_value_length(tiles.rows["vector"])
        for length in lengths.unique():
            yield _rerank(
                TileBatch(tiles.rows.filter(pc.equal(lengths, length))),
                index,
                threshold,
            )

    encoded_nodes = nodes.withColumn("code", encode("vector")).select(
        "node", "group", "copies", "code.*"
    )
    entries = (
        encoded_nodes.select("*", inline_outer(index.crowds.roles(F.col("crowd"))))
        .select("*", posexplode_outer("substrings").alias("table", "substring"))
        .withColumn("bucket", xxhash64("group", "table", "substring", "meeting"))
        .select("node", "table", "high", "low", "crowd", "bucket", "probing", "indexed")
    )
    candidate_schema = (
        "node long, table int, crowd long, tile long, probing boolean, indexed boolean"
    )
    candidates = map_tiles(
        assign_tiles(entries, "node", config.rows_per_slice),
        select_candidates,
        candidate_schema,
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "copies", "vector"), "node"
    )
    edges = map_tiles(candidate_vectors, rerank, "node long, other long, n_links long")
    return (
        edges.union(_find_dense_cluster_edges(encoded_nodes))
        if len(index.crowds.centres)
        else edges
    )


def _find_dense_cluster_edges(encoded_nodes: DataFrame) -> DataFrame:
    members = encoded_nodes.filter("crowd >= 0")
    totals = members.groupBy("group", "crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    members_with_totals = members.join(broadcast_if_small(totals), ["group", "crowd"])
    return members_with_totals.selectExpr("node", "other", "total - copies AS n_links")


def _rerank(tiles: TileBatch, index: BinaryIndex, threshold: float) -> pa.RecordBatch:
    """Verify each candidate pair by cosine similarity, only in the first table it collides in."""
    nodes = tiles.values("node")
    copies = tiles.values("copies")
    unit_vectors = normalise_rows(as_matrix(tiles.rows["vector"]))
    substrings, sketch = index.encode(tiles.rows["vector"])
    table_ids = tiles.values("table")
    row_indices = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    roots = row_indices
    for left, right in index.candidates(tiles, sketch):
        for table_id, keys in enumerate(substrings.T):
            is_new = (table_ids[left] <= table_id) | (keys[left] != keys[right])
            left, right = left[is_new], right[is_new]
        batch_size = max(1, MAX_CELLS_PER_BATCH // unit_vectors.shape[1])
        for start in range(0, len(left), batch_size):
            src = left[start : start + batch_size]
            dst = right[start : start + batch_size]
            is_linked = (
                np.einsum("ij,ij->i", unit_vectors[src], unit_vectors[dst]) >= threshold
            )
            src, dst = src[is_linked], dst[is_linked]
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            _, roots = find_local_roots(
                np.concatenate((row_indices, src)), np.concatenate((roots, dst))
            )
    edges = pa.record_batch(
        [nodes, nodes[roots], n_links], ["node", "other", "n_links"]
    )
    return edges.filter(n_links > 0)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
