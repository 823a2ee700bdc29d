"""Embeddings as columns and as matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, mode, size

from lendwatch.llm.arrays import concat_ranges


def is_valid_vector(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero, and every component is finite."""
    finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(finite & exists(vector, lambda x: x != 0), lit(False))


def get_count_and_dimension(rows: DataFrame) -> tuple[int, int]:
    """The number of rows, and the most common length of their `vector`; 1 if there are none."""
    count, width = rows.agg(
        F.count("*"), mode(size("vector"), deterministic=True)
    ).first()
    return count, width or 1


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles. Those of another length than `width` are wrapped around it."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    width = width or int(lengths[0])
    if (lengths != width).any():
        cells = np.repeat(np.arange(len(lengths)) * width, lengths)
        cells += concat_ranges(np.zeros_like(lengths), lengths) % width
        values = np.bincount(cells, values, len(lengths) * width)
    return values.reshape(-1, width)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for huge components. Zero rows stay zero."""
    largest = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
