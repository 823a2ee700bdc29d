"""Helpers for vectorized Arrow UDFs and word splitting over batches of texts."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from lendwatch.llm.arrays import sizes_to_offsets, flatten_bytes, iter_batch_slices

Kernel = Callable[..., pa.Array]

BATCH_BYTES = 2**20
SPACE = ord(" ")

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Spark's 64 MB default causes memory pressure on small executors, because the JVM and Python
    each hold several copies of a batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def make_text_udf(
    make_kernel: Callable[[], Kernel], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column and any additional columns.

    Each task creates one kernel and passes it whole texts, about `batch_bytes` at a time. Working
    memory therefore scales with that size or the longest text, not with the partition size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            sizes = pc.binary_length(batch.field(0)).fill_null(0).to_numpy()
            for batch_slice in iter_batch_slices(sizes, batch_bytes):
                yield kernel(*batch[batch_slice].flatten())

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each use of its result.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda *columns: udf(
        struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of all texts, each ending in a newline. Nulls count as empty."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


@dataclass(frozen=True)
class SpacedWords:
    """The words in a batch of texts, with A-Z lowercased and one space after each word."""

    content: bytes
    word_bounds: np.ndarray
    """The start offset of each word in `content`."""
    text_bounds: np.ndarray
    """The index of each text's first word."""
    source_ends: np.ndarray
    """The byte offset at which each word ends in its source text."""

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "SpacedWords":
        """Split texts on the given ASCII separators, which must include space and newline."""
        data, byte_offsets = newline_terminated_bytes(texts)
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        normalized = np.frombuffer(
            data.tobytes().translate(translation_table), np.uint8
        )
        keep_mask = normalized != SPACE
        starts, ends = find_true_runs(keep_mask)
        keep_mask[ends] = True
        text_bounds = np.searchsorted(starts, byte_offsets)
        source_ends = ends - np.repeat(byte_offsets[:-1], np.diff(text_bounds))
        return cls(
            normalized[keep_mask].tobytes(),
            sizes_to_offsets(ends - starts + 1),
            text_bounds,
            source_ends,
        )
