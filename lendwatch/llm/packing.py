"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A document chunk has size class k if at most k chunks of its length fit in a sequence. Each size
class has one open sequence, which is emitted once it holds k chunks. This requires no search or
global state, so each partition is packed independently, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, make_valid_utf8, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwatch.functions.names import column
from lendwatch.llm.arrays import flatten_bytes, iter_batch_slices
from lendwatch.llm.texts import limit_arrow_batch_size
from lendwatch.llm.tokenizing import TOKEN_DTYPE, BatchEncoder

BATCH_BYTES = 2**23
SEQUENCES_PER_BATCH = 512


class Chunk(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: object
    doc_tokens: int
    start: int
    length: int
    tokens: bytes


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    A chunk of size class k reserves 1/k of a sequence and can leave up to half of that unused. A
    document's final chunk is therefore split again whenever its unused space exceeds `max_waste`
    times the document's token count. At 1, only documents longer than a sequence are split.
    """

    capacity: int = 2_048
    end_id: int = 1
    pad_id: int = 0
    max_waste: float = 0.01

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_waste < 0:
            raise ValueError(
                "capacity must be positive, and max_waste cannot be negative"
            )

    def cut(self, doc_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield (start, length) per chunk. All but the last have their size class's maximum length."""
        start = 0
        while length := min(doc_tokens - start, self.capacity):
            size_class = self.capacity // length
            if self.capacity // size_class - length > self.max_waste * doc_tokens:
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length

    def fill(self, chunks: Iterable[Chunk]) -> Iterator[tuple[int | None, list[Chunk]]]:
        """Pack chunks into sequences, yielding (size class, chunks) for each.

        Sequences still open at the end are repacked first-fit and have a size class of None.
        """
        open_bins = defaultdict(list)
        for chunk in chunks:
            size_class = self.capacity // chunk.length
            open_bins[size_class].append(chunk)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)

        merged_bins, free_space = [], []
        for size_class in sorted(open_bins):
            for chunk in open_bins[size_class]:
                bin_index = next(
                    (i for i, free in enumerate(free_space) if free >= chunk.length), -1
                )
                if bin_index < 0:
                    merged_bins.append([])
                    free_space.append(self.capacity)
                merged_bins[bin_index].append(chunk)
                free_space[bin_index] -= chunk.length
        yield from ((None, sequence) for sequence in merged_bins)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize full documents with a `tokenizers` file, append `end_id` to each, and pack them.

    Returns one row per sequence: a unique `sequence_id`, `size_class`, `n_tokens` (excluding
    padding), `tokens` (little-endian uint32 ids) and `pieces`. Sequences are padded to capacity
    unless their token count is a power of two. Each chunk in `pieces` has its `doc_id`, its `start`
    within that document's `doc_tokens`, its `length`, and its `offset` in the sequence.

    Every input row is a separate document, including duplicates and rows with null ids. Null or
    empty text produces only `end_id`. Other columns are ignored, and empty input returns no
    sequences. Each partition is sorted by id and text so task retries produce the same sequences.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts_df = docs.select(column(id_column), make_valid_utf8(column(text_column)))
    texts_df = texts_df.toDF("id", "text")
    output_schema = StructType.fromDDL(
        "sequence_id long, size_class int, n_tokens int, tokens binary, pieces array<struct<"
        f"doc_id: {texts_df.schema['id'].dataType.simpleString()}, "
        "doc_tokens: long, start: long, length: long, offset: long>>"
    )
    row_type = pa.struct(to_arrow_schema(output_schema))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        packed_bins = config.fill(
            _iter_chunks(batches, BatchEncoder(tokenizer_json), config)
        )
        sequences = (
            _build_sequence(next(sequence_ids), *packed_bin, config)
            for packed_bin in packed_bins
        )
        while rows := list(islice(sequences, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    limit_arrow_batch_size(docs.sparkSession)
    return texts_df.sortWithinPartitions("id", "text").mapInArrow(
        pack_partition, output_schema
    )


def unpack_sequences(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its `sequence_id` and own `tokens`."""
    bytes_per_token = TOKEN_DTYPE.itemsize
    chunk_tokens = substr(
        "tokens", col("offset") * bytes_per_token + 1, col("length") * bytes_per_token
    )
    return sequences_df.select("sequence_id", "tokens", inline("pieces")).withColumn(
        "tokens", chunk_tokens
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], encoder: BatchEncoder, config: PackingConfig
) -> Iterator[Chunk]:
    bytes_per_token = TOKEN_DTYPE.itemsize
    eos_bytes = config.end_id.to_bytes(bytes_per_token, "little")
    for batch in batches:
        offsets = flatten_bytes(batch["text"])[1]
        for batch_slice in iter_batch_slices(offsets[1:] - offsets[:-1], BATCH_BYTES):
            encoded = encoder.encode(batch["text"][batch_slice])
            for doc_id, tokens in zip(batch["id"][batch_slice].to_pylist(), encoded):
                tokens += eos_bytes
                num_tokens = len(tokens) // bytes_per_token
                for start, length in config.cut(num_tokens):
                    chunk_tokens = tokens[
                        start * bytes_per_token : (start + length) * bytes_per_token
                    ]
                    yield Chunk(doc_id, num_tokens, start, length, chunk_tokens)


def _build_sequence(
    sequence_id: int, size_class: int | None, chunks: list[Chunk], config: PackingConfig
) -> tuple:
    chunk_metadata, num_tokens = [], 0
    for chunk in chunks:
        chunk_metadata.append(
            (chunk.doc_id, chunk.doc_tokens, chunk.start, chunk.length, num_tokens)
        )
        num_tokens += chunk.length
    padding = 0 if num_tokens.bit_count() == 1 else config.capacity - num_tokens
    tokens = b"".join(chunk.tokens for chunk in chunks)
    tokens += config.pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little") * padding
    return sequence_id, size_class, num_tokens, tokens, chunk_metadata
