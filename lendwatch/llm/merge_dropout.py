"""SentencePiece BPE encoding with seeded BPE-dropout, and lossless decoding.

BPE keeps a priority queue of adjacent symbol pairs that form a piece, and always merges the
highest-scoring pair. With dropout (Provilkov et al., 2020), a candidate popped from the queue may
be skipped. That decision uses a hash of the seed, row key, position and piece, so a row's
segmentation is deterministic across partitionings and retries, but varies with the seed.

Encoding and decoding are both row-wise and require no shuffle.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    substr,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from lendwatch.llm.arrays import sizes_to_offsets, list_array
from lendwatch.llm.texts import make_text_udf

WORD_BOUNDARY_MARKER = "▁"
BATCH_BYTES = 2**17

# Longer symbol runs use their own heap, because rescanning them for each merge is quadratic.
LONGEST_SCANNED_RUN = 64

_MERGED_SYMBOL = -1
_NO_CANDIDATE = np.iinfo(np.int64).max
_POSITION_BITS = 32
_UINT64_MASK = 2**64 - 1


class SentencePieceModel:
    """Vocabulary and merge rules of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size = self.unknown = model.get_piece_size()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if model.unk_id() in self.byte_ids:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode without loss"
            )
        self.prefix = (
            " " if model.normalize("a").startswith(WORD_BOUNDARY_MARKER) else ""
        )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        bytes_by_id = {piece_id: text.encode() for text, piece_id in vocab.items()}
        bytes_by_id |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(self.size + 1)]
        )

        id_by_code_point = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self.letter_ids = np.full(max(id_by_code_point) + 2, self.unknown, np.int32)
        self.letter_ids[list(id_by_code_point)] = list(id_by_code_point.values())

        merges, bigrams = {}, set()
        for text, piece_id in vocab.items():
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    merges[self.pair(vocab[text[:split]], vocab[text[split:]])] = (
                        piece_id
                    )
                if text[split - 1] in vocab and text[split] in vocab:
                    bigrams.add(self.pair(vocab[text[split - 1]], vocab[text[split]]))
        self.neighbours = pd.Index(sorted(bigrams))
        self.merges = pd.Index(list(merges))
        self.merged_ids = np.array(list(merges.values()))
        scores = np.array([model.get_score(piece_id) for piece_id in range(self.size)])
        self.ranks = np.unique(-scores, return_inverse=True)[1]

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Encode a pair of symbol ids as a single integer key."""
        return left * (self.size + 1) + right


def encode(
    text: Column,
    key: Column,
    model: SentencePieceModel,
    dropout: float = 0.1,
    seed: int = 0,
) -> Column:
    """Encode the full text as piece ids, skipping each candidate merge with probability `dropout`.

    A dropout of 0 matches SentencePiece's output, and 1 gives character-level ids. To keep the
    encoding lossless, text is not normalised, and a literal word boundary marker (U+2581) uses
    byte fallback like any out-of-vocabulary character.

    Null text returns null and empty text returns an empty array. Rows with the same text and `key`
    (which may be null) get the same ids. Merges with equal scores are applied left to right.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout is a probability, not {dropout}")

    def kernel(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _encode_batch(
            texts.to_pylist(), keys.to_numpy().view(np.uint64), model, dropout
        )

    encode_udf = make_text_udf(lambda: kernel, "array<int>", BATCH_BYTES)
    return encode_udf(make_valid_utf8(text), xxhash64(lit(seed), key))


def decode(ids: Column, model: SentencePieceModel) -> Column:
    """Decode piece ids to text, returning null for a null array.

    Control, null and out-of-range ids are ignored. Invalid UTF-8 is replaced with U+FFFD.
    """
    bytes_by_id = model.surfaces
    vocab_size = model.size

    @arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(id_lists).fill_null(vocab_size).to_numpy()
        pieces = bytes_by_id.take(
            np.where((flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, vocab_size)
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pc.if_else(
            id_lists.is_valid(), pc.binary_join(list_array(pieces, offsets), b""), None
        )

    decoded = make_valid_utf8(decode_to_bytes(ids).cast("string"))
    prefix_length = when(decoded.startswith(model.prefix), len(model.prefix)).otherwise(
        0
    )
    return substr(decoded, prefix_length + 1)


def _encode_batch(
    texts: list[str | None], keys: np.ndarray, model: SentencePieceModel, dropout: float
) -> pa.Array:
    prefixed_texts = [model.prefix + text if text else "" for text in texts]
    lengths = np.array([len(text) for text in prefixed_texts])
    text_offsets = sizes_to_offsets(lengths)
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), np.uint32)
    symbols = model.letter_ids.take(code_points, mode="clip").astype(np.int64)
    # A symbol's salt is its row's key plus its position in that row.
    salts = np.repeat(keys - text_offsets[:-1].astype(np.uint64), lengths)
    salts += np.arange(len(code_points), dtype=np.uint64)
    _apply_merges(symbols, salts, text_offsets, model, dropout)

    oov_code_points = code_points[symbols == model.unknown]
    id_counts = (symbols != _MERGED_SYMBOL).astype(np.int64)
    id_counts[symbols == model.unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], oov_code_points, "right"
    )
    ids = np.repeat(symbols, id_counts).astype(np.int32)
    fallback_bytes = oov_code_points.tobytes().decode("utf-32-le").encode()
    ids[ids == model.unknown] = model.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    id_offsets = pa.array(sizes_to_offsets(id_counts)[text_offsets], pa.int32())
    return pa.ListArray.from_arrays(
        id_offsets, ids, mask=pa.array([text is None for text in texts])
    )


def _apply_merges(
    symbols: np.ndarray,
    salts: np.ndarray,
    text_offsets: np.ndarray,
    model: SentencePieceModel,
    dropout: float,
) -> None:
    """Apply BPE merges to `symbols` in place.

    A merge cannot span a character bigram that appears in no piece. These boundaries split the
    text into independent runs, roughly one per word, which are merged together in vectorised steps.
    """
    num_symbols = len(symbols)
    continues_run = np.zeros(num_symbols + 1, bool)
    continues_run[1:num_symbols] = (
        model.neighbours.get_indexer(model.pair(symbols[:-1], symbols[1:])) >= 0
    )
    continues_run[text_offsets] = False
    run_offsets = np.flatnonzero(~continues_run)
    for run in np.flatnonzero(np.diff(run_offsets) > LONGEST_SCANNED_RUN):
        run_slice = slice(run_offsets[run], run_offsets[run + 1])
        symbols[run_slice] = _merge_run(
            symbols[run_slice].tolist(), salts[run_slice].tolist(), model, dropout
        )
        continues_run[run_slice] = False

    next_pos = np.arange(1, num_symbols + 1)
    prev_pos = np.arange(-1, num_symbols)
    priorities = np.full(num_symbols, _NO_CANDIDATE)
    candidate_ids = np.zeros(num_symbols, np.int64)

    def update_candidates(right: np.ndarray) -> None:
        left = prev_pos[right]
        merge_indices = model.merges.get_indexer(
            model.pair(symbols[left], symbols[right])
        )
        candidate_ids[left] = piece_ids = model.merged_ids[merge_indices]
        priority = model.ranks[piece_ids] << _POSITION_BITS | left
        priorities[left] = np.where(merge_indices >= 0, priority, _NO_CANDIDATE)

    update_candidates(np.flatnonzero(continues_run))
    run_starts = run_offsets[:-1]
    while len(run_starts):
        best = np.minimum.reduceat(priorities, run_starts)
        has_candidate = best != _NO_CANDIDATE
        run_starts, left = run_starts[has_candidate], best[has_candidate] & (
            2**_POSITION_BITS - 1
        )
        priorities[left] = _NO_CANDIDATE
        left = left[
            _survives_dropout(salts[left], candidate_ids[left].view(np.uint64), dropout)
        ]
        right = next_pos[left]
        pair_end = next_pos[right]
        symbols[left], symbols[right], priorities[right] = (
            candidate_ids[left],
            _MERGED_SYMBOL,
            _NO_CANDIDATE,
        )
        next_pos[left], prev_pos[pair_end] = pair_end, left
        update_candidates(
            np.concatenate(
                (left[continues_run[left]], pair_end[continues_run[pair_end]])
            )
        )


def _merge_run(
    symbols: list[int], salts: list[int], model: SentencePieceModel, dropout: float
) -> list:
    """Apply the same merges as `_apply_merges` to a single long run, using a heap of candidates."""
    num_symbols, heap = len(symbols), []
    next_pos = list(range(1, num_symbols + 1))
    prev_pos = list(range(-1, num_symbols))

    def push_candidate(right: int) -> None:
        if not 0 < right < num_symbols:
            return
        left = prev_pos[right]
        if (pair_key := model.pair(symbols[left], symbols[right])) in model.merges:
            piece_id = int(model.merged_ids[model.merges.get_loc(pair_key)])
            heapq.heappush(
                heap,
                (int(model.ranks[piece_id]), left, right, next_pos[right], piece_id),
            )

    for position in range(num_symbols):
        push_candidate(position)
    while heap:
        _, left, right, pair_end, piece_id = heapq.heappop(heap)
        is_valid = symbols[left] != _MERGED_SYMBOL and (
            next_pos[left],
            next_pos[right],
        ) == (right, pair_end)
        if is_valid and _survives_dropout(salts[left], piece_id, dropout):
            symbols[left], symbols[right] = piece_id, _MERGED_SYMBOL
            next_pos[left], prev_pos[pair_end] = pair_end, left
            push_candidate(left)
            push_candidate(pair_end)
    return symbols


def _survives_dropout(
    salt: np.ndarray | int, piece_id: np.ndarray | int, dropout: float
) -> np.ndarray | bool:
    """Return whether to apply a candidate merge. The hash uses the SplitMix64 multipliers."""
    mixed = (salt * 0x9E3779B97F4A7C15 + piece_id) & _UINT64_MASK
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return mixed >> 32 >= int(dropout * 2**32)
