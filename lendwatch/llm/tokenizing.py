"""Batch tokenization that gives the same ids as encoding each text with a `tokenizers` tokenizer."""

import re
import struct
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from lendwatch.llm.arrays import flatten_bytes, string_array

TOKEN_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 2**18
MAX_CACHED_WORD_LENGTH = 64

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]*")

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODEPOINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n
    for n in range(256)
]


class BatchEncoder:
    """Encodes texts without adding special tokens, caching token ids per word.

    With a plain byte-level tokenizer, tokens never cross from a printable character into
    whitespace, or from a letter into punctuation. Texts can be split at those boundaries, so each
    distinct word only needs encoding once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _supports_word_splitting(self.tokenizer)
        encode_word = partial(_encode_word, self.tokenizer, self.tokenizer.model)
        self.word_ids = lru_cache(WORD_CACHE_SIZE)(encode_word)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as little-endian uint32. Null texts give no ids."""
        if not self.by_word:
            return [
                _encode_text(self.tokenizer, text or "") for text in texts.to_pylist()
            ]
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dictionary_array = string_array(data, word_offsets).dictionary_encode()
        unique_words = dictionary_array.dictionary.to_numpy(zero_copy_only=False)
        encode_cached = self.word_ids
        encode_uncached = partial(_encode_text, self.tokenizer)
        encoded_words = [
            encode_cached(w) if len(w) <= MAX_CACHED_WORD_LENGTH else encode_uncached(w)
            for w in unique_words
        ]
        id_bytes, word_id_offsets = flatten_bytes(
            pa.array(encoded_words, pa.large_binary()).take(dictionary_array.indices)
        )
        text_id_offsets = word_id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return [
            id_bytes[start:end].tobytes()
            for start, end in zip(text_id_offsets, text_id_offsets[1:])
        ]


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _encode_word(tokenizer: Tokenizer, model: Model, word: str) -> bytes:
    """Encode a word, bypassing the pre-tokenizer for plain words, which it would not split."""
    if not _PLAIN_WORD.fullmatch(word):
        return _encode_text(tokenizer, word)
    byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
    return _pack_ids([token.id for token in model.tokenize(byte_level_word)])


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points, with one entry before each byte and one for the end."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_printable = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    # Accented Latin letters are two-byte UTF-8 sequences with the lead byte 0xC3.
    is_printable[1:] |= prev_bytes[:-1] == 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_printable & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_boundary


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        return False
    return tokenizer.normalizer is None and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or _word_starts(np.frombuffer(token.content.encode(), np.uint8)).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
