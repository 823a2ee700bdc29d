"""Detect licence notices and SPDX identifier tags, and score how restrictive they are.

An Aho-Corasick automaton matches all phrases in a single pass over each full text, without a
shuffle. It matches on words only, so line breaks and comment markers within a notice are ignored.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from lendwatch.functions.names import column
from lendwatch.llm.columns import with_struct_fields
from lendwatch.llm.license_expressions import (
    MalformedExpressionError,
    evaluate,
    to_postfix,
)
from lendwatch.llm.texts import Kernel, SpacedWords, make_text_udf

SPDX_TAG = "spdx license identifier"
UNKNOWN = "unknown"

# Maps each notice phrase to its licence family.
NOTICE_FAMILIES = {
    "all rights reserved": "all-rights-reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

# Restriction score per licence family, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    "cc0": 0.0,
    "unlicense": 0.0,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.9,
    "all-rights-reserved": 1.0,
}

# Maximum restriction score for a licence with each exception.
EXCEPTION_SCORES = {
    "llvm-exception": 0.2,
    "classpath-exception-2.0": 0.4,
    "gcc-exception-3.1": 0.4,
}

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_AFTER_TAG = re.compile(rb"""[ \t"']*[:=]?[ \t"']*""")
_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "families": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "restriction": pa.float64(),
    }
)


@dataclass(frozen=True)
class LicensePolicy:
    """Notice phrases to match and restriction scores to assign. Unknown licences score 1."""

    notices: Mapping[str, str] = field(default_factory=NOTICE_FAMILIES.copy)
    restrictions: Mapping[str, float] = field(default_factory=RESTRICTION_SCORES.copy)
    exceptions: Mapping[str, float] = field(default_factory=EXCEPTION_SCORES.copy)

    def family(self, identifier: str) -> str:
        """Return the family of an identifier such as `gpl-2.0-only` by longest prefix match."""
        matches = (
            name
            for name in self.restrictions
            if f"{identifier}-".startswith(f"{name}-")
        )
        return max(matches, key=len, default=UNKNOWN)

    def restriction(self, identifier: str, exception: str | None = None) -> float:
        """Return the restriction score of a licence or family, capped by any known exception."""
        base_score = self.restrictions.get(self.family(identifier))
        return (
            1.0
            if base_score is None
            else min(base_score, self.exceptions.get(exception, 1.0))
        )


def scan_licenses(
    docs: DataFrame, policy: LicensePolicy = LicensePolicy(), text_column: str = "text"
) -> DataFrame:
    """Scan each document for licences and add `n_words`, `findings` and `restriction` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive
    for A-Z. `findings` lists every phrase match in order, including overlaps, with its zero-based
    start index (`word`), the `phrase`, the licence `families` and their `restriction` score. For an
    SPDX tag, the last two come from the expression after it; a malformed expression is `unknown`.

    A row's `restriction` is the maximum over its findings, or null if there are none. Null or empty
    text has no words and no findings. Rows are scanned independently, so duplicates and empty input
    need no special handling. Input columns are preserved unless an output column has the same name.
    """
    scan_udf = make_text_udf(
        lambda: _make_scanner(policy), from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    )
    return with_struct_fields(docs, scan_udf(column(text_column)))


def _make_scanner(policy: LicensePolicy) -> Kernel:
    automaton = ahocorasick.Automaton()
    for phrase in (SPDX_TAG, *policy.notices):
        pattern = SpacedWords.split(pa.array([phrase]), _SEPARATORS).content
        automaton.add_word(
            " " + pattern.decode("latin-1"), (phrase, pattern.count(b" "))
        )
    automaton.make_automaton()

    def scan(texts: pa.Array) -> pa.Array:
        words = SpacedWords.split(texts, _SEPARATORS)
        matches = [[] for _ in range(len(texts))]
        for end, (phrase, length) in automaton.iter(
            " " + words.content.decode("latin-1")
        ):
            last_word = np.searchsorted(words.word_bounds, end) - 1
            row = np.searchsorted(words.text_bounds, last_word, "right") - 1
            first_word = last_word - length + 1 - words.text_bounds[row]
            if first_word >= 0:
                matches[row].append((first_word, phrase, words.source_ends[last_word]))
        results = []
        for row, n_words in enumerate(np.diff(words.text_bounds)):
            source = texts[row].as_buffer().to_pybytes() if matches[row] else b""
            findings = [
                _build_finding(source, *match, policy) for match in sorted(matches[row])
            ]
            results.append(
                (
                    n_words,
                    findings,
                    max((finding[-1] for finding in findings), default=None),
                )
            )
        return pa.array(results, _SCAN_RESULT_TYPE)

    return scan


def _build_finding(
    source: bytes, word_index: int, phrase: str, end: int, policy: LicensePolicy
) -> tuple:
    if phrase != SPDX_TAG:
        return (
            word_index,
            phrase,
            [policy.notices[phrase]],
            policy.restriction(policy.notices[phrase]),
        )
    try:
        postfix = to_postfix(source, _AFTER_TAG.match(source, end).end())
        score, license_ids = evaluate(postfix, policy.restriction)
    except MalformedExpressionError:
        return word_index, phrase, [UNKNOWN], 1.0
    return (
        word_index,
        phrase,
        sorted({policy.family(license_id) for license_id in license_ids}),
        score,
    )
