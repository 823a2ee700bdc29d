"""Test licence expression evaluation and compare notice detection with a brute-force search."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from lendwatch.llm.license_expressions import (
    MalformedExpressionError,
    evaluate,
    to_postfix,
)
from lendwatch.llm.licenses import NOTICE_FAMILIES, LicensePolicy, scan_licenses
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    make_documents,
    get_physical_plan,
    generate_text,
)


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("MIT", 0.1),
        ("MIT OR GPL-3.0-only", 0.1),
        ("mit and gpl-2.0+", 0.6),
        ("MIT OR Apache-2.0 AND AGPL-3.0", 0.1),
        ("(MIT OR Apache-2.0) AND AGPL-3.0", 0.7),
        ("MIT AND GPL-2.0-only WITH Classpath-exception-2.0", 0.4),
        ("GPL-2.0-only WITH made-up-exception", 0.6),
        ("CC-BY-NC-SA-4.0 OR LicenseRef-made-up", 0.9),
        ("Apache-2.0 */ AND GPL-3.0", 0.2),
        ("(" * 3_000 + "CC0-1.0" + ")" * 3_000, 0.0),
    ],
    ids=lambda value: str(value)[:40],
)
def test_evaluates_expression_restriction(expression, restriction):
    assert (
        evaluate(to_postfix(expression.encode()), LicensePolicy().restriction)[0]
        == restriction
    )


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "AND MIT", "(MIT", "()", "(A OR B) WITH C"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpressionError):
        evaluate(to_postfix(expression.encode()), LicensePolicy().restriction)


def test_finds_every_phrase_occurrence(spark):
    rng = random.Random(0)
    words = "CC by cc BY nc sa MIT license apache License licenses émit cc0".split()
    separators = (" ", "-", "\n * ", "_", ", ", " ")
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(40)
    ]
    texts += [
        "ends with mit",
        "license comes first",
        generate_text(0, 300_000) + " MIT License",
    ]
    actual = (
        scan_licenses(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )

    for text, row in zip(texts, actual, strict=True):
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        phrases = [phrase.split() for phrase in NOTICE_FAMILIES]
        expected = [
            (i, " ".join(phrase))
            for phrase in phrases
            for i, word in enumerate(tokens)
            if word == phrase[0] and tokens[i : i + len(phrase)] == phrase
        ]
        assert row.n_words == len(tokens)
        assert [(finding.word, finding.phrase) for finding in row.findings] == sorted(
            expected
        )


def test_handles_spdx_tags_and_edge_cases(spark):
    tagged_text = "é /* SPDX-License-Identifier: (MIT OR GPL-3.0-only) */\nAND AGPL-3.0"
    texts = [tagged_text, tagged_text, "spdx-license-identifier: MIT OR", "", None]
    docs = make_documents(spark, [(None, text) for text in texts]).withColumn(
        "findings", lit(1)
    )
    scanned_df = scan_licenses(docs)
    rows = scanned_df.collect()
    assert [row.restriction for row in rows] == [0.1, 0.1, 1.0, None, None]
    assert [row.findings[0].families for row in rows[1:3]] == [
        ["gpl", "mit"],
        ["unknown"],
    ]
    assert [(row.n_words, row.findings) for row in rows[3:]] == [(0, []), (0, [])]
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_licenses(make_documents(spark, [])).collect() == []
