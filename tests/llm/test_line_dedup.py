"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_if

from lendwatch.llm import line_dedup
from lendwatch.llm.edit_distance import bounded_edit_distance
from lendwatch.llm.line_dedup import LineMatchConfig, dedup_lines, drop_duplicate_lines
from tests.llm.builders import make_documents, generate_text


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(line: str, edits: int, rng: random.Random) -> str:
    """Apply up to `edits` random character insertions, deletions or substitutions to a line."""
    for _ in range(edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(("", "a", "é", "🙂"))
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1_500)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 7))
def test_bounded_edit_distance_is_exact_within_limit(left, right, limit):
    distance = levenshtein(left, right)
    assert bounded_edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_probes_hit_indexed_segment_of_shorter_or_equal_length_match(edits):
    rng = random.Random(edits)
    config = LineMatchConfig(edits, min_length=1)
    for _ in range(2_000):
        line = "".join(rng.sample("bcdfghjklmnpqrstvwxz", rng.randint(edits + 1, 20)))
        shorter, longer = sorted((line, add_typos(line, edits, rng)), key=len)
        segments = config.substrings(len(shorter))[: edits + 1]
        indexed = {(index, shorter[start:end]) for index, start, end in segments}
        assert indexed & {
            (index, longer[a:b]) for index, a, b in config.substrings(len(longer))
        }


def test_removed_lines_reference_earliest_match(spark):
    rng = random.Random(0)
    base_lines = (
        [generate_text(seed, 3) for seed in range(8)]
        + ["the same start, " * 2] * 5
        + ["", "ab"]
    )
    noisy_lines = [
        add_typos(rng.choice(base_lines), rng.randrange(4), rng) for _ in range(240)
    ]
    texts = [noisy_lines[start : start + 6] for start in range(0, 240, 6)]
    docs = make_documents(
        spark, reversed([(n, "\n".join(lines)) for n, lines in enumerate(texts)])
    )
    result_df = dedup_lines(
        docs, LineMatchConfig(2, min_length=6, rows_per_slice=8)
    ).orderBy("doc_id")

    seen_lines = []
    for lines, row in zip(texts, result_df.collect(), strict=True):
        removed = {}
        for line_number, line in enumerate(lines):
            for *source, candidate in seen_lines if line.strip() else ():
                distance = (
                    levenshtein(line, candidate)
                    if abs(len(line) - len(candidate)) <= 2
                    else 3
                )
                if distance <= (2 if min(len(line), len(candidate)) >= 6 else 0):
                    removed[line_number] = (line_number, *source, distance)
                    break
            seen_lines.append((row.doc_id, line_number, line))
        assert row.removed_lines == list(removed.values())
        assert row.text == "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        assert row.n_lines == 6


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    map_tiles = line_dedup.map_tiles
    template = "Your order has been sent; its number is {:018x}."
    lines = [template.format(rng.getrandbits(72)) for _ in range(3_000)]
    lines += [add_typos(line, 2, rng) for line in lines[:300]]

    def map_tiles_spy(tiled_df, *args):
        pairs_per_tile = tiled_df.groupBy("tile").agg(
            count_if("probing") * count_if("indexed")
        )
        pair_counts.append(sum(count for _, count in pairs_per_tile.collect()))
        return map_tiles(tiled_df, *args)

    monkeypatch.setattr(line_dedup, "map_tiles", map_tiles_spy)
    result_df = dedup_lines(
        make_documents(spark, enumerate(lines)), LineMatchConfig(rows_per_slice=64)
    )
    removed = result_df.selectExpr(
        "doc_id", "explode(removed_lines.source_id)"
    ).collect()
    assert sorted(removed) == [(3_000 + n, n) for n in range(300)]
    assert pair_counts[-1] < len(lines) ** 2 / 10


def test_handles_edge_cases(spark):
    shared = generate_text(0, 8)
    long_line = generate_text(1, 20_000)
    cases = [
        (1, f"{shared}\n\n \nown\n", f"{shared}\n\n \nown\n"),
        (1, f"{shared}\n\n \nown\n", f"{shared}\n\n \nown\n"),
        (2, f"{shared}\r\n\n \nowl\nowl", "\n \nowl"),
        (3, long_line, long_line),
        (4, f"x{long_line}y\nrest", "rest"),
        (5, None, None),
        (6, "", ""),
        (None, f"{shared}\nunnamed", "unnamed"),
    ]
    docs = make_documents(
        spark, [case[:2] for case in cases] + [(7, f"own\n\n{shared}")]
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    rows = deduped_df.orderBy(deduped_df.doc_id.asc_nulls_last()).collect()
    assert [(row.doc_id, row.text) for row in rows] == [case[::2] for case in cases]


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
