"""Test blocklist histories and the as-of join. All hosts are fictional."""

import random
from bisect import bisect_right
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
)

from lendwatch.llm.url_filter import (
    PERIOD_RATIO,
    explode_by_period,
    flag_blocked_captures,
    period_length,
    build_validity_intervals,
)
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    with_conflicting_columns,
)

SECONDS_PER_DAY = 86_400


def make_blocklist_history(spark, rows):
    """Build a blocklist history DataFrame from rows with times given in days since the epoch."""
    schema = "list_name string, pattern string, action string, effective_at int, expires_at int"
    timestamps = {
        name: timestamp_seconds(col(name) * SECONDS_PER_DAY)
        for name in ("effective_at", "expires_at")
    }
    return make_dataframe(spark, rows, schema).withColumns(timestamps)


def make_captures(spark, rows):
    df = make_dataframe(
        spark, ((n, *row) for n, row in enumerate(rows)), "n int, url string, day int"
    )
    return with_conflicting_columns(
        df.withColumn("fetched_at", timestamp_seconds(col("day") * SECONDS_PER_DAY))
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "HTTP://A.example:80/", "block", 1, None),
        ("spam", "a.example", "block", 1, 3),
        ("spam", "a.example", "allow", 1, None),
        ("spam", "a.example", "remove", 100, None),
        ("spam", "*.a.example", "Allow", 105, 110),
        ("spam", "a.example", "block", 400, None),
        ("ads", "a.example", "block", 50, 50),
        ("ads", "a.example", "block", None, None),
        ("ads", None, "block", 1, None),
        (None, "b.example//x/", "block", 2, None),
    ]
    days = [unix_seconds(name) / SECONDS_PER_DAY for name in ("valid_from", "valid_to")]
    result_df = build_validity_intervals(
        make_blocklist_history(spark, entries * 2)
    ).select("pattern", *days, "action")
    assert sorted(result_df.collect()) == [
        ("a.example", 1, 100, "block"),
        ("a.example", 105, 110, "allow"),
        ("a.example", 400, None, "block"),
        ("b.example/x", 2, None, "block"),
    ]


def test_blocked_flags_match_history_replay(spark):
    rng = random.Random(0)
    hosts = ("example", "a.example", "w.a.example", "ba.example")
    paths = ("", "/x", "/x/y", "/xy")
    priority = {"remove": 0, "allow": 1, "block": 2}
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            action,
            day,
            day + duration,
        )
        for action in priority
        for day, duration in (
            (rng.randrange(200), rng.choice((5, 40, 999))) for _ in range(40)
        )
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(220)) for _ in range(600)
    ]

    def replay_history(host: str, path: str, day: int) -> tuple:
        latest_entries = {}
        for entry in sorted(
            entries, key=lambda row: (row[3], priority[row[2]], row[4])
        ):
            if entry[3] <= day:
                latest_entries[entry[:2]] = entry
        matches = []
        for name, pattern, action, _, expiry in latest_entries.values():
            domain = pattern.split("/")[0]
            path_prefix = pattern[len(domain) :]
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{path_prefix}/"
            )
            if is_match and action != "remove" and day < expiry:
                matches.append(
                    (len(domain), len(path_prefix), action == "block", name, pattern)
                )
        return max(matches)[2:] if matches else (False, None, None)

    captures_df = make_captures(
        spark, [(f"https://{host}{path}?q=/x", day) for host, path, day in captures]
    )
    flagged_df = flag_blocked_captures(
        captures_df, make_blocklist_history(spark, entries), period=timedelta(days=7)
    )
    actual = flagged_df.orderBy("n").select("blocked", "list_name", "pattern").collect()
    assert actual == [replay_history(*capture) for capture in captures]


def test_edge_case_captures_preserve_row_count_and_columns(spark):
    cases = [
        (" HTTPS://user:made-up@WWW.Bad.Example.:8443/a//b#top", 5, True),
        ("bad.example", 5, True),
        ("bad.example", 5, True),
        ("https://bad.example/" + "deep/" * 50_000, 5, True),
        ("http://[2001:DB8::1]:80/", 5, True),
        ("https://bad.example@good.example/", 5, False),
        ("https://good.example/?next=https://bad.example", 5, False),
        ("https://bad.example", 4, False),
        ("https://bad.example", None, False),
        ("", 5, False),
        (None, 5, False),
    ]
    entries = make_blocklist_history(
        spark, [("l", p, "block", 5, None) for p in ("bad.example", "[2001:db8::1]")]
    )
    captures_df = make_captures(spark, [case[:2] for case in cases]).withColumn(
        "blocked", lit("old")
    )
    actual = (
        flag_blocked_captures(captures_df, entries.drop("expires_at"))
        .orderBy("n")
        .collect()
    )
    assert [row.blocked for row in actual] == [case[2] for case in cases]
    assert all(row[name] == "mine" for row in actual for name in CONFLICTING_COLUMNS)


def test_handles_empty_inputs(spark):
    entries = make_blocklist_history(spark, [("l", "a", "block", 0, None)])
    captures_df = make_captures(spark, [("a", 1)])
    assert flag_blocked_captures(captures_df.limit(0), entries).count() == 0
    assert [
        row.blocked
        for row in flag_blocked_captures(captures_df, entries.limit(0)).collect()
    ] == [False]


def make_alternating_history(spark):
    """Return one host's alternating block/allow entries and their times, a microsecond to days apart."""
    rng = random.Random(3)
    change_times = list(
        accumulate((int(10 ** rng.uniform(0, 11.5)) for _ in range(3_000)), initial=-9)
    )
    rows = [
        ("spam", "a.example", ("block", "allow")[n % 2], ts)
        for n, ts in enumerate(change_times)
    ]
    entries = make_dataframe(
        spark, rows, "list_name string, pattern string, action string, micros long"
    )
    return entries.withColumn("effective_at", timestamp_micros("micros")), change_times


def test_frequently_changing_pattern_is_flagged_correctly_at_interval_boundaries(spark):
    entries, change_times = make_alternating_history(spark)
    rows = [
        ("http://a.example/", ts + offset)
        for ts in change_times
        for offset in (-1, 0, 1)
    ]
    captures_df = make_dataframe(spark, rows, "url string, micros long")
    flagged_df = flag_blocked_captures(
        captures_df.withColumn("fetched_at", timestamp_micros("micros")), entries
    )
    expected = [(ts, bisect_right(change_times, ts) % 2 == 1) for _, ts in rows]
    assert sorted(flagged_df.select("micros", "blocked").collect()) == sorted(expected)


def test_frequently_changing_pattern_has_bounded_intervals_per_period(spark):
    entries, change_times = make_alternating_history(spark)
    max_period = 30 * SECONDS_PER_DAY * 10**6
    intervals = build_validity_intervals(entries).withColumn(
        "period_length", period_length(max_period)
    )
    exploded_df = explode_by_period(
        intervals, max_period, list(range(-1, change_times[-1] // max_period + 1))
    )
    sizes = [
        row["count"]
        for row in exploded_df.groupBy("period_length", "period").count().collect()
    ]
    assert max(sizes) <= PERIOD_RATIO + 2
    assert len(change_times) <= sum(sizes) <= 2 * len(change_times)


def test_rejects_zero_length_period(spark):
    with pytest.raises(ValueError):
        flag_blocked_captures(
            make_captures(spark, []),
            make_blocklist_history(spark, []),
            period=timedelta(0),
        )
