"""Point-in-time URL filtering: check each capture against the block and allow lists at fetch time.

Each list is a change log of entries with these columns:

- `list_name`: the list identifier. Each list has its own history.
- `pattern`: a domain, which also matches its subdomains, and an optional path, which also matches
  its subpaths: `example.org`, `blog.example.org/drafts`.
- `action`: `block` or `allow`. Any other value, such as `remove`, removes the pattern from the list.
- `effective_at`: when the entry takes effect, superseding the pattern's previous entry.
- `expires_at` (optional column): when the entry expires; null means never.

Only built-in Spark SQL functions are used, and both the lists and the captures may be large.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

from lendwatch.frames import collect_small
from lendwatch.functions.names import column
from lendwatch.llm.columns import digest, with_lookup
from lendwatch.sources.scratch import materialize

BLOCK, ALLOW = "block", "allow"

# Ratio between consecutive period (time bucket) lengths.
PERIOD_RATIO = 64

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#]*)?"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log to `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    Intervals are half-open, [valid_from, valid_to), with a null `valid_to` if open-ended. Patterns
    are normalised by stripping the scheme, port, query and empty parts and lowercasing the host.

    Entries without a host or a date are dropped. Entries with the same list, pattern and timestamp
    are deduplicated by preferring block over allow over removal, then the latest expiry.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    action = lower(trim("action"))
    normalised = entries.filter(size(labels) > 0).select(
        struct("list_name", _build_pattern(labels, segments).alias("pattern")).alias(
            "rule"
        ),
        col("effective_at").try_cast("timestamp").alias("valid_from"),
        struct(
            when(action.isin(BLOCK, ALLOW), action).alias("action"),
            expiry.try_cast("timestamp").isNull().alias("lasts"),
            expiry.try_cast("timestamp").alias("expires_at"),
        ).alias("state"),
    )
    changes = materialize(
        normalised.filter(col("valid_from").isNotNull())
        .groupBy(
            "rule",
            floor(unix_seconds("valid_from") / 3_600).alias("hour"),
            "valid_from",
        )
        .agg(F.max("state").alias("state"))
    )
    # Find the next change within each hour, then across hours, so that no single task has to
    # sort the full history of a frequently updated pattern.
    across_hours = Window.partitionBy("rule").orderBy("hour")
    hour_starts = changes.groupBy("rule", "hour").agg(
        F.min("valid_from").alias("start")
    )
    next_starts = hour_starts.select(
        "rule", "hour", lead("start").over(across_hours).alias("later")
    )
    within_hour = Window.partitionBy("rule", "hour").orderBy("valid_from")
    replaced_at = coalesce(lead("valid_from").over(within_hour), col("later"))
    intervals = changes.join(next_starts, ["rule", "hour"]).select(
        "rule.*",
        "state.action",
        "valid_from",
        least(replaced_at, col("state.expires_at")).alias("valid_to"),
    )
    return intervals.filter(
        "action IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
    period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Add `blocked`, and the `list_name`, `pattern` and `listed_since` of the best matching entry.

    Entries that match the URL and are valid at fetch time are ranked by longest domain, then
    longest path, then block over allow, then list name descending. A capture with no match, or
    with a null or unparseable URL or timestamp, is not blocked and has nulls in the other three
    columns. All input rows, including duplicates, and all input columns are preserved, except that
    the four output columns overwrite any of the same name. Either input may be empty.

    The as-of join is an equi-join on pattern and time bucket (`period`), so a capture is compared
    only with intervals that overlap its period. Short intervals use shorter periods, which bounds
    the comparisons however often a pattern changes. The period length does not affect the result.
    Both sides use plain shuffles, so adaptive query execution can split a skewed host across tasks.
    """
    if period <= timedelta(0):
        raise ValueError(f"a period must have a positive length, not {period}")
    url = column(url_column)
    time = column(time_column).try_cast("timestamp")
    key = digest(url, time)
    max_length = period // timedelta(microseconds=1)
    intervals = materialize(
        build_validity_intervals(entries).withColumns(
            {
                "n_labels": size(_host_labels(col("pattern"))),
                "n_segments": size(_path_segments(col("pattern"))),
                "period_length": period_length(max_length),
            }
        )
    )
    lookups = captures.filter(url.isNotNull() & time.isNotNull()).select(
        key.alias("key"),
        time.alias("time"),
        _host_labels(url).alias("labels"),
        _path_segments(url).alias("segments"),
    )
    distinct_shapes = intervals.select(
        "n_labels", "n_segments", "period_length"
    ).distinct()
    shapes = collect_small(distinct_shapes, "shapes of entries")
    distinct_periods = lookups.select(_period_index("time", lit(max_length))).distinct()
    periods = [
        index for index, in collect_small(distinct_periods, "periods with captures")
    ]

    matches = (
        lookups.select("key", "time", inline(_candidate_patterns(shapes)))
        .withColumn("period", _period_index("time", col("period_length")))
        .join(
            explode_by_period(intervals, max_length, periods),
            ["pattern", "period_length", "period"],
        )
        .filter("time >= valid_from AND (valid_to IS NULL OR time < valid_to)")
    )
    precedence = struct(
        "n_labels", "n_segments", "action", "list_name", "pattern", "valid_from"
    )
    best_matches = (
        matches.groupBy("key")
        .agg(F.max(precedence).alias("entry"))
        .select("key", "entry.*")
    )
    return with_lookup(captures, key, materialize(best_matches), _decision_columns)


def period_length(max_length: int) -> Column:
    """Return the shortest period length (microseconds) that fits an interval, or `max_length`."""
    lengths = [max_length]
    while lengths[-1] >= PERIOD_RATIO:
        lengths.append(lengths[-1] // PERIOD_RATIO)
    duration = unix_micros("valid_to") - unix_micros("valid_from")
    candidates = (when(duration <= length, length) for length in reversed(lengths))
    return coalesce(*candidates, lit(max_length)).cast("long")


def explode_by_period(
    intervals: DataFrame, max_length: int, capture_periods: list[int]
) -> DataFrame:
    """Explode each interval into one row per overlapping `period` of its `period_length`.

    Intervals for the same list and pattern are disjoint, so at most `PERIOD_RATIO` + 2 share a
    period. Intervals may be open-ended, so periods of `max_length` are limited to `capture_periods`.
    """
    length = col("period_length")
    first = _period_index("valid_from", length)
    last = _period_index("valid_to", length)
    matching_periods = F.filter(
        lit(capture_periods).cast("array<long>"),
        lambda index: index.between(first, coalesce(last, index)),
    )
    periods = when(length == max_length, matching_periods).otherwise(
        sequence(first, last)
    )
    return intervals.withColumn("period", explode(periods))


def _period_index(time_column: str, length: Column) -> Column:
    return floor(unix_micros(time_column) / length)


def _decision_columns(entry: Column) -> dict[str, Column]:
    return {
        "blocked": entry["action"].eqNullSafe(BLOCK),
        "list_name": entry["list_name"],
        "pattern": entry["pattern"],
        "listed_since": entry["valid_from"],
    }


def _candidate_patterns(shapes: list[tuple[int, int, int]]) -> Column:
    """Build a URL's candidate (`pattern`, `period_length`) join keys for the shapes in the lists.

    A shape is a tuple of (host label count, path segment count, period length).
    """
    labels = col("labels")
    segments = col("segments")

    def build_join_key(shape: Column) -> Column:
        n_labels = shape[0].cast("int")
        n_segments = shape[1].cast("int")
        pattern = _build_pattern(
            F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n_segments)
        )
        return struct(pattern.alias("pattern"), shape[2].alias("period_length"))

    applicable_shapes = F.filter(
        lit([list(shape) for shape in shapes]).cast("array<array<long>>"),
        lambda shape: (size(labels) >= shape[0]) & (size(segments) >= shape[1]),
    )
    return transform(applicable_shapes, build_join_key)


def _host_labels(url: Column) -> Column:
    return regexp_extract_all(
        lower(regexp_extract(url, _URL_PATTERN, 1)), lit(r"[^.*]+"), 0
    )


def _path_segments(url: Column) -> Column:
    return array_remove(split(rtrim(regexp_extract(url, _URL_PATTERN, 2)), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
