"""Helpers for data-derived column names, which may contain dots, spaces or backticks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def string_array_literal(names: Iterable[str]) -> Column:
    """Return `names` as an array literal, typed `array<string>` even when empty."""
    return lit(list(names)).cast("array<string>")
