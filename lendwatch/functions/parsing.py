"""Parse numbers, dates and lists from raw strings. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    sort_array,
    substring_index,
    transform,
    when,
)

# A number anywhere in a string, such as "about 41 yrs" or "52312.68_".
EMBEDDED_NUMBER = r"[-+]?[0-9]*\.?[0-9]+"
# A string containing only a decimal number, optionally padded with spaces.
PLAIN_DECIMAL = r"\A *+[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"
# Plain decimals with and without digits before the decimal point.
DECIMAL_WITH_INTEGER_PART = r"\A *+[-+]?+[0-9]++\.?+[0-9]*+ *+\z"
BARE_FRACTION = r"\A *+[-+]?+\.[0-9]++ *+\z"
DIGITS_AND_MINUS = r"\A[-0-9]*+\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An item in a comma-separated list, excluding surrounding Unicode whitespace.
LIST_ITEM = r"(?U)[^,\s\x1c-\x1f](?:[^,]*[^,\s\x1c-\x1f])?"


def is_blank(text: Column) -> Column:
    """Return whether a raw value is null or empty."""
    return text.isNull() | (text == "")


def null_if(text: Column, placeholder: str) -> Column:
    """Replace values that exactly match `placeholder` with null."""
    return nullif(text, lit(placeholder))


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of `pattern`; null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def embedded_number(text: Column) -> Column:
    """Extract the first number in `text` as a string; null if there is none."""
    return extract_or_null(text, EMBEDDED_NUMBER, 0)


def plain_number(text: Column) -> Column:
    """Return `text` if it is a plain decimal number that can be cast, otherwise null."""
    return when(text.rlike(PLAIN_DECIMAL), text)


def plain_integer(text: Column) -> Column:
    """Parse a `plain_number` as an integer, truncating the fraction; null on 32-bit overflow.

    The string is truncated before casting, since going through a double would round 0.999... up.
    """
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(DECIMAL_WITH_INTEGER_PART), integer_part).when(
        text.rlike(BARE_FRACTION), 0
    )


def castable_to_integers(*cols: Column | str) -> Column:
    """Return whether `try_cast` is guaranteed to match `plain_integer` for every given column."""
    return concat_ws("", *cols).rlike(DIGITS_AND_MINUS)


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date; null for invalid dates and other formats."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def loan_type_list(text: Column) -> Column:
    """A list such as "Boat Loan, and Pawn Loan" as a sorted array: boat_loan, pawn_loan.

    A type appears as often as it is named. Null gives an empty array.
    """
    comma_separated = replace(coalesce(text, lit("")), lit(" and "), lit(","))
    items = regexp_extract_all(comma_separated, lit(LIST_ITEM), 0)
    return sort_array(
        transform(items, lambda item: lower(replace(item, lit(" "), lit("_"))))
    )
