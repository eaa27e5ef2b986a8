"""Strict parsers for the text fields of a feed.

Each takes a column name. Leading and trailing spaces are ignored, and malformed values parse to null. Spark's
casts alone are too permissive for an audit trail: they accept ``1e3``, ``NaN``, ``4d`` and ``2024-1``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FieldReader = Callable[[str], Column]

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)


def _parse_if_matches(name: str, pattern: str, parse_expr: str) -> Column:
    return F.expr(
        rf"CASE WHEN `{name}` RLIKE r'^ *{pattern} *\z' THEN {parse_expr} END"
    )


def as_text(name: str) -> Column:
    """Return the text unchanged, or null if empty."""
    return F.expr(f"CASE WHEN `{name}` != '' THEN `{name}` END")


def as_code(name: str) -> Column:
    """Return the trimmed, uppercased text, or null if the input is empty."""
    return F.expr(f"CASE WHEN `{name}` != '' THEN upper(trim(`{name}`)) END")


def as_number(name: str) -> Column:
    """Parse a double from an optional sign and digits with at most one decimal point. Negative zero becomes zero."""
    return _parse_if_matches(name, NUMBER_PATTERN, f"try_cast(`{name}` AS DOUBLE) + 0D")


def as_integer(name: str) -> Column:
    """Parse an integer, truncating toward zero (``07`` and ``7.9`` become 7). Return null on 32-bit overflow."""
    return _parse_if_matches(
        name, NUMBER_PATTERN, f"try_cast(try_cast(`{name}` AS DOUBLE) AS INT)"
    )


def as_date(name: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _parse_if_matches(name, DATE_PATTERN, f"try_cast(`{name}` AS DATE)")


def as_timestamp(name: str) -> Column:
    """Parse a UTC timestamp from a date, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    return _parse_if_matches(
        name,
        TIMESTAMP_PATTERN,
        f"try_cast(rpad(trim(`{name}`), 19, ' 00:00:00') || 'Z' AS TIMESTAMP)",
    )


def as_day_of_time(name: str) -> Column:
    """Parse the date part of a value in the format accepted by `as_timestamp`."""
    return _parse_if_matches(name, TIMESTAMP_PATTERN, f"try_cast(`{name}` AS DATE)")


def to_utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds(`{name}`) / 86400) AS INT))"
    )
