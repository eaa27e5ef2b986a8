"""Extract keywords and column change requests from tickets and source code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_KEYWORD_LENGTH = 3
KEYWORD_PATTERN = rf"[\p{{L}}\p{{N}}_]{{{MIN_KEYWORD_LENGTH},}}"

# Patterns for column change requests in tickets and marker comments. Group 1 captures the list of column names.
TICKET_ADD_PATTERN = r"(?:add|missing|include)\s+columns?\s*([A-Za-z0-9_', ]+)"
TICKET_REMOVE_PATTERN = r"remove\s+columns?\s*([A-Za-z0-9_', ]+)"
COMMENT_ADD_PATTERN = r"AI Suggestion.*?:.*?(?:add|include|missing)[^\n]*columns?[^:]*: ([A-Za-z0-9_', ]+)"
COMMENT_REMOVE_PATTERN = (
    r"AI Suggestion.*?:.*?remove[^\n]*columns?[^:]*: ([A-Za-z0-9_', ]+)"
)

# Ignore case, match any Unicode whitespace with \s, and treat only \n as a line terminator.
REQUEST_FLAGS = "(?iUd)"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using locale-independent Unicode rules. Plain ``lower`` uses the system locale, e.g. Turkish."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def extract_keywords(text: Column | str) -> Column:
    """Extract distinct lowercase tokens of three or more Unicode letters, numbers or underscores."""
    words = F.array_join(F.regexp_extract_all(text, F.lit(KEYWORD_PATTERN), 0), " ")
    return F.array_distinct(F.array_remove(F.split(lower_case(words), " "), ""))


def _extract_requested_columns(text: Column | str, pattern: str) -> Column:
    names = F.regexp_extract(F.coalesce(text, F.lit("")), REQUEST_FLAGS + pattern, 1)
    tokens = F.filter(F.split(names, ","), lambda token: F.trim(token) != "")
    return F.transform(tokens, lambda token: F.btrim(token, F.lit(" '")))


def parse_ticket_requests(description: Column | str) -> list[Column]:
    """Parse ``add_columns`` and ``remove_columns`` from a ticket's first request of each kind."""
    return [
        _extract_requested_columns(description, TICKET_ADD_PATTERN).alias(
            "add_columns"
        ),
        _extract_requested_columns(description, TICKET_REMOVE_PATTERN).alias(
            "remove_columns"
        ),
    ]


def parse_comment_requests(source_text: Column | str) -> list[Column]:
    """Parse ``add_columns`` and ``remove_columns`` from a file's first marker comment of each kind."""
    return [
        _extract_requested_columns(source_text, COMMENT_ADD_PATTERN).alias(
            "add_columns"
        ),
        _extract_requested_columns(source_text, COMMENT_REMOVE_PATTERN).alias(
            "remove_columns"
        ),
    ]


def merge_requests(first: Column | str, second: Column | str) -> Column:
    """Append the distinct names in `second` that are missing from `first`, preserving duplicates in `first`."""
    return F.concat(first, F.array_except(second, first))
