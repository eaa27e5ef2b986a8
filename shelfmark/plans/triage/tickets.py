"""Text parsing for exported tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.rich_text import (
    extract_description_nodes,
    extract_issue_fields,
)
from shelfmark.functions.text import parse_ticket_requests, extract_keywords


def parse_tickets(issues_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``readable``, ``summary``, ``description``, ``keywords`` and the two request lists.

    A malformed payload yields empty strings and arrays.
    """
    parsed_df = (
        issues_df.withColumn("payload", extract_issue_fields("payload"))
        .select("*", "payload.*")
        .drop("payload")
    )
    keywords = extract_keywords(F.concat_ws(" ", "summary", "description"))
    return parsed_df.select(
        "*", keywords.alias("keywords"), *parse_ticket_requests("description")
    )


def explode_rich_text_nodes(issues_df: DataFrame) -> DataFrame:
    """Return one row per node of each rich-text description, at any nesting depth."""
    return issues_df.select("issue_id", F.inline(extract_description_nodes("payload")))


def explode_column_requests(tickets_df: DataFrame) -> DataFrame:
    """Return one row per ticket and requested ``column_name`` (uppercased), with ``adds`` and ``removes`` flags."""
    request_cols = {
        name: F.expr(f"transform({name}, column -> upper(column))")
        for name in ("add_columns", "remove_columns")
    }
    return (
        tickets_df.withColumns(request_cols)
        .withColumn(
            "column_name", F.explode(F.array_remove(F.array_union(*request_cols), ""))
        )
        .withColumn("adds", F.expr("array_contains(add_columns, column_name)"))
        .withColumn("removes", F.expr("array_contains(remove_columns, column_name)"))
    )
