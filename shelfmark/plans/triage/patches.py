"""Patch proposals for a ticket backlog, returned as rows for review. Nothing is written to any repository."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.source_edits import edit_columns
from shelfmark.plans.triage.backlog import triage_issues

IDENTIFIER = r"^[A-Za-z_]\w*$"


def build_patch_proposals(
    issues: DataFrame, files: DataFrame, hints: DataFrame
) -> DataFrame:
    """Build each ticket's branch name, commit title, pull request body and ``patched_text`` for its best-matching file.

    A requested column is listed in ``skipped`` if it is not a valid identifier or is requested for both addition and
    removal. ``patched_text`` is null unless ``status`` is ``patched``; the other statuses are ``no_file``,
    ``no_request`` and ``no_change``.
    """
    ticket_key = F.coalesce(
        F.get_json_object("payload", "$.key"), F.col("issue_id").cast("string")
    )
    triaged = triage_issues(issues, files, hints).join(
        issues.select("issue_id", ticket_key.alias("ticket")), "issue_id"
    )
    requests = triaged.withColumns(
        {
            "added": _valid_identifiers("add_columns", "remove_columns"),
            "removed": _valid_identifiers("remove_columns", "add_columns"),
        }
    )
    has_requests = F.size("added") + F.size("removed") > 0
    proposals = requests.join(
        files.select("source_file_id", "source_text"), "source_file_id", "left"
    )
    edited_text = edit_columns(F.col("source_text"), F.col("added"), F.col("removed"))
    proposals = proposals.withColumn("edited", F.when(has_requests, edited_text))

    has_changes = F.col("edited") != F.col("source_text")
    status = (
        F.when(F.isnull("source_file_id"), "no_file")
        .when(~has_requests, "no_request")
        .when(has_changes, "patched")
    )
    return proposals.select(
        "issue_id",
        "source_file_id",
        "file_name",
        status.otherwise("no_change").alias("status"),
        F.col("added").alias("add_columns"),
        F.col("removed").alias("remove_columns"),
        F.expr(
            "array_except(add_columns || remove_columns, added || removed) AS skipped"
        ),
        F.expr(r"'fb_' || regexp_replace(ticket, r'[^\w-]+', '-') AS branch"),
        F.expr(
            r"trim(regexp_replace('fix(' || ticket || '): ' || summary, r'\s+', ' ')) AS commit_title"
        ),
        F.expr(r"'Ticket: ' || ticket || '\n\n' || description AS pull_request_body"),
        F.when(has_changes, F.col("edited")).alias("patched_text"),
    )


def _valid_identifiers(requested_col: str, excluded_col: str) -> Column:
    """Return the distinct valid identifiers in `requested_col` that are not in `excluded_col`, ignoring case."""
    is_first_occurrence = f"array_position(transform({requested_col}, each -> upper(each)), upper(name)) = at + 1"
    has_no_conflict = f"NOT exists({excluded_col}, other -> upper(other) = upper(name))"
    return F.expr(
        f"filter({requested_col}, (name, at) -> name RLIKE r'{IDENTIFIER}' AND {is_first_occurrence} AND {has_no_conflict})"
    )
