"""Triage jobs over a source's tickets, source files and repository hints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.text import parse_comment_requests
from shelfmark.plans.feeds.headers import summarize_delivered_columns, get_feed_files
from shelfmark.plans.triage import backlog, files, patches, ranking, tickets
from shelfmark.sources.tables import read_table, read_tables

TABLES = ("issues", "source_files", "repo_hints")


def issue_text_extract(spark: SparkSession, source: str) -> DataFrame:
    """Extract each ticket's summary and description as plain text, flattening rich text."""
    tickets_df = tickets.parse_tickets(read_table(spark, source, "issues"))
    return tickets_df.select("issue_id", "readable", "summary", "description")


def issue_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Return each ticket's distinct lowercase words of three or more characters, in ascending order."""
    tickets_df = tickets.parse_tickets(read_table(spark, source, "issues"))
    return tickets_df.select("issue_id", F.sort_array("keywords").alias("keywords"))


def issue_column_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return the column additions and removals requested in each ticket's description."""
    return tickets.parse_tickets(read_table(spark, source, "issues")).select(
        "issue_id", *backlog.REQUEST_LISTS
    )


def rich_text_nodes(spark: SparkSession, source: str) -> DataFrame:
    """Explode rich-text descriptions into nodes so that headings, lists and code blocks can be queried."""
    return tickets.explode_rich_text_nodes(read_table(spark, source, "issues"))


def source_comment_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return the column additions and removals requested in each source file's marker comments."""
    return read_table(spark, source, "source_files").select(
        "source_file_id", *parse_comment_requests("source_text")
    )


def source_include_closure(spark: SparkSession, source: str) -> DataFrame:
    """Return each notebook's direct and transitive includes, to identify the jobs affected by a fix."""
    return files.compute_include_closure(read_table(spark, source, "source_files"))


def fixable_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the candidates for a fix: source files whose names end in ``.py`` or ``.sql``."""
    candidates_df = files.get_candidate_files(read_table(spark, source, "source_files"))
    return candidates_df.select("source_file_id", "repo_id", "file_name")


def hinted_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the candidate files mentioned in their repository's hint text."""
    source_files_df, hints_df = read_tables(spark, source, "source_files", "repo_hints")
    candidates_df = files.with_hint_points(
        files.get_candidate_files(source_files_df), hints_df
    )
    return candidates_df.where("hint_points > 0").select(
        "source_file_id", "repo_id", "file_name"
    )


def keyword_file_matches(spark: SparkSession, source: str) -> DataFrame:
    """Match each repository's ticket keywords to the candidate file names that contain them."""
    return backlog.count_keyword_usage(
        *read_tables(spark, source, "issues", "source_files")
    )


def issue_file_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score and rank the relevant candidate files for each ticket, with a breakdown of each score."""
    issues_df, source_files_df, hints_df = read_tables(spark, source, *TABLES)
    return ranking.compute_relevance_scores(
        backlog.materialize_tickets(issues_df),
        backlog.prepare_ranking_candidates(source_files_df, hints_df),
    )


def issue_best_file(spark: SparkSession, source: str) -> DataFrame:
    """Find the file in each ticket's repository that is most likely to need the fix."""
    return backlog.find_best_file_per_issue(*read_tables(spark, source, *TABLES))


def issue_triage(spark: SparkSession, source: str) -> DataFrame:
    """Return each ticket with its plain text, top-ranked source file and the columns to add or remove there."""
    return backlog.triage_issues(*read_tables(spark, source, *TABLES))


def file_column_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate column requests per source file, flagging conflicts and columns the file already mentions."""
    return backlog.build_column_backlog(*read_tables(spark, source, *TABLES))


def requested_feed_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report whether, and since when, the audit feed delivers each column that tickets ask to add."""
    issues_df, entries_df = read_tables(spark, source, "issues", "feed_files")
    return backlog.match_feed_column_requests(
        issues_df, summarize_delivered_columns(get_feed_files(entries_df))
    )


def triage_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Measure per repository how often the keyword ranking identifies the file that was actually fixed."""
    return backlog.evaluate_rule_accuracy(*read_tables(spark, source, *TABLES))


def issue_patch_proposals(spark: SparkSession, source: str) -> DataFrame:
    """Draft a patch per ticket: its top-ranked file with the requested column changes, plus the submission text."""
    return patches.build_patch_proposals(*read_tables(spark, source, *TABLES))
