"""Batch triage and reporting for a ticket backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import empty_if_null
from shelfmark.functions.text import parse_comment_requests, lower_case, merge_requests
from shelfmark.operators.joins import null_safe_join
from shelfmark.plans.triage.files import (
    get_candidate_files,
    match_keywords,
    with_hint_points,
)
from shelfmark.plans.triage.ranking import find_best_files, rank_fixed_files
from shelfmark.plans.triage.tickets import parse_tickets, explode_column_requests
from shelfmark.sources.scratch import materialize

REQUEST_LISTS = ("add_columns", "remove_columns")


def prepare_candidates(files: DataFrame, hints: DataFrame) -> DataFrame:
    """Materialize the candidate files with their hint points and the column requests from their marker comments."""
    candidates = (
        get_candidate_files(files)
        .select("*", *parse_comment_requests("source_text"))
        .drop("source_text")
    )
    return materialize(with_hint_points(candidates, hints))


def prepare_ranking_candidates(files: DataFrame, hints: DataFrame) -> DataFrame:
    """Materialize the candidate columns needed for ranking, without reading the source text."""
    return materialize(
        with_hint_points(get_candidate_files(files.drop("source_text")), hints)
    )


def materialize_tickets(issues: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse tickets once and materialize the columns needed for ranking, plus `extra_cols`."""
    return materialize(
        parse_tickets(issues).select("issue_id", "repo_id", "keywords", *extra_cols)
    )


def triage_issues(issues: DataFrame, files: DataFrame, hints: DataFrame) -> DataFrame:
    """Return each ticket's plain text, best-matching source file and the columns to add or remove in that file."""
    return triage_with_candidates(issues, prepare_candidates(files, hints))


def triage_with_candidates(issues: DataFrame, candidates: DataFrame) -> DataFrame:
    """Like `triage_issues`, but takes the output of `prepare_candidates`. File requests come after ticket requests."""
    tickets = materialize_tickets(issues, "summary", "description", *REQUEST_LISTS)
    file_requests = candidates.selectExpr(
        "source_file_id",
        "file_name",
        *(f"{name} AS file_{name}" for name in REQUEST_LISTS),
    )
    best_files = find_best_files(tickets, candidates).join(
        file_requests, "source_file_id"
    )
    request_cols = (
        merge_requests(name, empty_if_null(f"file_{name}")).alias(name)
        for name in REQUEST_LISTS
    )
    return tickets.join(best_files, "issue_id", "left").select(
        "issue_id",
        "summary",
        "description",
        "source_file_id",
        "file_name",
        "score",
        *request_cols,
    )


def find_best_file_per_issue(
    issues: DataFrame, files: DataFrame, hints: DataFrame
) -> DataFrame:
    """Return each ticket's best-matching file and score, or nulls if its repository has no candidates."""
    tickets = materialize_tickets(issues)
    best_files = find_best_files(
        tickets, prepare_ranking_candidates(files, hints)
    ).join(files, "source_file_id")
    return tickets.join(best_files, "issue_id", "left").select(
        "issue_id", "source_file_id", "file_name", "score"
    )


def count_keyword_usage(issues: DataFrame, files: DataFrame) -> DataFrame:
    """For each keyword in a candidate's file name, count the tickets in the same repository that use it."""
    # With a plain explode, Spark infers a filter that would parse every payload a second time.
    ticket_keywords = parse_tickets(issues).select(
        "repo_id", F.explode_outer("keywords").alias("keyword")
    )
    vocabulary = ticket_keywords.groupBy("repo_id", "keyword").agg(
        F.count("*").alias("issue_count")
    )
    matches = match_keywords(vocabulary, get_candidate_files(files))
    return matches.select(
        "source_file_id", "keyword", "repo_id", "file_name", "issue_count"
    )


def build_column_backlog(
    issues: DataFrame, files: DataFrame, hints: DataFrame
) -> DataFrame:
    """Aggregate column requests by best-matching file, flagging conflicts and columns the file already mentions."""
    tickets = materialize_tickets(issues, "created_at", *REQUEST_LISTS).where(
        "size(add_columns) + size(remove_columns) > 0"
    )
    requests = (
        explode_column_requests(tickets)
        .join(
            find_best_files(tickets, prepare_ranking_candidates(files, hints)),
            "issue_id",
        )
        .groupBy("source_file_id", "column_name")
        .agg(
            F.count_if("adds").alias("add_issues"),
            F.count_if("removes").alias("remove_issues"),
            F.expr("bool_or(adds) AND bool_or(removes) AS contested"),
            F.min("created_at").alias("first_asked"),
        )
    )
    source_texts = files.select(
        "source_file_id", lower_case("source_text").alias("text")
    )
    is_mentioned = F.expr("contains(text, lower(column_name)) IS TRUE")
    return (
        null_safe_join(requests, source_texts, ["source_file_id"])
        .withColumn("mentioned", is_mentioned)
        .drop("text")
    )


def match_feed_column_requests(
    issues: DataFrame, delivered_columns: DataFrame
) -> DataFrame:
    """Left join the requested column additions to the output of `summarize_delivered_columns`."""
    requested_columns = (
        explode_column_requests(parse_tickets(issues))
        .where("adds")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("issue_count"), F.min("created_at").alias("first_asked")
        )
    )
    return requested_columns.join(delivered_columns, "column_name", "left").fillna(
        {"deliveries": 0}
    )


def evaluate_rule_accuracy(
    issues: DataFrame, files: DataFrame, hints: DataFrame
) -> DataFrame:
    """Compute the keyword rule's top-1 hits, top-5 hits and MRR per repository against the files actually fixed."""
    tickets = materialize_tickets(
        issues.where("fixed_file_id IS NOT NULL"), "fixed_file_id"
    )
    ranks = rank_fixed_files(tickets, prepare_ranking_candidates(files, hints))
    return ranks.groupBy("repo_id").agg(
        F.expr("count(*) AS labelled"),
        F.expr("count_if(rank = 1) AS top1"),
        F.expr("count_if(rank <= 5) AS top5"),
        F.expr("avg(1 / rank) AS mean_reciprocal_rank"),
    )
