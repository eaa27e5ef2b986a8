import json
import random

import pytest

from shelfmark.plans.triage import backlog, queries, ranking, sql
from shelfmark.sources.tables import read_tables
from tests.compare import assert_matches_sql, rows
from tests.tables import table

REFERENCE_SQL = {
    queries.issue_text_extract: sql.ISSUE_TEXT_EXTRACT,
    queries.issue_keywords: sql.ISSUE_KEYWORDS,
    queries.issue_column_requests: sql.ISSUE_COLUMN_REQUESTS,
    queries.rich_text_nodes: sql.RICH_TEXT_NODES,
    queries.source_comment_requests: sql.SOURCE_COMMENT_REQUESTS,
    queries.source_include_closure: sql.SOURCE_INCLUDE_CLOSURE,
    queries.hinted_files: sql.HINTED_FILES,
    queries.keyword_file_matches: sql.KEYWORD_FILE_MATCHES,
    queries.issue_file_scores: sql.ISSUE_FILE_SCORES,
    queries.issue_best_file: sql.ISSUE_BEST_FILE,
    queries.issue_triage: sql.ISSUE_TRIAGE,
    queries.file_column_backlog: sql.FILE_COLUMN_BACKLOG,
    queries.requested_feed_columns: sql.REQUESTED_FEED_COLUMNS,
    queries.triage_accuracy: sql.TRIAGE_ACCURACY,
    queries.fixable_files: sql.FIXABLE_FILES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, source, query):
    assert_matches_sql(query(spark, source), source, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    ("rare_limit", "most_combined"), [(0, 6), (0, 1), (6, 2), (1000, 6)]
)
def test_index_limits_do_not_affect_results(
    spark, odd_tables, rare_limit, most_combined
):
    limits = {"rare_limit": rare_limit, "most_combined": most_combined}
    issues, files, hints = read_tables(spark, odd_tables, *queries.TABLES)
    tickets = backlog.materialize_tickets(issues, "fixed_file_id")
    candidates = backlog.prepare_candidates(files, hints)
    best_file_sql = f"SELECT issue_id, source_file_id, score FROM ({sql.ISSUE_BEST_FILE}) WHERE score IS NOT NULL"
    assert_matches_sql(
        ranking.find_best_files(tickets, candidates, **limits),
        odd_tables,
        best_file_sql,
    )
    assert_matches_sql(
        ranking.rank_fixed_files(tickets, candidates, **limits),
        odd_tables,
        sql.FIXED_FILE_RANKS,
    )


def create_repository_tables(spark, summaries, file_names, hint=None):
    payloads = [json.dumps({"fields": {"summary": summary}}) for summary in summaries]
    issues = (
        {"issue_id": i, "repo_id": 1, "payload": payload}
        for i, payload in enumerate(payloads)
    )
    files = (
        {"source_file_id": i, "repo_id": 1, "file_name": name}
        for i, name in enumerate(file_names)
    )
    hints = {"repo_id": 1, "hint_text": hint}
    return (
        table(spark, "issues", *issues),
        table(spark, "source_files", *files),
        table(spark, "repo_hints", hints),
    )


def test_ranking_matches_hand_computed_results(spark):
    expected = {
        "price audit": ("price_audit.py", 2),
        "price query": ("price_query.sql", 3),
        "Price PRICE": ("price_audit.py", 1),
        "python code": ("main.py", 1),
        "zz": ("main.py", 0),
    }
    triaged_df = backlog.triage_issues(
        *create_repository_tables(
            spark,
            expected,
            ["price.txt", "main.py", "price_audit.py", "price_query.sql"],
        )
    )
    assert {
        row.summary: (row.file_name, row.score) for row in triaged_df.collect()
    } == expected


def test_hint_scores_higher_than_single_keyword(spark):
    tables = create_repository_tables(
        spark,
        ["price audit"],
        ["price_audit.py", "price_query.sql"],
        "see OLD_PRICE_QUERY.SQL",
    )
    assert rows(backlog.find_best_file_per_issue(*tables)) == [
        (0, 1, "price_query.sql", 3)
    ]


def test_common_keyword_does_not_join_ticket_to_every_file(spark):
    issues, files, hints = create_repository_tables(
        spark, ["price 0042"], [f"price_{number:04}.py" for number in range(2000)]
    )
    tickets = backlog.materialize_tickets(issues)
    candidates = backlog.prepare_candidates(files, hints)
    matches_df = ranking.find_index_matches(
        tickets, ranking.build_name_index(tickets, candidates)
    )
    result_df = matches_df.selectExpr(
        "combined_points + direct_points AS words",
        "source_file_id",
        "coalesce(files, 1) AS files",
    )
    assert rows(result_df) == [(0, 0, 2000), (1, 0, 2000), (2, 42, 1)]


def test_common_word_combinations_scale_linearly_and_rank_exactly(spark):
    rng = random.Random(0)
    words = [f"word{number:02}" for number in range(40)]
    match_counts = []
    for count in (1000, 2000):
        file_word_sets, ticket_word_sets = (
            [set(rng.sample(words, length)) for _ in range(count)] for length in (3, 5)
        )
        issues, files, hints = create_repository_tables(
            spark,
            map(" ".join, ticket_word_sets),
            ("-".join(file_words) + ".py" for file_words in file_word_sets),
        )
        tickets = backlog.materialize_tickets(
            issues.withColumn("fixed_file_id", issues.issue_id), "fixed_file_id"
        )
        candidates = backlog.prepare_ranking_candidates(files, hints)
        match_counts.append(
            ranking.find_index_matches(
                tickets, ranking.build_name_index(tickets, candidates)
            ).count()
        )
    assert match_counts[1] <= 2.5 * match_counts[0] and match_counts[1] <= 2**5 * count

    rankings = [
        sorted(
            (-len(ticket_words & file_words), file_id)
            for file_id, file_words in enumerate(file_word_sets)
        )
        for ticket_words in ticket_word_sets
    ]
    expected_best = [
        (issue_id, ranked[0][1], -ranked[0][0])
        for issue_id, ranked in enumerate(rankings)
    ]
    assert rows(ranking.find_best_files(tickets, candidates)) == expected_best
    expected_ranks = [
        (issue_id, 1, [file_id for _, file_id in ranked].index(issue_id) + 1)
        for issue_id, ranked in enumerate(rankings)
    ]
    assert rows(ranking.rank_fixed_files(tickets, candidates)) == expected_ranks


def test_hints_match_file_names_as_substrings_and_across_suffixes(spark):
    file_names = [
        "a.py",
        "a.py.py",
        "my a.py.py",
        "É\n😀.sql",
        ".py",
        "b.py",
        "xmy a.py.py",
        "a.sql",
    ]
    _, files, hints = create_repository_tables(
        spark, [], file_names, "My A.py.PY.bak or é\n😀.sql"
    )
    assert rows(
        backlog.prepare_ranking_candidates(files, hints)
        .where("hint_points = 2")
        .select("source_file_id")
    ) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
