"""Candidate selection, hint matching and include dependencies for each repository's source files."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import MIN_KEYWORD_LENGTH, lower_case
from shelfmark.operators.graphs import transitive_closure
from shelfmark.operators.joins import (
    hint_sort_merge_join,
    substring_join,
    with_substrings,
)

# File suffixes eligible for a fix, mapped to the ticket keywords that imply them.
SUFFIX_KEYWORDS = {".py": ("python", "code"), ".sql": ("sql", "query")}
HINT_POINTS = 2

INDEXED_LENGTHS = (MIN_KEYWORD_LENGTH, 4, 6, 10)
INCLUDE_LINE = r'(?md)^# MAGIC %run "\./(.*)"\r?$'


def get_candidate_files(files: DataFrame) -> DataFrame:
    """Filter to files with a supported suffix (case-sensitive), adding ``suffix`` and ``lower_name``."""
    suffix_col = F.coalesce(
        *(
            F.when(F.col("file_name").endswith(suffix), suffix)
            for suffix in SUFFIX_KEYWORDS
        )
    )
    return files.withColumns(
        {"suffix": suffix_col, "lower_name": lower_case("file_name")}
    ).dropna(subset="suffix")


def with_hint_points(candidates: DataFrame, hints: DataFrame) -> DataFrame:
    """Add ``hint_points`` for candidates whose name appears in their repository's hint text (case-insensitive).

    A file name can only end at a suffix in the text. Substrings ending at each suffix are extracted for every name
    length in the repository and equi-joined to the names, which avoids scanning the text once per file.
    """
    name_lengths = candidates.groupBy("repo_id").agg(
        F.collect_set(F.length("lower_name")).alias("lengths")
    )
    # In the reversed text, each name starts with its suffix. The lookahead also captures overlapping matches.
    reversed_suffixes = "|".join(re.escape(suffix[::-1]) for suffix in SUFFIX_KEYWORDS)
    pattern = F.format_string(
        f"(?s)(?={reversed_suffixes})(?=(.{{1,%d}}))", F.array_max("lengths")
    )
    reversed_match = F.explode(
        F.regexp_extract_all(F.reverse(lower_case("hint_text")), pattern, 1)
    )
    hinted_names = (
        hints.join(name_lengths, "repo_id")
        .select("repo_id", "lengths", reversed_match.alias("backwards"))
        .selectExpr(
            "repo_id",
            "explode(transform(lengths, length -> reverse(left(backwards, length)))) AS lower_name",
        )
        .distinct()
        .withColumn("hint_points", F.lit(HINT_POINTS))
    )
    return candidates.join(
        hint_sort_merge_join(hinted_names), ["repo_id", "lower_name"], "left"
    ).fillna({"hint_points": 0})


def with_name_ngrams(candidates: DataFrame) -> DataFrame:
    """Add file name n-grams that can be stored and reused across `match_keywords` calls."""
    return with_substrings(candidates, "lower_name", INDEXED_LENGTHS)


def match_keywords(vocabulary: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each ``repo_id`` and ``keyword`` to the candidates in that repository whose name contains the keyword."""
    return substring_join(
        vocabulary, candidates, ["repo_id"], "keyword", "lower_name", INDEXED_LENGTHS
    )


def compute_include_closure(files: DataFrame) -> DataFrame:
    """Compute the transitive closure of file includes, with the shortest path length for each pair."""
    included_name = F.explode(
        F.regexp_extract_all("source_text", F.lit(INCLUDE_LINE))
    ).alias("name")
    includes = files.select("source_file_id", "repo_id", included_name).selectExpr(
        "source_file_id AS source", "repo_id", "name || '.py' AS file_name"
    )
    edges = includes.join(files, ["repo_id", "file_name"]).selectExpr(
        "source", "source_file_id AS target"
    )
    return transitive_closure(edges).selectExpr(
        "source AS source_file_id", "target AS included_file_id", "hops"
    )
