"""Keyword-based ranking of a repository's files for a ticket.

A candidate scores 1 for each ticket keyword in its name, 2 if the hint text mentions it, and 1 if the ticket
mentions its language. Ties are broken by the lowest ``source_file_id``. These functions take the output of
`parse_tickets` and `with_hint_points` and scan it more than once, so callers should materialize the tickets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.columns import union_batches, filter_without_pushdown
from shelfmark.operators.joins import null_safe_join, lookup_table
from shelfmark.operators.sequences import with_running_total
from shelfmark.plans.triage import index
from shelfmark.plans.triage.files import match_keywords
from shelfmark.sources.scratch import materialize

POINT_COLUMNS = ("keyword_points", "hint_points", "suffix_points")
SCORE = f"int({' + '.join(POINT_COLUMNS)})"

# Target number of point rows aggregated and ranked per task.
POINTS_PER_TASK = 500_000


def compute_relevance_scores(
    tickets_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return each ticket-file pair with a positive score, with its score breakdown and rank within the ticket.

    Each score component comes from a separate equi-join, so zero-score pairs are never generated. The joins fan out
    beyond the size of their inputs, so the pairs are counted first to choose the number of partitions.
    """
    keywords_df = tickets_df.select(
        "issue_id", "repo_id", F.explode("keywords").alias("keyword")
    )
    matches_df = match_keywords(keywords_df.drop("issue_id").distinct(), candidates_df)
    matches_df = lookup_table(
        matches_df.select("repo_id", "keyword", "source_file_id"),
        96 + F.length("keyword"),
    )
    files_df = lookup_table(
        candidates_df.select("repo_id", "suffix", "source_file_id", "hint_points"), 96
    )
    suffixes_df = tickets_df.select(
        "issue_id", "repo_id", F.explode(index.implied_suffixes()).alias("suffix")
    )
    pair_keys = ["issue_id", "source_file_id"]
    points_df = union_batches(
        [
            keywords_df.join(matches_df, ["repo_id", "keyword"]).selectExpr(
                *pair_keys, "1 AS keyword_points"
            ),
            tickets_df.join(files_df.where("hint_points > 0"), "repo_id").select(
                *pair_keys, "hint_points"
            ),
            suffixes_df.join(files_df, ["repo_id", "suffix"]).selectExpr(
                *pair_keys, "1 AS suffix_points"
            ),
        ]
    )
    num_partitions = max(
        tickets_df.sparkSession.sparkContext.defaultParallelism,
        1 + points_df.count() // POINTS_PER_TASK,
    )
    rank_window = Window.partitionBy("issue_id").orderBy(
        F.desc("score"), "source_file_id"
    )
    return (
        points_df.repartition(num_partitions, "issue_id")
        .groupBy(*pair_keys)
        .agg(
            *(
                F.expr(f"int(coalesce(sum({name}), 0)) AS {name}")
                for name in POINT_COLUMNS
            )
        )
        .withColumn("score", F.expr(SCORE))
        .withColumn("file_rank", F.row_number().over(rank_window))
    )


def build_name_index(
    tickets_df: DataFrame, candidates_df: DataFrame, **limits: int
) -> index.FileIndex:
    """Index candidate files by the ticket keywords in their names. `limits` are passed to `FileIndex`."""
    files_df = candidates_df.select(*index.FILE_COLUMNS)
    return index.FileIndex(
        files_df,
        index.with_document_frequency(index.find_name_terms(tickets_df, candidates_df)),
        **limits,
    )


def find_index_matches(tickets_df: DataFrame, name_index: index.FileIndex) -> DataFrame:
    """Return one row per ticket and matching group or individual file, with the ticket's columns and the points.

    Points are split into ``base_points`` (hint and suffix), ``combined_points`` and, for individual files,
    ``direct_points``. Individual files have a null ``subset``. A common keyword outside a file's ``combined`` list
    counts as a direct match, so no keyword is missed.
    """
    group_matches_df = name_index.meet_groups(tickets_df, F.col("source_file_id"))
    file_matches_df = name_index.meet_files(tickets_df, F.concat("rare", "left_over"))
    file_matches_df = file_matches_df.groupBy(
        "issue_id", "source_file_id", "suffix", "hint_points", "combined"
    ).count()
    subset_size = F.expr("length(subset) - length(replace(subset, ' '))")
    point_exprs = {
        "base_points": F.expr("hint_points + int(array_contains(wanted, suffix))"),
        "combined_points": F.coalesce(
            subset_size, F.size(F.array_intersect("keywords", "combined"))
        ),
        "direct_points": F.zeroifnull("count"),
    }
    queries_df = tickets_df.withColumn("wanted", index.implied_suffixes())
    return (
        union_batches([group_matches_df, file_matches_df])
        .drop("repo_id")
        .join(queries_df, "issue_id")
        .withColumns(point_exprs)
        .drop("wanted")
    )


def find_best_files(
    tickets_df: DataFrame, candidates_df: DataFrame, **limits: int
) -> DataFrame:
    """Return ``issue_id``, ``source_file_id`` and ``score`` of the top-ranked file for each ticket with a candidate."""
    matches_df = find_index_matches(
        tickets_df.select("issue_id", "repo_id", "keywords"),
        build_name_index(tickets_df, candidates_df, **limits),
    )
    scored_df = matches_df.withColumn(
        "score", F.expr("int(base_points + combined_points + direct_points)")
    )
    best_file_id = F.min_by("source_file_id", F.expr("struct(-score, source_file_id)"))
    return scored_df.groupBy("issue_id").agg(
        best_file_id.alias("source_file_id"), F.max("score").alias("score")
    )


def rank_fixed_files(
    tickets_df: DataFrame, candidates_df: DataFrame, **limits: int
) -> DataFrame:
    """Compute the ``rank`` of the file that was actually fixed, for each ticket whose ``fixed_file_id`` is a candidate.

    Higher-ranked files are counted from group sizes rather than enumerated. See `_inclusion_exclusion_weight`.
    """
    name_index = build_name_index(tickets_df, candidates_df, **limits)
    fixed_df = name_index.files.selectExpr(
        "source_file_id AS fixed_file_id",
        "repo_id",
        "lower_name",
        "suffix",
        "hint_points",
    )
    keyword_points = F.expr(
        "size(filter(keywords, keyword -> contains(lower_name, keyword)))"
    )
    labelled_df = tickets_df.join(fixed_df, ["fixed_file_id", "repo_id"])
    labelled_df = labelled_df.withColumns(
        {"keyword_points": keyword_points, "suffix_points": index.suffix_points()}
    )
    queries_df = labelled_df.selectExpr(
        "issue_id", "repo_id", "keywords", "fixed_file_id", f"{SCORE} AS fixed_score"
    )

    gte_weight, gt_weight = (
        _inclusion_exclusion_weight(F.col("fixed_score") + offset) for offset in (0, 1)
    )
    matches_df = find_index_matches(materialize(queries_df), name_index).withColumns(
        {"ahead": gt_weight, "tied": gte_weight - gt_weight}
    )
    matches_df = materialize(
        filter_without_pushdown(matches_df, "ahead != 0 OR tied != 0").drop(
            "keywords", "combined"
        )
    )
    ties_df = (
        matches_df.where("tied != 0 AND subset IS NOT NULL")
        .select(*index.GROUP_KEY, "fixed_file_id")
        .distinct()
    )
    lower_id_count_sql = "coalesce(earlier_files, int(source_file_id < fixed_file_id))"
    return (
        null_safe_join(
            matches_df,
            _count_lower_id_files(name_index, ties_df),
            [*index.GROUP_KEY, "fixed_file_id"],
            "left",
        )
        .groupBy("issue_id", "repo_id")
        .agg(
            F.expr(
                f"1 + sum(ahead * coalesce(files, 1) + tied * {lower_id_count_sql}) AS rank"
            )
        )
    )


def _inclusion_exclusion_weight(min_score: Column) -> Column:
    """Return a match's per-file contribution to the count of files scoring at least `min_score`.

    A file belongs to the group of every subset of the keywords it shares with the ticket. By inclusion-exclusion,
    weighting a subset of *k* keywords by (-1) ** (k - j) * C(k - 1, j - 1) counts a file once if it shares at least
    *j* keywords, and zero times otherwise. An individual file match corrects the count for its direct keywords.
    """
    required_points = min_score - F.col("base_points")
    combined_points = F.col("combined_points")
    margin = combined_points - required_points
    binomial_coeff = (
        F.factorial(combined_points - 1)
        / F.factorial(required_points - 1)
        / F.factorial(margin)
    ).cast("long")
    return (
        F.when(
            F.isnull("subset"),
            (margin + F.col("direct_points") >= 0).cast("long")
            - (margin >= 0).cast("long"),
        )
        .when(required_points <= 0, (combined_points == 0).cast("long"))
        .when(margin >= 0, (1 - 2 * (margin % 2)) * binomial_coeff)
        .otherwise(0)
    )


def _count_lower_id_files(name_index: index.FileIndex, ties_df: DataFrame) -> DataFrame:
    """For each group and ``fixed_file_id`` in `ties_df`, count the group's files that have a lower ID."""
    members_df = name_index.members().selectExpr(
        *index.GROUP_KEY, "source_file_id AS fixed_file_id", "1 AS member"
    )
    union_df = members_df.unionByName(ties_df.withColumn("member", F.lit(0)))
    bucket = F.shiftright("fixed_file_id", 16)
    counts_df = with_running_total(
        union_df, index.GROUP_KEY, ["fixed_file_id", "member"], bucket, "member"
    )
    return counts_df.where("member = 0").selectExpr(
        *index.GROUP_KEY, "fixed_file_id", "running_total AS earlier_files"
    )
