"""Predict which file to change for a ticket, using a model trained on past fixes.

The pruned search returns the same file as scoring every candidate. It is based on *terms*: a keyword plus its location
(file name, text or both). A term adds the same non-negative score to every file in a repository that contains it.

- A file that shares a rare term with the ticket is always scored.
- A file that shares only ``combined`` terms, or none, cannot outrank the top file of its index group, which is scored.
- Any other file shares a ``left_over`` term, and is scored unless its upper bound is below the best score above.
"""

from collections.abc import Mapping
from datetime import date
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfmark.functions.arrays import indices, sorted_list
from shelfmark.functions.formats import to_utc_date
from shelfmark.functions.text import extract_keywords
from shelfmark.operators.columns import union_batches
from shelfmark.operators.joins import null_safe_join, hint_sort_merge_join
from shelfmark.plans.models.classifier import fit_log_odds
from shelfmark.plans.models.features import weighted_sum
from shelfmark.plans.triage import index
from shelfmark.plans.triage.backlog import materialize_tickets
from shelfmark.plans.triage.files import get_candidate_files, with_hint_points
from shelfmark.sources.scratch import materialize, short_lived_shuffles

TERM_FEATURES = ("name_words", "name_rarity", "text_rarity", "text_surprise")
FEATURES = (*TERM_FEATURES, "hint_points", "suffix_points", "fix_share")

# Pair features are computed in tiles of one file block by one ticket batch. These are their approximate sizes.
TERMS_PER_BLOCK = 131_072
TICKETS_PER_BATCH = 4096
# Within a tile, pairs are expanded to terms for this many tickets at a time to limit memory use.
TICKETS_PER_STEP = 32

_PAIR_KEY = ["issue_id", "source_file_id"]
_KEYWORD_KEY = ["repo_id", "keyword"]
_TILE_KEY = ["repo_id", "block", "batch"]


def predict_files(
    issues: DataFrame, files: DataFrame, hints: DataFrame, cutoff: date
) -> DataFrame:
    """Train on fixed tickets created before `cutoff` and predict the most likely file for each later ticket.

    Features include the keyword rule's scores, the rarity of keywords a ticket shares with a file's name and text,
    and the file's share of the repository's past fixes. Weights are constrained to be non-negative.
    """
    lower_bounds = Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
    with short_lived_shuffles(issues.sparkSession):
        search = FileSearch(issues, files, hints, cutoff)
        pairs = materialize(search.describe(search.shortlist()))
        weights, intercept = fit_log_odds(
            pairs.where("NOT is_new"),
            "fixed",
            FEATURES,
            regParam=1e-4,
            lowerBoundsOnCoefficients=lower_bounds,
        )
        shortlisted = pairs.where("is_new")
        candidates = shortlisted.unionByName(
            search.describe(search.challengers(shortlisted, weights))
        )
    scored = candidates.withColumn("points", _log_odds_contribution(weights, *FEATURES))
    best_file = "max_by(source_file_id, struct(points, name_words + hint_points + suffix_points, -source_file_id))"
    probability = 1 / (1 + F.exp(-F.max("points") - intercept))
    return scored.groupBy("issue_id").agg(
        F.expr(f"{best_file} AS source_file_id"), probability.alias("score")
    )


def build_ticket_file_pairs(
    issues: DataFrame, files: DataFrame, hints: DataFrame, cutoff: date
) -> DataFrame:
    """Return shortlisted pairs with features: training examples for past tickets, initial candidates for new ones."""
    search = FileSearch(issues, files, hints, cutoff)
    return search.describe(search.shortlist())


class FileSearch:
    """Candidate search that matches training and prediction `tickets` to `files` indexed by term."""

    def __init__(
        self, issues: DataFrame, files: DataFrame, hints: DataFrame, cutoff: date
    ):
        issues = issues.withColumn("is_new", to_utc_date("created_at") >= cutoff)
        tickets = materialize_tickets(issues, "is_new", "fixed_file_id")
        candidates = with_hint_points(get_candidate_files(files), hints)
        labels = get_candidate_files(files).selectExpr(
            "source_file_id AS fixed_file_id", "repo_id"
        )
        training = tickets.where("NOT is_new").join(
            labels, ["fixed_file_id", "repo_id"], "left_semi"
        )
        self.tickets = materialize(
            training.unionByName(
                tickets.where("is_new").withColumn("fixed_file_id", F.lit(None))
            )
        )
        self._fixed = self.tickets.selectExpr(
            "issue_id", "fixed_file_id AS source_file_id"
        ).dropna()

        fix_counts = self._fixed.groupBy("source_file_id").agg(
            F.count("*").alias("fixes")
        )
        self._terms = _compute_term_weights(tickets, get_candidate_files(files))
        file_stats = (
            candidates.select(*index.FILE_COLUMNS)
            .join(fix_counts, "source_file_id", "left")
            .fillna({"fixes": 0})
        )
        postings = self._terms.selectExpr(
            "source_file_id", "term AS keyword", "term_holders AS holders"
        )
        self._index = index.FileIndex(file_stats, postings)
        repo_totals = self._index.files.groupBy("repo_id").agg(
            F.expr("sum(fixes + 1) AS all_fixes")
        )
        self.files = null_safe_join(self._index.files, repo_totals, ["repo_id"])
        self._by_terms = materialize(_by_terms(self.tickets, self._terms))

    def shortlist(self) -> DataFrame:
        """Return likely ticket-file pairs independent of the weights, always including a past ticket's fixed file."""
        return _build_shortlist(self._by_terms, self._index).unionByName(self._fixed)

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate the pairs and add `FEATURES`, ``is_new`` and the ``fixed`` label.

        Features sum over all shared keywords, however common, and exclude a ticket's own fix to avoid label leakage.
        A ticket's keywords are shuffled once per file block in which it has pairs, rather than once per pair.
        """
        tile_counts, tiles = self._tiles
        tickets = null_safe_join(self.tickets, tile_counts, ["repo_id"]).withColumn(
            "wanted", index.implied_suffixes()
        )
        queries = hint_sort_merge_join(pairs).join(
            tickets.select("issue_id", "blocks"), "issue_id"
        )
        queries = queries.groupBy("issue_id", _block_id()).agg(
            F.collect_set("source_file_id").alias("listed")
        )
        queries = hint_sort_merge_join(materialize(queries)).join(tickets, "issue_id")
        queries = queries.withColumn("batch", F.pmod(F.xxhash64("issue_id"), "batches"))
        queries = queries.select(
            *_TILE_KEY,
            "keywords",
            "listed",
            "issue_id",
            "is_new",
            "fixed_file_id",
            "wanted",
        )
        suffix_points = F.expr("int(array_contains(wanted, suffix))")
        return (
            _sum_shared_terms(queries, tiles)
            .withColumn("fixed", F.expr("source_file_id <=> fixed_file_id"))
            .withColumns(
                {
                    "fix_share": _log_fix_share("fixes - int(fixed)"),
                    "suffix_points": suffix_points,
                }
            )
            .select(*_PAIR_KEY, "is_new", "fixed", *FEATURES)
        )

    @cached_property
    def _tiles(self) -> tuple[DataFrame, DataFrame]:
        """The ``blocks`` and ``batches`` counts per repository, and files with their ``terms`` replicated per batch."""
        file_key = ["source_file_id", "repo_id"]
        terms = self._terms.groupBy(*file_key).agg(
            sorted_list(F.struct("keyword", *TERM_FEATURES)).alias("terms")
        )
        index_size = F.expr("sum(1 + size(rare) + size(combined) + size(left_over))")
        blocks = self.files.groupBy("repo_id").agg(
            F.ceil(index_size / TERMS_PER_BLOCK).alias("blocks")
        )
        batches = self.tickets.groupBy("repo_id").agg(
            F.ceil(F.count("*") / TICKETS_PER_BATCH).alias("batches")
        )
        tile_counts = materialize(blocks.join(batches, "repo_id"))
        files = null_safe_join(
            self.files.join(hint_sort_merge_join(terms), file_key, "left"),
            tile_counts,
            ["repo_id"],
        )
        files = files.select(
            *file_key,
            _block_id(),
            "batches",
            "suffix",
            "hint_points",
            "fixes",
            "all_fixes",
            "terms",
        )
        return tile_counts, materialize(files).withColumn(
            "batch", F.explode(indices(F.col("batches")))
        ).drop("batches")

    def challengers(
        self, shortlisted: DataFrame, weights: Mapping[str, float]
    ) -> DataFrame:
        """Find additional pairs that could outrank a ticket's best pair in `shortlisted`, an output of `describe`."""
        # Features are rounded, so the threshold includes a tolerance. This can only cause more files to be scored.
        threshold = F.max(_log_odds_contribution(weights, *FEATURES)) - 1e-8 * (
            1 + sum(weights.values())
        )
        tickets = self.tickets.join(
            shortlisted.groupBy("issue_id").agg(threshold.alias("needed")), "issue_id"
        )
        pairs = self._within_reach(tickets, weights)
        if not weights["fix_share"]:
            # Past fixes have zero weight, so a group's top file has the lowest ID rather than the most fixes.
            lowest_id_pairs = self._index.meet_leaders(
                self._by_terms.where("is_new"), F.col("source_file_id")
            )
            pairs = pairs.unionByName(lowest_id_pairs)
        return pairs.join(shortlisted, _PAIR_KEY, "left_anti")

    def _within_reach(
        self, tickets: DataFrame, weights: Mapping[str, float]
    ) -> DataFrame:
        """Find pairs where a file with ``left_over`` terms could reach the ticket's ``needed`` score on common terms.

        Both sides order their keywords rarest first. After the first shared keyword, a pair can gain at most the
        smaller of the two sides' remaining scores. This upper bound first prunes each term's files as a group, then
        individual files in the remaining groups.
        """
        overflow_files = self.files.where("size(left_over) > 0").withColumn(
            "fix_share", _log_fix_share("fixes")
        )
        common_terms = self._terms.where(
            F.col("term_holders") > index.MAX_RARE_FREQUENCY
        )
        scoring_terms = common_terms.withColumn(
            "points", _log_odds_contribution(weights, *TERM_FEATURES)
        ).where("points > 0 OR name_words > 0")
        group_key = [*_KEYWORD_KEY, "term", "suffix", "hint_points"]
        base_score = (
            F.col("points")
            + _log_odds_contribution(weights, "hint_points", "fix_share")
        ).alias("sure")
        postings = materialize(
            scoring_terms.join(overflow_files.drop("repo_id"), "source_file_id").select(
                *group_key,
                "source_file_id",
                "holders",
                "points",
                base_score,
                _remaining_points("source_file_id").alias("file_rest"),
            )
        )
        group_bounds = postings.groupBy(*group_key).agg(
            *(F.max(name).alias(name) for name in ("sure", "file_rest"))
        )
        max_scores = postings.groupBy(*_KEYWORD_KEY, "holders").agg(
            F.max("points").alias("points")
        )

        keywords = tickets.withColumn("wanted", index.implied_suffixes())
        keywords = keywords.select(
            "issue_id",
            "repo_id",
            "needed",
            "wanted",
            F.explode("keywords").alias("keyword"),
        )
        keywords = (
            hint_sort_merge_join(keywords)
            .join(max_scores, _KEYWORD_KEY)
            .withColumn("ticket_rest", _remaining_points("issue_id"))
        )
        suffix_score = weights["suffix_points"] * F.expr(
            "int(array_contains(wanted, suffix))"
        )
        can_reach_threshold = F.col("sure") + suffix_score + F.least(
            "file_rest", "ticket_rest"
        ) >= F.col("needed")
        candidate_groups = null_safe_join(
            hint_sort_merge_join(keywords), group_bounds, _KEYWORD_KEY
        ).where(can_reach_threshold)
        candidate_groups = candidate_groups.select(
            *group_key, "issue_id", "needed", "wanted", "ticket_rest"
        )
        return (
            hint_sort_merge_join(candidate_groups)
            .join(postings, group_key)
            .where(can_reach_threshold)
            .select(*_PAIR_KEY)
        )


def _sum_shared_terms(tickets: DataFrame, files: DataFrame) -> DataFrame:
    """Pair each ticket with its ``listed`` files and sum `TERM_FEATURES` over ``terms`` matching its ``keywords``.

    The inputs are cogrouped by tile, and their other columns are passed through.
    """
    ticket_schema = tickets.drop(*_TILE_KEY, "keywords", "listed").schema
    file_schema = files.drop(*_TILE_KEY, "terms").schema

    def process_tile(tickets: pa.Table, files: pa.Table) -> pa.Table:
        candidate_ids, terms = (
            tickets["listed"].combine_chunks(),
            files["terms"].combine_chunks(),
        )
        ticket_idx = pc.list_parent_indices(candidate_ids).to_numpy()
        file_idx = pc.index_in(
            candidate_ids.flatten(), files["source_file_id"].combine_chunks()
        ).to_numpy()
        term_counts, terms = (
            pc.list_value_length(terms).fill_null(0).to_numpy(),
            terms.flatten(),
        )
        end_offsets = np.cumsum(term_counts)
        encoded_keywords = terms.field("keyword").dictionary_encode()
        keyword_ids = encoded_keywords.indices.to_numpy()
        weights = [terms.field(name).to_numpy() for name in TERM_FEATURES]
        sums = np.zeros((len(TERM_FEATURES), len(file_idx)))
        unknown_id = len(encoded_keywords.dictionary)
        for start in range(0, len(tickets), TICKETS_PER_STEP):
            ticket_keywords = (
                tickets["keywords"].slice(start, TICKETS_PER_STEP).combine_chunks()
            )
            ticket_keyword_ids = pc.index_in(
                ticket_keywords.flatten(), encoded_keywords.dictionary
            ).fill_null(unknown_id)
            has_keyword = np.zeros((len(ticket_keywords), unknown_id + 1), bool)
            has_keyword[
                pc.list_parent_indices(ticket_keywords).to_numpy(),
                ticket_keyword_ids.to_numpy(),
            ] = True
            pair_slice = slice(
                *np.searchsorted(ticket_idx, [start, start + TICKETS_PER_STEP])
            )
            terms_per_pair = term_counts[file_idx[pair_slice]]
            pair_idx = np.repeat(np.arange(len(terms_per_pair)), terms_per_pair)
            term_idx = (
                np.arange(len(pair_idx))
                + (end_offsets[file_idx[pair_slice]] - np.cumsum(terms_per_pair))[
                    pair_idx
                ]
            )
            is_shared = has_keyword[
                ticket_idx[pair_slice][pair_idx] - start, keyword_ids[term_idx]
            ]
            pair_idx, term_idx = pair_idx[is_shared], term_idx[is_shared]
            sums[:, pair_slice] = [
                np.bincount(pair_idx, weight[term_idx], len(terms_per_pair))
                for weight in weights
            ]
        passthrough = [
            *tickets.select(ticket_schema.names).take(ticket_idx).columns,
            *files.select(file_schema.names).take(file_idx).columns,
        ]
        return pa.table(
            [*passthrough, *sums.round(9)],
            [*ticket_schema.names, *file_schema.names, *TERM_FEATURES],
        )

    schema = StructType(
        [
            *ticket_schema,
            *file_schema,
            *(StructField(name, DoubleType()) for name in TERM_FEATURES),
        ]
    )
    return (
        tickets.groupBy(*_TILE_KEY)
        .cogroup(files.groupBy(*_TILE_KEY))
        .applyInArrow(process_tile, schema)
    )


def _log_odds_contribution(weights: Mapping[str, float], *features: str) -> Column:
    """Return the given features' contribution to the log odds."""
    return weighted_sum(features, (weights[name] for name in features))


def _block_id() -> Column:
    """Hash a file ID to one of its repository's ``blocks``."""
    return F.pmod(F.xxhash64("source_file_id"), "blocks").alias("block")


def _remaining_points(partition_col: str) -> Column:
    """Sum ``points`` over the keywords after the current row within `partition_col`, ordered rarest first."""
    most_frequent_first = Window.partitionBy(partition_col).orderBy(
        F.desc("holders"), F.desc("keyword")
    )
    return F.zeroifnull(
        F.sum("points").over(
            most_frequent_first.rowsBetween(Window.unboundedPreceding, -1)
        )
    )


def _log_fix_share(fix_count_expr: str) -> Column:
    """Return the log of a file's smoothed share of its repository's past fixes."""
    return F.expr(f"ln(({fix_count_expr} + 1) / all_fixes)")


def _by_terms(tickets: DataFrame, terms: DataFrame) -> DataFrame:
    """Replace each ticket's ``keywords`` with the matching `terms` found in its repository's files."""
    ticket_cols = ["issue_id", "repo_id", "is_new"]
    term_lookup = terms.groupBy(*_KEYWORD_KEY).agg(F.collect_set("term").alias("terms"))
    matched = tickets.select(*ticket_cols, F.explode("keywords").alias("keyword")).join(
        hint_sort_merge_join(term_lookup), _KEYWORD_KEY
    )
    all_tickets = union_batches(
        [
            matched.select(*ticket_cols, F.explode("terms").alias("term")),
            tickets.select(*ticket_cols),
        ]
    )
    return all_tickets.groupBy(*ticket_cols).agg(
        F.collect_list("term").alias("keywords")
    )


def _build_shortlist(tickets: DataFrame, file_index: index.FileIndex) -> DataFrame:
    """Pair tickets with all files sharing a rare term, and the most-fixed file per common term and term combination."""
    most_fixed_first = F.expr("struct(-fixes, source_file_id)")
    left_over = file_index.files.withColumn("keyword", F.explode("left_over")).groupBy(
        "repo_id", "keyword"
    )
    top_files = left_over.agg(
        F.min_by("source_file_id", most_fixed_first).alias("source_file_id")
    )
    candidate_sets = [
        file_index.meet_files(tickets, F.col("rare")),
        file_index.meet_leaders(tickets, most_fixed_first),
        tickets.withColumn("keyword", F.explode("keywords")).join(
            hint_sort_merge_join(top_files), ["repo_id", "keyword"]
        ),
    ]
    return union_batches(candidates.select(*_PAIR_KEY) for candidates in candidate_sets)


def _compute_term_weights(tickets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find ticket keywords in each file's name or text, with their ``term``, document frequencies and `TERM_FEATURES`."""
    vocabulary = tickets.select(F.explode("keywords").alias("keyword")).distinct()
    text_keywords = candidates.select(
        "source_file_id",
        "repo_id",
        F.explode(extract_keywords("source_text")).alias("keyword"),
    )
    matches = [
        index.find_name_terms(tickets, candidates).withColumn("in_name", F.lit(1)),
        null_safe_join(text_keywords, vocabulary, ["keyword"], "left_semi").withColumn(
            "in_text", F.lit(1)
        ),
    ]
    flags = (F.count(name).alias(name) for name in ("in_name", "in_text"))
    terms = (
        union_batches(matches)
        .groupBy("source_file_id", "repo_id", "keyword")
        .agg(*flags)
    )
    terms = hint_sort_merge_join(materialize(terms))

    counts = terms.groupBy("repo_id", "keyword").agg(
        F.count("*").alias("holders"),
        F.sum("in_name").alias("names"),
        F.sum("in_text").alias("texts"),
    )
    corpus_size = candidates.selectExpr("count(*) + 1").scalar()
    global_rarity = (
        terms.groupBy("keyword")
        .count()
        .withColumn("rarity", 1 - F.ln("count") / F.ln(corpus_size))
    )
    repo_sizes = candidates.groupBy("repo_id").agg(F.count("*").alias("repo_files"))
    counts = null_safe_join(
        null_safe_join(counts, global_rarity, ["keyword"]), repo_sizes, ["repo_id"]
    )
    weighted_terms = null_safe_join(terms, counts, ["repo_id", "keyword"]).selectExpr(
        "source_file_id",
        "repo_id",
        "keyword",
        "holders",
        "keyword || if(in_text = 0, ':name', if(in_name = 0, ':text', ':both')) AS term",
        "if(in_text = 0, holders - texts, if(in_name = 0, holders - names, names + texts - holders)) AS term_holders",
        "in_name AS name_words",
        "in_name / greatest(names, 1) AS name_rarity",
        "in_text * rarity * rarity / greatest(texts, 1) AS text_rarity",
        "in_text * rarity * rarity * ln(repo_files / holders) AS text_surprise",
    )
    return hint_sort_merge_join(materialize(weighted_terms))
