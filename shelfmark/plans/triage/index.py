"""Inverted index for finding a ticket's best-matching file. Lookup cost depends on its keywords, not the file count.

In a large repository, a keyword such as ``price`` appears in many file names and tickets, so joining on it would grow
quadratically. These *common* keywords therefore match tickets to groups instead of individual files:

- A *group* holds the files that share a repository, suffix, hint points and a (possibly empty) subset of common
  keywords. A file belongs to one group per subset of its common keywords. A ticket matches a group if it contains
  every keyword in the group's subset.
- An individual file is matched through its *direct* keywords, which are rare and so have low fan-out.

Every file in a group scores at least the group's score. A file that scores higher is also matched through a group with
a larger subset, or directly. The group's *leader* (its top-ranked file) can therefore represent it, and the limits
below affect only performance, never the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.arrays import (
    indices,
    matching_labels,
    empty_if_null,
    sorted_list,
)
from shelfmark.operators.columns import union_batches
from shelfmark.operators.joins import (
    SUBSTRINGS_COL,
    null_safe_join,
    hint_sort_merge_join,
)
from shelfmark.plans.triage.files import SUFFIX_KEYWORDS, match_keywords
from shelfmark.sources.scratch import materialize

# A keyword is common if its document frequency within a repository exceeds this threshold.
MAX_RARE_FREQUENCY = 32
# Subsets are built from at most this many of a file's common keywords, rarest first, limiting it to 64 groups.
MAX_COMBINED_KEYWORDS = 6

FILE_COLUMNS = ("source_file_id", "repo_id", "lower_name", "suffix", "hint_points")
GROUP_KEY = ("repo_id", "suffix", "hint_points", "subset")


def find_name_terms(tickets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match ticket keywords to file names per repository, returning ``source_file_id``, ``repo_id`` and ``keyword``."""
    vocabulary = tickets.select(
        "repo_id", F.explode("keywords").alias("keyword")
    ).distinct()
    file_names = candidates.select(
        "source_file_id",
        "repo_id",
        "lower_name",
        *{SUBSTRINGS_COL}.intersection(candidates.columns),
    )
    return match_keywords(vocabulary, file_names).drop("lower_name")


def with_document_frequency(terms: DataFrame) -> DataFrame:
    """Add ``holders``, the number of files in the repository that match the row's ``keyword``."""
    join_keys = ["repo_id", "keyword"]
    # Spark would otherwise infer this filter on only one side of the join, preventing reuse of the shared subplan.
    terms = terms.where("source_file_id IS NOT NULL")
    return null_safe_join(
        terms,
        terms.groupBy(*join_keys).agg(F.count("source_file_id").alias("holders")),
        join_keys,
    )


def implied_suffixes() -> Column:
    """Return the file suffixes implied by a ticket's keywords."""
    conditions = {
        suffix: F.arrays_overlap("keywords", F.lit(list(keywords)))
        for suffix, keywords in SUFFIX_KEYWORDS.items()
    }
    return matching_labels(conditions)


def suffix_points() -> Column:
    """Return 1 if a ticket's ``keywords`` imply the file's ``suffix``, otherwise 0."""
    return F.array_contains(implied_suffixes(), F.col("suffix")).cast("int")


class FileIndex:
    """Index of `candidates` by the keywords in `terms`, the output of `with_document_frequency`.

    `files` holds each candidate with its ``rare`` keywords, the common keywords used to build subsets (``combined``)
    and the remaining common keywords (``left_over``).
    """

    def __init__(
        self,
        candidates: DataFrame,
        terms: DataFrame,
        rare_limit: int = MAX_RARE_FREQUENCY,
        most_combined: int = MAX_COMBINED_KEYWORDS,
    ):
        is_rare = F.col("holders") <= rare_limit
        file_keywords = terms.groupBy("source_file_id").agg(
            F.collect_list(F.when(is_rare, F.col("keyword"))).alias("rare"),
            sorted_list(F.when(~is_rare, F.struct("holders", "keyword")))[
                "keyword"
            ].alias("common"),
        )
        common = empty_if_null("common")
        combined = F.sort_array(F.slice(common, 1, most_combined))
        keyword_cols = {
            "rare": empty_if_null("rare"),
            "combined": combined,
            "left_over": F.array_except(common, combined),
        }
        self.files = materialize(
            candidates.join(file_keywords, "source_file_id", "left")
            .withColumns(keyword_cols)
            .drop("common")
        )
        self._most_combined = most_combined

    def members(self) -> DataFrame:
        """Return one row per file and ``subset`` of its combined keywords, encoded as sorted, space-prefixed words."""
        return self._subsets().drop("mask")

    def meet_groups(self, tickets: DataFrame, sort_key: Column) -> DataFrame:
        """Match tickets to groups, returning ``issue_id``, `GROUP_KEY`, the file count (``files``) and the leader.

        The leader, returned in ``source_file_id``, is the file with the lowest `sort_key`.
        """
        leader = F.min_by("source_file_id", sort_key).alias("source_file_id")
        return self._meet(
            tickets,
            self.members().groupBy(*GROUP_KEY).agg(leader, F.count("*").alias("files")),
        )

    def meet_leaders(self, tickets: DataFrame, sort_key: Column) -> DataFrame:
        """Return the same ``issue_id`` and ``source_file_id`` pairs as `meet_groups`, with far fewer duplicates.

        A group's leader also leads the groups that add more of its keywords, so only its minimal subsets are needed.
        """
        leader = F.min_by(F.struct("source_file_id", "mask"), sort_key).alias("leader")
        groups = (
            self._subsets()
            .groupBy(*GROUP_KEY)
            .agg(leader)
            .select("repo_id", "subset", "leader.*")
        )
        leader_masks = F.collect_list("mask").over(Window.partitionBy("source_file_id"))
        bits = (1 << i for i in range(self._most_combined))
        parent_masks = F.array(
            *(F.expr(f"if(mask & {bit} > 0, mask - {bit}, -1)") for bit in bits)
        )
        minimal_groups = (
            groups.withColumn("led", leader_masks)
            .where(~F.arrays_overlap("led", parent_masks))
            .drop("led", "mask")
        )
        return self._meet(tickets, minimal_groups).select("issue_id", "source_file_id")

    def meet_files(self, tickets: DataFrame, keywords: Column) -> DataFrame:
        """Join tickets to `files` on each file's `keywords`, with one row per ``issue_id``, file and shared keyword."""
        file_keywords = self.files.withColumn("keyword", F.explode(keywords))
        return _words(tickets).join(
            hint_sort_merge_join(file_keywords), ["repo_id", "keyword"]
        )

    def _subsets(self) -> DataFrame:
        """Return `members` plus ``mask``, the bitmask that selects each subset from the file's combined keywords."""
        masks = self.files.withColumn(
            "mask", F.explode(indices(F.expr("shiftleft(1, size(combined))")))
        )
        selected_keywords = "transform(combined, (keyword, at) -> if(bit_get(mask, at) = 1, ' ' || keyword, ''))"
        return masks.withColumn("subset", F.expr(f"concat_ws('', {selected_keywords})"))

    def _meet(self, tickets: DataFrame, groups: DataFrame) -> DataFrame:
        """Join each group to the ``issue_id`` of every ticket that contains all the keywords in its ``subset``.

        Ticket subsets are extended one keyword at a time, pruning extensions that are not a prefix of a group's subset.
        """
        groups = materialize(groups)
        join_keys = ["repo_id", "subset"]
        max_subset_size = (
            groups.selectExpr("max(regexp_count(subset, ' '))").first()[0] or 0
        )
        combined_keywords = self.files.select(
            "repo_id", F.explode("combined").alias("keyword")
        ).distinct()
        ticket_keywords = _words(tickets).join(
            hint_sort_merge_join(combined_keywords), ["repo_id", "keyword"], "left_semi"
        )
        ticket_keywords = ticket_keywords.groupBy("issue_id", "repo_id").agg(
            sorted_list("keyword").alias("further")
        )
        singletons = (
            materialize(ticket_keywords)
            .selectExpr("*", "posexplode(further) AS (at, word)")
            .selectExpr(
                "issue_id",
                "repo_id",
                "' ' || word AS subset",
                "slice(further, at + 2, size(further)) AS further",
            )
        )
        levels = [tickets.withColumn("subset", F.lit("")), singletons]
        if max_subset_size > 1:
            prefix_tree = hint_sort_merge_join(materialize(_build_prefix_tree(groups)))
            for _ in range(1, max_subset_size):
                levels.append(materialize(_extend_subsets(levels[-1], prefix_tree)))
        subsets = union_batches(
            level.select("issue_id", *join_keys) for level in levels
        )
        return hint_sort_merge_join(subsets).join(groups, join_keys)


def _words(tickets: DataFrame) -> DataFrame:
    return tickets.select("issue_id", "repo_id", F.explode("keywords").alias("keyword"))


def _build_prefix_tree(groups: DataFrame) -> DataFrame:
    """Return each prefix of a group's ``subset`` with its child keywords (``next``) and non-leaf ones (``inner``)."""
    group_keywords = groups.selectExpr("repo_id", "split(subset, ' ') AS words")
    edges = group_keywords.selectExpr("*", "posexplode(words) AS (at, word)").where(
        "at > 1"
    )
    return edges.groupBy(
        "repo_id", F.expr("array_join(slice(words, 1, at), ' ') AS subset")
    ).agg(
        F.expr("collect_set(word) AS next"),
        F.expr("collect_set(word) FILTER (WHERE at < size(words) - 1) AS `inner`"),
    )


def _extend_subsets(subsets: DataFrame, prefix_tree: DataFrame) -> DataFrame:
    """Extend each subset by each remaining keyword (``further``) that is one of its children in the prefix tree.

    Later keywords are carried forward only for non-leaf nodes, which can be extended again.
    """
    extensions = subsets.where("size(further) > 0").join(
        prefix_tree, ["repo_id", "subset"]
    )
    extensions = extensions.withColumn(
        "word", F.explode(F.array_intersect("next", "further"))
    )
    tail_expr = "slice(further, int(array_position(further, word)) + 1, size(further))"
    remaining_expr = f"if(array_contains(`inner`, word), {tail_expr}, NULL) AS further"
    return extensions.selectExpr(
        "issue_id", "repo_id", "subset || ' ' || word AS subset", remaining_expr
    )
