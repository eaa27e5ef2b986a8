"""Self-join a corpus on the Jaccard similarity of word shingles, using a MinHash LSH forest.

1. Texts with identical shingles are deduplicated into one *set*, so duplicates add no further work.
2. The tries are truncated at the forest's routing prefix. Sets that share no node with another in any tree are pruned.
3. Each remaining set is assigned to a *block* of bounded size, usually the same one as its neighbours in the tries.
4. A *tile* is a pair of blocks. It receives only the sets that share a node with the other block, searches their tries
   for candidates and verifies them against the actual words.

A pair of sets belongs to one tile no matter how many trees it collides in, so it is verified and counted once.
Candidate pairs are never materialized as rows, and a large cluster of near-duplicates is spread over many tiles.

Words are lowercased and split on ASCII whitespace. A text shorter than the shingle size is a single shingle. Rows with
no words or a null ``doc_id`` never match.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.batches import map_texts, sanitize_text
from shelfmark.llm.corpus import row_key
from shelfmark.llm.key_table import LookupTable
from shelfmark.llm.lsh_forest import MINHASH_DTYPE, SIGNATURE_SCHEMA, LSHForest
from shelfmark.operators.graphs import connected_components
from shelfmark.operators.joins import null_safe_join, lookup_table
from shelfmark.sources.scratch import materialize

# A set's weight is its shingle count plus this overhead, which bounds both the set count and the text size of a block.
SET_WEIGHT = 256
BLOCK_WEIGHT = 1 << 18


class SimilarityJoin:
    """An LSH forest index over `docs`, built once and queried for near-duplicate clusters or similar pairs."""

    def __init__(
        self,
        docs: DataFrame,
        forest: LSHForest = LSHForest(),
        block_weight: int = BLOCK_WEIGHT,
    ):
        self._docs, self._forest = docs, forest
        signatures = docs.select(
            row_key().alias("key"),
            map_texts("text", forest.sign, SIGNATURE_SCHEMA).alias("signature"),
        )
        is_comparable = F.col("key.doc_id").isNotNull() & (
            F.col("signature.n_shingles") > 0
        )
        self._signed = materialize(
            signatures.select("key", "signature.*", is_comparable.alias("comparable"))
        )
        sets = self._signed.where("comparable").groupBy("digest", "n_shingles")
        sets = sets.agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("labels").alias("labels"),
        )
        self._sets = materialize(
            sets.withColumn("set_id", F.monotonically_increasing_id())
        )
        self._tiles = self._deal_tiles(
            self._place_in_blocks(self._shared_nodes(), block_weight)
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the lowest id with the same shingle set."""
        representative = F.coalesce("first_key.doc_id", "key.doc_id").alias(
            "representative_id"
        )
        return self._per_row(self._sets.where("copies > 1")).select(
            "key.doc_id", representative
        )

    def pairs(self) -> DataFrame:
        """Return all pairs of similar representatives as ``left_id`` <= ``right_id``, with their exact ``jaccard``.

        Unlike `classes`, the output is quadratic in the size of a near-duplicate cluster.
        """
        return self._search(
            _list_similar_pairs, "left_id long, right_id long, jaccard double"
        )

    def classes(self) -> DataFrame:
        """Return each row's cluster assignment as ``doc_id``, ``class_id`` and ``n_links``.

        ``n_links`` counts the other rows similar to it, including duplicate texts and duplicate rows. ``class_id`` is
        the lowest id in its connected component. Dissimilar texts are not linked just because they share an id.
        """
        return self._classified().selectExpr(
            "key.doc_id", "class_key.doc_id AS class_id", "n_links"
        )

    def distinct_documents(self) -> DataFrame:
        """Deduplicate the input, keeping the row of each cluster with the lowest ``doc_id``, then the lowest text hash.

        Remaining ties go to the row whose JSON sorts first. Rows with no similar rows are always kept.
        """
        key_counts = (
            self._classified()
            .where("n_links > 0")
            .groupBy("key", F.expr("key = class_key AS leads"))
            .count()
        )
        duplicate_keys = materialize(key_counts.where("NOT leads OR count > 1"))
        unique_docs = LookupTable(duplicate_keys.select("key"), "key", 64).exclude(
            self._docs, row_key()
        )
        if (tied_keys := duplicate_keys.where("leads").select("key")).isEmpty():
            return unique_docs
        keyed_rows = self._docs.select(
            row_key().alias("key"), F.struct("*").alias("row")
        )
        tied_groups = LookupTable(tied_keys, "key", 64).join(keyed_rows).groupBy("key")
        return unique_docs.union(
            tied_groups.agg(F.min_by("row", F.to_json("row")).alias("row")).select(
                "row.*"
            )
        )

    def _classified(self) -> DataFrame:
        key_type = self._signed.schema["key"].dataType.simpleString()
        edges = materialize(
            self._search(
                _summarise_similar_pairs,
                f"set_id long, partners long, source {key_type}, target {key_type}",
            )
        )
        components = connected_components(edges.select("source", "target"))
        match_counts = edges.groupBy("set_id").agg(F.sum("partners").alias("partners"))
        matched_sets = self._sets.join(match_counts, "set_id", "left").where(
            "copies > 1 OR partners > 0"
        )
        matched_sets = matched_sets.join(
            components, F.col("key") == F.col("node"), "left"
        )
        return self._per_row(matched_sets, "partners", "root").selectExpr(
            "key",
            "coalesce(root, first_key, key) AS class_key",
            "ifnull(copies - 1, 0) + ifnull(partners, 0) AS n_links",
        )

    def _per_row(self, sets: DataFrame, *columns: str) -> DataFrame:
        set_lookup = lookup_table(
            sets.select("digest", F.col("key").alias("first_key"), "copies", *columns),
            128,
        )
        row_digests = self._signed.select(
            "key", F.when(F.col("comparable"), F.col("digest")).alias("digest")
        )
        return row_digests.join(set_lookup, "digest", "left")

    def _shared_nodes(self) -> DataFrame:
        """Return a row per set and shared trie ``node`` at the routing prefix; ``leader`` is its lowest set id."""
        label_bytes, prefix_bytes = (
            n * MINHASH_DTYPE.itemsize
            for n in (self._forest.depth, self._forest.routing_prefix)
        )
        set_trees = self._sets.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self._forest.trees - 1)))
        )
        node = F.xxhash64(
            "tree", F.substring("labels", F.col("tree") * label_bytes + 1, prefix_bytes)
        )
        set_nodes = set_trees.select("set_id", "n_shingles", node.alias("node"))
        node_stats = set_nodes.groupBy("node").agg(
            F.min("set_id").alias("leader"), F.count("*").alias("below")
        )
        return materialize(
            set_nodes.join(
                lookup_table(node_stats.where("below > 1").drop("below"), 48), "node"
            )
        )

    @staticmethod
    def _place_in_blocks(shared_nodes: DataFrame, block_weight: int) -> DataFrame:
        """Return ``set_id``, ``nodes`` (at most one per tree) and ``block``, a hash bucket under its lowest leader."""
        weight = (F.max("n_shingles") + SET_WEIGHT).alias("weight")
        set_leaders = shared_nodes.groupBy("set_id").agg(
            F.min("leader").alias("home"), F.array_agg("node").alias("nodes"), weight
        )
        bucket_counts = set_leaders.groupBy("home").agg(
            F.ceil(F.sum("weight") / block_weight).alias("shares")
        )
        block = F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "shares"))
        return lookup_table(
            null_safe_join(set_leaders, bucket_counts, ["home"]).select(
                "set_id", "nodes", block.alias("block")
            ),
            64,
        )

    def _deal_tiles(self, set_blocks: DataFrame) -> DataFrame:
        """Replicate each set, with its text, to every tile (``low``, ``high``) in which it shares a node."""
        set_nodes = set_blocks.select(
            "set_id", "block", F.explode("nodes").alias("node")
        )
        node_blocks = lookup_table(
            set_nodes.select("node", F.col("block").alias("other")).distinct(), 48
        )
        set_tiles = (
            set_nodes.join(node_blocks, "node")
            .select("set_id", "block", "other")
            .distinct()
        )

        candidate_sets = self._sets.join(set_blocks, "set_id", "left_semi")
        keys = LookupTable(candidate_sets.select("key", "set_id"), "key", 96)
        texts = keys.join(
            self._docs.select(
                row_key().alias("key"), sanitize_text("text").alias("text")
            )
        )
        payload = texts.dropDuplicates(["set_id"]).join(
            candidate_sets.select("set_id", "copies", "labels"), "set_id"
        )
        return payload.join(set_tiles, "set_id").selectExpr(
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "set_id",
            "key",
            "copies",
            "labels",
            "text",
        )

    def _search(self, build_result: Callable[..., pa.Table], schema: str) -> DataFrame:
        forest = self._forest

        def search_tile(tile: pa.Table) -> pa.Table:
            block = tile["block"].to_numpy()
            join_side = (
                np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else block
            )
            texts, labels = (tile[name].combine_chunks() for name in ("text", "labels"))
            return build_result(
                tile,
                *forest.search(texts, labels, join_side[:, None] < join_side[None, :]),
            )

        return self._tiles.groupBy("low", "high").applyInArrow(search_tile, schema)


def _list_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    doc_ids = tile["key"].combine_chunks().field("doc_id").to_numpy().astype(np.int64)
    pair_ids = np.sort([doc_ids[left], doc_ids[right]], axis=0)
    return pa.table(
        {"left_id": pair_ids[0], "right_id": pair_ids[1], "jaccard": similarity}
    )


def _summarise_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each matched set's count of similar rows in the tile, and an edge that preserves its component."""
    keys = pa.StructArray.from_arrays(
        tile["key"].combine_chunks().flatten(), ["doc_id", "text_hash"]
    )
    row_counts = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    np.add.at(match_counts, left, row_counts[right])
    np.add.at(match_counts, right, row_counts[left])

    roots = np.arange(len(tile))
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    key_order = np.lexsort(
        [keys.field(name).to_numpy() for name in ("text_hash", "doc_id")]
    )
    min_rank = np.full(len(tile), len(tile))
    np.minimum.at(min_rank, roots[key_order], np.arange(len(tile)))
    targets = keys.take(key_order[min_rank[roots]])
    summary = pa.table(
        {
            "set_id": tile["set_id"],
            "partners": match_counts,
            "source": keys,
            "target": targets,
        }
    )
    return summary.filter(match_counts > 0)
