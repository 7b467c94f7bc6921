"""Cluster near-duplicate documents, directly or transitively, by word shingle similarity.

1. Identical texts collapse into one node. Nodes whose sketches match in a band share an LSH bucket.
2. Each node is verified against one candidate, its most frequent bucket head (the smallest node in
   a bucket). This resolves a near-duplicate cluster of any size with one comparison per member.
3. Buckets that still span components, typically because of a widely quoted passage, are resolved
   exactly. Prefix filtering prunes most of their nodes, which overlap too little with other
   components to match, and the rest are verified against a few pivots at a time.

Buckets are never collected in a single task, truncated or expanded into all pairs. Only the texts
of nodes that share a bucket are materialized for verification.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from ticklake.llm import sketching
from ticklake.llm.components import connected_components, relabel
from ticklake.llm.frames import prepare_for_skew_join, deduplicate_by_key
from ticklake.llm.handover import prepare_text_for_udf
from ticklake.llm.text import null_to_empty
from ticklake.operators.rows import broadcast_if_small
from ticklake.session import checkpoint
from ticklake.sources.scratch import ScratchSpace

_NUM_SALTS = 16
_INITIAL_PIVOTS = 8

# Up to this rank, Spark applies a window group limit in each task before the shuffle.
_MAX_PIVOTS = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts match if their ``width``-word shingles have a Jaccard similarity of at least ``percent``
    percent. The sketch has ``bands`` bands of ``band_size`` values each.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4

    @property
    def miss_probability(self) -> float:
        """The probability that a pair at the threshold shares no bucket (2.5e-7 by default)."""
        return (1 - (self.percent / 100) ** self.band_size) ** self.bands

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words have no shingles and never match. The threshold is inclusive.
    Texts are sketched and verified in full, regardless of length. Identical rows get identical
    results, and rows that share an id are evaluated on their own texts. ``component_id`` is null
    only if the component has no non-null id.
    """
    return _cluster_documents(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per component, choosing the smallest id."""
    kept_docs = _cluster_documents(docs, similarity).filter("kept")
    canonical_docs = kept_docs.groupBy("root", "doc_id").agg(
        F.min("digest").alias("digest")
    )
    return deduplicate_by_key(
        docs, _row_key(), canonical_docs.select(struct("doc_id", "digest"))
    )


def _digest() -> Column:
    return unhex(sha2(null_to_empty(), 256)).alias("digest")


def _row_key() -> Column:
    return struct("doc_id", _digest())


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = sketching.banded_sketch(
        prepare_text_for_udf(docs),
        similarity.width,
        similarity.bands,
        similarity.band_size,
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        with_sketch = docs.select("doc_id", _digest(), sketch.alias("sketch"))
        doc_sketches = scratch.hold(with_sketch.select("doc_id", "digest", "sketch.*"))
        nodes = scratch.hold(
            doc_sketches.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        components = _LinkSearch(docs, nodes, similarity, scratch).components()
        initial_roots = nodes.select("digest", "doc_id", col("node").alias("root"))
        node_roots = relabel(initial_roots, "root", components)
        component_ids = prepare_for_skew_join(
            node_roots.groupBy("root").agg(F.min("doc_id").alias("least_id"))
        )
        return checkpoint(
            doc_sketches.drop("buckets")
            .join(node_roots.drop("doc_id").join(component_ids, "root"), "digest")
            .withColumn("component_id", expr("if(n_shingles > 0, least_id, doc_id)"))
            .withColumn("kept", expr("doc_id <=> component_id"))
            .drop("least_id")
        )


class _LinkSearch:
    """Verifies enough candidate pairs from the LSH buckets to find the connected components."""

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        scratch: ScratchSpace,
    ):
        self._similarity = similarity
        self._scratch = scratch
        self._hold = scratch.hold
        node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
        bucket_stats = node_buckets.groupBy("bucket").agg(
            F.min("node").alias("head"), F.count("*").alias("n")
        )
        self._members = self._hold(
            node_buckets.join(
                prepare_for_skew_join(bucket_stats.filter("n > 1")), "bucket"
            )
        )

        candidate_nodes = nodes.join(self._members.select("node").distinct(), "node")
        candidate_keys = self._hold(
            candidate_nodes.select("node", struct("doc_id", "digest").alias("key"))
        )
        self._texts = self._hold(
            docs.select(
                _row_key().alias("key"), prepare_text_for_udf(docs).alias("text")
            )
            .join(broadcast_if_small(candidate_keys), "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )

    def components(self) -> DataFrame:
        initial_pairs = self._hold(self._likeliest_pairs())
        components = connected_components(self._verified(initial_pairs), self._scratch)
        prefixes = self._prefixes(self._undecided(initial_pairs, components))
        n_pivots = _INITIAL_PIVOTS
        while not (prefixes := self._hold(self._contested(prefixes))).isEmpty():
            pivots = self._hold(self._pivots(prefixes, n_pivots))
            edges = self._verified(self._hold(self._possible_pairs(prefixes, pivots)))
            merged_roots = connected_components(
                edges.select("root", "pivot_root"), self._scratch
            )
            components = self._hold(
                relabel(components, "root", merged_roots).unionByName(merged_roots)
            )
            remaining_prefixes = prefixes.join(pivots, ["shingle", "node"], "left_anti")
            prefixes = relabel(remaining_prefixes, "root", merged_roots)
            n_pivots = min(n_pivots * _INITIAL_PIVOTS, _MAX_PIVOTS)
        return components

    def _likeliest_pairs(self) -> DataFrame:
        return (
            self._members.filter("node != head")
            .groupBy("node")
            .agg(mode("head", deterministic=True).alias("pivot"))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter the materialized ``pairs`` to those whose ``node`` and ``pivot`` texts match."""
        pivots = broadcast_if_small(pairs.select("pivot").distinct())
        pivot_texts = self._texts.toDF("pivot", "pivot_text").join(pivots, "pivot")
        is_similar = sketching.are_similar(
            col("text"),
            col("pivot_text"),
            self._similarity.width,
            self._similarity.percent,
        )
        member_texts = self._texts.join(broadcast_if_small(pairs), "node")
        text_pairs = member_texts.join(pivot_texts.hint("merge"), "pivot")
        return text_pairs.filter(is_similar).select(*pairs.columns)

    def _undecided(self, compared_pairs: DataFrame, components: DataFrame) -> DataFrame:
        """Return the nodes, with their roots, in buckets that could still connect components."""
        compared_flags = compared_pairs.toDF("node", "head").withColumn(
            "was_tried", lit(True)
        )
        flagged_members = self._members.join(compared_flags, ["node", "head"], "left")
        members = self._hold(
            relabel(flagged_members.withColumn("root", col("node")), "root", components)
        )
        is_unresolved = expr(
            "min(root) != max(root) AND (count(*) > 2 OR count(was_tried) = 0)"
        )
        unresolved_buckets = (
            members.groupBy("bucket")
            .agg(is_unresolved.alias("is_open"))
            .filter("is_open")
        )
        unresolved_members = members.join(
            prepare_for_skew_join(unresolved_buckets), "bucket"
        )
        return self._hold(unresolved_members.select("node", "root").distinct())

    def _prefixes(self, unresolved_nodes: DataFrame) -> DataFrame:
        """Return each node's prefix: the shingles that could be the rarest it shares with a match.

        Shingles unique to one component cannot connect it to another and are dropped. The rest are
        ordered rarest first, and ``reach`` counts a shingle plus those after it. This is an upper
        bound on the overlap with any node that shares no earlier shingle.
        """
        shingles = sketching.hashed_shingles(col("text"), self._similarity.width)
        postings = (
            self._texts.join(broadcast_if_small(unresolved_nodes), "node")
            .select("node", "root", shingles.alias("shingles"))
            .withColumn("size", F.size("shingles").cast("long"))
            .select("node", "root", "size", explode("shingles").alias("shingle"))
        )
        shared_shingles = self._hold(
            postings.groupBy("shingle")
            .agg(
                F.count("*").alias("frequency"),
                expr("min(root) != max(root) AS is_shared"),
            )
            .filter("is_shared")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            desc("frequency"), "shingle"
        )
        return self._hold(
            postings.join(broadcast_if_small(shared_shingles), "shingle")
            .withColumn("reach", row_number().over(frequency_window).cast("long"))
            .filter(100 * col("reach") >= self._similarity.percent * col("size"))
            .select("shingle", "node", "root", "size", "reach")
        )

    def _contested(self, prefixes: DataFrame) -> DataFrame:
        """Filter to prefix entries that could still connect components.

        ``in_largest`` flags entries from the component with the most entries for that shingle.
        """
        shingle_stats = prepare_for_skew_join(
            prefixes.groupBy("shingle", "root")
            .agg(F.count("*").alias("n"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                F.count("*").alias("roots"),
                max_by("root", "n").alias("largest"),
                F.min("size").alias("least_size"),
            )
            .filter("roots > 1")
        )
        return (
            prefixes.join(shingle_stats, "shingle")
            .filter(
                self._similarity.is_reached(
                    col("reach"), col("size"), col("least_size")
                )
            )
            .selectExpr(
                "shingle",
                "node",
                "root",
                "size",
                "reach",
                "root = largest AS in_largest",
            )
        )

    @staticmethod
    def _pivots(prefixes: DataFrame, count: int) -> DataFrame:
        """Select up to ``count`` pivots each from inside and outside a shingle's largest component.

        Nodes with the least unique text rank first. Pivots inside the largest component match the
        most outside nodes, and a shingle is resolved once no outside nodes remain.
        """
        rank_window = Window.orderBy(col("size") - col("reach"), "node")
        candidates = prefixes.withColumn("salt", spark_partition_id() % _NUM_SALTS)
        for partition_cols in (
            ["shingle", "in_largest", "salt"],
            ["shingle", "in_largest"],
        ):
            ranked = candidates.withColumn(
                "rank", row_number().over(rank_window.partitionBy(*partition_cols))
            )
            candidates = ranked.filter(col("rank") <= count)
        return candidates

    def _possible_pairs(self, prefixes: DataFrame, pivots: DataFrame) -> DataFrame:
        max_overlap = least("member.reach", "pivot.reach")
        return (
            prefixes.alias("member")
            .join(pivots.alias("pivot"), "shingle")
            .filter("member.root != pivot.root")
            .filter(
                self._similarity.is_reached(
                    max_overlap, col("member.size"), col("pivot.size")
                )
            )
            .select("member.node", "member.root", "pivot.node", "pivot.root")
            .toDF("node", "root", "pivot", "pivot_root")
            .distinct()
        )
