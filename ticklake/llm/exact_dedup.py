"""Exact text deduplication that ignores whitespace and scales to heavily duplicated texts.

Duplicates are aggregated in three stages: per task, per digest and salt, and across salts. Every
stage groups by the full content, so a hash collision cannot cause a false match. Only the most
frequent digests are salted. The rest are fully aggregated after the second stage and drop their
content there, so the corpus is shuffled only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from ticklake.llm.frames import deduplicate_by_key
from ticklake.llm.text import null_to_empty, remove_whitespace
from ticklake.operators.rows import explode_range
from ticklake.session import checkpoint, parallelism
from ticklake.sources.scratch import ScratchSpace

DigestFunction = Callable[[Column], Column]

# Pack each row's rank into one decimal (lowest is kept) so that min() can use hash aggregation.
# Length is the high-order part and the id, offset to be non-negative, is the low-order part.
# Null ids sort last.
_ID_OFFSET = f"{2**63}BD"
_NULL_ID_SENTINEL = f"{2**64}BD"
_ID_RANGE = f"{2**65}BD"
_RANK_KEY_SQL = f"({2**31}BD - n_chars) * {_ID_RANGE} + coalesce(doc_id + {_ID_OFFSET}, {_NULL_ID_SENTINEL})"
_KEEP_ID_SQL = (
    f"CAST(nullif(best % {_ID_RANGE}, {_NULL_ID_SENTINEL}) - {_ID_OFFSET} AS bigint)"
)


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    salts: int = 64,
    salted_digests: int = 1_000,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Return one row per input row, identifying the document kept from its duplicate group.

    The output has ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (of the text with
    whitespace removed) and ``n_chars`` (the original length). The longest original text is kept,
    with ties broken by smallest id, nulls last. Null, empty and blank texts are treated as equal.
    Identical rows each count toward the group size, and exactly one row per group is kept. Texts
    are compared in full, regardless of length.

    The ``salted_digests`` most frequent digests are each spread over ``salts`` tasks. Neither
    setting affects the result.
    """
    normalized = (
        docs.select(
            col("doc_id").cast("long"),
            length(null_to_empty()).alias("n_chars"),
            remove_whitespace(null_to_empty()).alias("content"),
        )
        .withColumn("claim", expr(_RANK_KEY_SQL))
        .withColumn("digest", digest(col("content")))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        members = scratch.hold(_count_identical_rows(normalized.drop("content")))
        hot_digests = scratch.hold(_find_hot_digests(members, salted_digests))
        groups = scratch.hold(
            _aggregate_duplicate_groups(
                _salt_hot_keys(normalized, hot_digests, salts), scratch
            ).drop("content")
        )
        collisions = scratch.hold(
            groups.groupBy("digest").count().filter("count > 1").drop("count")
        )
        if collisions.isEmpty():
            return checkpoint(
                _build_duplicate_report(
                    _salt_hot_keys(members, hot_digests, salts),
                    groups,
                    ["digest"],
                    salts,
                )
            )

        # A colliding digest does not identify a single group, so add the content to the join key.
        colliding = normalized.join(collisions, "digest", "left_semi").withColumns(
            {"is_hot": lit(True), "salt": spark_partition_id() % salts}
        )
        non_colliding = _salt_hot_keys(
            members.join(collisions, "digest", "left_anti"), hot_digests, salts
        )
        content_groups = _aggregate_duplicate_groups(colliding, scratch)
        collision_report = _build_duplicate_report(
            _count_identical_rows(colliding),
            content_groups,
            ["digest", "content"],
            salts,
        )
        return checkpoint(
            _build_duplicate_report(
                non_colliding, groups, ["digest"], salts
            ).unionByName(collision_report)
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps from each group, unchanged."""
    canonical_docs = find_exact_duplicates(docs).filter("kept")
    key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        length(null_to_empty()).alias("n_chars"),
        sha256(remove_whitespace(null_to_empty())).alias("digest"),
    )
    return deduplicate_by_key(
        docs, key, canonical_docs.select(struct("doc_id", "n_chars", "digest"))
    )


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("repeats"))


def _find_hot_digests(members: DataFrame, limit: int) -> DataFrame:
    digest_counts = (
        members.groupBy("digest").agg(F.sum("repeats").alias("size")).filter("size > 1")
    )
    top_digests = digest_counts.orderBy(desc("size"), "digest").limit(limit)
    return top_digests.select("digest", lit(True).alias("is_hot"))


def _salt_hot_keys(df: DataFrame, hot_digests: DataFrame, salts: int) -> DataFrame:
    """Salt hot digests by partition id so each task can combine duplicates before the shuffle."""
    is_hot = col("is_hot").isNotNull()
    salt = when(is_hot, spark_partition_id() % salts).otherwise(0)
    return df.join(broadcast(hot_digests), "digest", "left").withColumns(
        {"salt": salt, "is_hot": is_hot}
    )


def _aggregate_duplicate_groups(salted: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute the minimum rank key and group size for each distinct content.

    Spark's partial aggregation provides the per-task stage.
    """
    groups_per_salt = scratch.hold(
        salted.groupBy("digest", "is_hot", "salt", "content")
        .agg(F.min("claim").alias("best"), count("*").alias("group_size"))
        .withColumn("content", when(col("is_hot"), col("content")))
    )
    hot_groups = (
        groups_per_salt.filter("is_hot")
        .groupBy("digest", "is_hot", "content")
        .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
    )
    return hot_groups.unionByName(groups_per_salt.filter("NOT is_hot").drop("salt"))


def _build_duplicate_report(
    members: DataFrame, groups: DataFrame, join_keys: list[str], salts: int
) -> DataFrame:
    max_salt = when(col("is_hot"), salts - 1).otherwise(0)
    groups_per_salt = groups.withColumn(
        "salt", explode(sequence(lit(0), max_salt))
    ).drop("is_hot")
    joined = members.join(groups_per_salt, [*join_keys, "salt"]).drop("content")
    n_tasks = parallelism(members.sparkSession)
    return explode_range(joined, "repeat", lit(1), col("repeats"), n_tasks).select(
        "doc_id",
        expr(_KEEP_ID_SQL).alias("keep_id"),
        "group_size",
        expr("claim = best AND repeat = 1").alias("kept"),
        "digest",
        "n_chars",
    )
