"""Select the best root-to-leaf paths in reply trees using self-joins.

Each join doubles the distance covered towards the root (binary lifting), so the number of joins is
logarithmic in tree depth. Every step is keyed by message and shuffles no text, so even one very
large tree is distributed across all tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from ticklake.operators.rows import broadcast_if_small, union_all
from ticklake.session import checkpoint


def find_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per message on each of a conversation's top ``branches`` paths.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``. The result has
    ``conv_id``, ``branch`` (the path's 1-based rank), ``path_score``, ``depth`` (0 at the root) and
    ``message_id``. Paths are ranked by mean score, then length (longest first), then leaf id.

    A null score counts as 0, and a null ``conv_id`` is treated as a regular conversation. A message
    whose parent is null or missing is a root. Rows with duplicate ids are merged using the minimum
    parent id and maximum score. Rows with a null id, and replies whose ancestor chain contains a
    cycle, are excluded.
    """
    edges_df = (
        messages.filter(col("message_id").isNotNull())
        .groupBy(struct("conv_id").alias("tree"), "message_id")
        .agg(
            F.min("parent_id").alias("above"),
            lit(1).cast("long").alias("length"),
            coalesce(F.max("score").cast("double"), lit(0.0)).alias("score"),
        )
    )
    edges_df = checkpoint(edges_df)
    ancestor_tables, path_totals_df = _build_ancestor_tables(edges_df)
    paths_df = _select_best_leaves(path_totals_df, edges_df, branches)
    for exponent, ancestors_df in reversed(list(enumerate(ancestor_tables))):
        paths_df = _add_ancestors(paths_df, ancestors_df, 2**exponent)
    return paths_df.select(
        "tree.conv_id", "branch", "path_score", "depth", "message_id"
    )


def _build_ancestor_tables(edges_df: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return a table of 2^k-th ancestors for each k, and each message's path totals to its root.

    Level k aggregates the 2^k messages from each message upwards, and ``above`` becomes null once
    that range passes the root. Fully resolved trees are excluded from later iterations. The loop
    stops when no additional message reaches a root.
    """
    level_df = edges_df
    ancestor_tables = []
    resolved_dfs = []
    prev_n_pending = None
    while (n_pending := level_df.filter("above IS NOT NULL").count()) not in (
        0,
        prev_n_pending,
    ):
        pending_df = level_df.filter("above IS NOT NULL")
        prev_n_pending = n_pending
        ancestor_tables.append(pending_df.select("tree", "message_id", "above"))
        pending_trees_df = broadcast_if_small(
            checkpoint(pending_df.select("tree").distinct())
        )
        resolved_dfs.append(level_df.join(pending_trees_df, "tree", "left_anti"))
        level_df = level_df.join(pending_trees_df, "tree", "left_semi")
        join_condition = expr("low.tree = high.tree AND low.above = high.message_id")
        next_level_df = (
            pending_df.alias("low")
            .join(level_df.alias("high"), join_condition, "left")
            .selectExpr(
                "low.tree",
                "low.message_id",
                "high.above",
                "low.length + coalesce(high.length, 0) AS length",
                "low.score + coalesce(high.score, 0) AS score",
            )
        )
        level_df = checkpoint(
            next_level_df.unionByName(level_df.filter("above IS NULL")).hint(
                "rebalance"
            )
        )
    return ancestor_tables, union_all([*resolved_dfs, level_df.filter("above IS NULL")])


def _select_best_leaves(
    path_totals_df: DataFrame, edges_df: DataFrame, branches: int
) -> DataFrame:
    parents_df = (
        edges_df.select("tree", col("above").alias("message_id")).dropna().distinct()
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("path_score"), desc("depth"), "message_id"
    )
    return (
        path_totals_df.join(parents_df, ["tree", "message_id"], "left_anti")
        .selectExpr(
            "tree", "message_id", "score / length AS path_score", "length - 1 AS depth"
        )
        .withColumn("branch", row_number().over(rank_window))
        .filter(col("branch") <= branches)
    )


def _add_ancestors(
    paths_df: DataFrame, ancestors_df: DataFrame, distance: int
) -> DataFrame:
    """Extend each path with the ancestor ``distance`` levels above each of its messages."""
    message_and_ancestor = array(
        struct("message_id", "depth"),
        struct(
            col("above").alias("message_id"), (col("depth") - distance).alias("depth")
        ),
    )
    return (
        paths_df.join(ancestors_df, ["tree", "message_id"], "left")
        .select("tree", "branch", "path_score", inline(message_and_ancestor))
        .filter("depth >= 0")
    )
