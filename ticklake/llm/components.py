"""Join-based connected components that scale to large graphs and high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit

from ticklake.llm.frames import prepare_for_skew_join
from ticklake.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to ``root``, its component's smallest node.

    Roots themselves are omitted. In each iteration, every node takes its smallest neighbor as its
    parent. The edge to that parent is redirected to the grandparent, and every other edge to the
    parents of its endpoints, which halves long paths. The edges of a high-degree node are never
    collected in one task: they go through partial aggregation and joins whose skewed keys are
    split by adaptive query execution (AQE).
    """
    edges = scratch.hold(
        _normalize_edges(edges.toDF("node", "root").withColumn("moved", lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        parents = prepare_for_skew_join(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        next_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS node",
                "coalesce(grandparent, root) AS root",
                "root != parent OR grandparent IS NOT NULL AS moved",
            )
        )
        edges = scratch.hold(_normalize_edges(next_edges))
    return edges.drop("moved")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return (
        edges.filter("node != root")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component's root."""
    roots = components.toDF(column, "_root")
    joined = df.join(roots, column, "left").withColumn(
        column, coalesce("_root", column)
    )
    return joined.select(*df.columns)
