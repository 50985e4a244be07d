"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tallyloom.runtime import IterationStateTable


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edge_list`` has two id columns. In each iteration a node takes its smallest neighbour as its
    parent, shortcuts to its grandparent, and moves its other edges to the parent (Liu and Tarjan,
    2019), so the number of iterations is logarithmic in the component size. Neighbours are only
    aggregated with ``min`` or joined, so Spark can split a high-degree node across tasks.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    state = IterationStateTable()
    edges = state.replace(edges.filter("node != root"))
    changed = not edges.isEmpty()
    while changed:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        endpoints = new_src, coalesce("above", "root")
        rewired = joined.select(
            greatest(*endpoints).alias("node"),
            least(*endpoints).alias("root"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        deduplicated = rewired.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        materialized = state.replace(deduplicated)
        edges = materialized.filter("node != root").drop("moved")
        changed = not materialized.filter("moved").isEmpty()
    return edges
