"""Connected components using iterative joins, with each iteration staged in the shared folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from timebraid.sources.scratch import stage


def smallest_reachable(edge_list: DataFrame) -> DataFrame:
    """Map each ``doc`` in a two-column edge list to ``root``, the smallest id in its connected component.

    Roots get no row of their own. Edges point from the larger id to the smaller, and a node's parent
    is its smallest neighbour. Each iteration redirects the parent edge to the grandparent and moves
    the node's other edges to its parent. Path lengths halve, the edge count never grows, and a
    node's neighbours are never collected into a single row.
    """
    id_columns = edge_list.columns
    edges = stage(
        edge_list.select(
            greatest(*id_columns).alias("doc"), least(*id_columns).alias("root")
        ).where("doc != root")
    )
    changed_edges = edges
    while not changed_edges.isEmpty():
        # Stage the parents so adaptive query execution can split skewed join keys (parents with many children).
        parents = stage(edges.groupBy("doc").agg(F.min("root").alias("parent")))
        is_parent_edge = col("root") == col("parent")
        updated_edges = (
            edges.join(parents, "doc")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .select(
                when(is_parent_edge, col("doc")).otherwise(col("root")).alias("doc"),
                when(is_parent_edge, coalesce("grandparent", "parent"))
                .otherwise(col("parent"))
                .alias("root"),
                (~is_parent_edge | isnotnull("grandparent")).alias("moved"),
            )
        )
        edges = stage(
            updated_edges.groupBy("doc", "root").agg(F.max("moved").alias("moved"))
        )
        changed_edges = edges.where("moved")
    return edges.select("doc", "root")


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a ``smallest_reachable`` result with new edges between roots or previously unconnected ids."""
    new_roots = smallest_reachable(new_edges)
    joined = components.join(new_roots.toDF("root", "new_root"), "root", "left")
    return joined.select("doc", coalesce("new_root", "root").alias("root")).union(
        new_roots
    )
