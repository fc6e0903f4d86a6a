"""Resolve root nodes in parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tourlake.operators.joins import join_lookup
from tourlake.sources.scratch import materialize


def resolve_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root`` and ``depth``, both null if its path leads to a cycle.

    ``edges`` must have one row per node. A root is a node whose parent is null or not a known node.
    Uses pointer jumping: each iteration advances to the ancestor's ancestor, so depth d takes about
    log2(d) iterations. If an iteration resolves no new nodes, all remaining paths lead to cycles.
    """
    nodes = materialize(edges.select(node_col, parent_col))
    parent_lookup = nodes.select(
        col(node_col).alias(parent_col), lit(True).alias("_known")
    )
    is_root = col("_known").isNull()
    paths = materialize(
        join_lookup(nodes, parent_lookup, [parent_col], "left").select(
            node_col,
            when(is_root, col(node_col)).otherwise(col(parent_col)).alias("ancestor"),
            (~is_root).cast("long").alias("steps"),
            is_root.alias("arrived"),
        )
    )
    previous_count = None
    while (unresolved_count := paths.filter(~col("arrived")).count()) not in (
        0,
        previous_count,
    ):
        previous_count = unresolved_count
        ancestor_paths = paths.select(
            col(node_col).alias("ancestor"),
            struct("ancestor", "steps", "arrived").alias("next"),
        )
        extended_paths = join_lookup(
            paths.filter(~col("arrived")), ancestor_paths, ["ancestor"]
        ).select(
            node_col,
            "next.ancestor",
            (col("steps") + col("next.steps")).alias("steps"),
            "next.arrived",
        )
        paths = materialize(paths.filter("arrived").unionByName(extended_paths))
    return paths.select(
        node_col,
        when(col("arrived"), col("ancestor")).alias("root"),
        when(col("arrived"), col("steps")).cast("int").alias("depth"),
    )
