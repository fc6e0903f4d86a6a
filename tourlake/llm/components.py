"""Distributed connected components, computed without collecting the edges on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tourlake.llm.steps import Materializer, look_up
from tourlake.llm.tasks import Batches, map_batches, rebatch_by_key

FOREST_SCHEMA = "node long, root long"


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Contract edges into stars that link each non-root node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return {"node": nodes[children], "root": nodes[parent[children]]}


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges_df`` must match ``FOREST_SCHEMA``, with ``root < node``. Each iteration contracts the edges
    within a batch into stars, then applies pointer jumping to halve long paths. Edges are partitioned
    by ``node`` rather than ``root``, so a giant component is spread across all tasks.
    """

    def contract_edges(batches: Batches):
        for batch in rebatch_by_key(batches, "node"):
            yield spanning_stars(batch["node"].to_numpy(), batch["root"].to_numpy())

    while True:
        partitioned_df = (
            edges_df.repartition("node").distinct().sortWithinPartitions("node")
        )
        forest_df = materialize(
            map_batches(partitioned_df, contract_edges, FOREST_SCHEMA)
        )
        parents_df = materialize(
            forest_df.groupBy("node").agg(
                F.min("root").alias("above"), count("*").alias("roots")
            )
        )
        joined_df = look_up(
            forest_df, parents_df.withColumnRenamed("node", "root"), "root", "left"
        )
        edges_df = materialize(
            joined_df.select("node", coalesce("above", "root").alias("root"), "above")
        )
        changed_df = edges_df.filter(col("above").isNotNull()).select("node")
        if changed_df.union(
            parents_df.filter(col("roots") > 1).select("node")
        ).isEmpty():
            return forest_df
        edges_df = edges_df.drop("above")
