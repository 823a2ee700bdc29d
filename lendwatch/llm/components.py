"""Connected components of a graph whose edges link duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from lendwatch.sources.scratch import materialize


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a task-local edge list and the smallest node in each one's component.

    Linking each node to that root preserves the components, with at most one edge per node.
    """
    nodes, node_indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map edges (`node`, `other`) to (`node`, `root`), the smallest node in the component.

    Root nodes are omitted from the output. Duplicate edges and self-loops have no effect.

    Edges point from the larger node to the smaller. Each iteration redirects a node's parent edge
    to its grandparent, and moves its other edges to the parents of their endpoints. The edge count
    never grows, and path lengths halve each iteration (Liu and Tarjan, 2019). Both sides of each
    join are materialized, so AQE can split the edges of a high-degree node across tasks.
    """
    node = col("node")
    root = col("root")
    parent = col("own_parent")
    edges_df = materialize(
        pairs_df.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("root"),
            lit(True).alias("moved"),
        ).filter(node != root)
    )
    while edges_df.filter("moved").count():
        parents_df = materialize(edges_df.groupBy("node").agg(F.min("root")))
        joined_df = edges_df.join(parents_df.toDF("node", "own_parent"), "node").join(
            parents_df.toDF("root", "next_parent"), "root", "left"
        )
        src = when(root == parent, node).otherwise(parent)
        dst = coalesce("next_parent", "root")
        relinked_df = joined_df.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            ((root != parent) | (root != dst)).alias("moved"),
        )
        edges_df = materialize(
            relinked_df.filter(node != root)
            .groupBy(node, root)
            .agg(F.max("moved").alias("moved"))
        )
    return edges_df.drop("moved")
