"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.frames import find_hot_keys, salted_lookup
from tablecraft.sources.scratch import materialize_table

EDGE_SCHEMA = "node bigint, parent bigint"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Rewrite edges so each non-root node points to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    non_root = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[non_root], "parent": nodes[root[non_root]]})


def _star_edges_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield to_star_edges(*(endpoints.to_numpy() for endpoints in batch.columns))


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent (itself if it has none), degree and convergence flag."""
    endpoints = edges.union(edges.select("parent", F.lit(None)))
    is_leaf = (F.min("parent") == F.max("parent")) & (F.count("parent") == F.count("*"))
    return endpoints.groupBy("node").agg(
        F.coalesce(F.min("parent"), "node").alias("least"),
        F.count("*").alias("degree"),
        ((F.count("parent") == 0) | is_leaf).alias("settled"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the minimum node in its component.

    Edges point from a ``node`` to a smaller ``parent``. Each iteration attaches a node to its
    grandparent and links its other parents to its minimum parent, until every component is a star.
    Path lengths halve on each iteration, and joins on high-degree nodes are salted to reduce skew.
    """
    while True:
        edges = materialize_table(edges, "links")
        nodes = materialize_table(_summarize_nodes(edges), "nodes")
        if not nodes.filter(~F.col("settled")).count():
            return nodes.select("node", F.col("least").alias("root"))

        hot_keys = find_hot_keys(nodes, "node", "degree")
        for endpoint in ("parent", "node"):
            min_parents = nodes.select("node", "least").toDF(
                endpoint, f"above_{endpoint}"
            )
            edges = salted_lookup(edges, min_parents, endpoint, hot_keys)
        rewired = edges.selectExpr(
            "if(parent = above_node, node, above_node) AS own", "above_parent"
        )
        edges = rewired.mapInArrow(_star_edges_per_batch, EDGE_SCHEMA)
