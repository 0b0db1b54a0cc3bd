"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.sources.tables import checkpointed


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` indices by the edges ``(a, b)``."""
    root = np.arange(n)
    while True:
        left, right = root[a], root[b]
        differ = left != right
        if not differ.any():
            return root
        a, b, left, right = a[differ], b[differ], left[differ], right[differ]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while True:
            above = root[root]
            if (above == root).all():
                break
            root = above


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge.

    ``edges`` has two bigint columns ``a`` and ``b``. Each round first links
    every node's larger neighbours to its smallest one, then does the same
    with its smaller neighbours, until all nodes hang on their component's
    smallest. That takes about as many rounds as the longest path has binary
    digits. No node's neighbours are gathered: both steps are a minimum per
    node and a join. The minima are stored before they are joined, so that Spark
    can split a node with a large part of all edges. Rounds are cut by tables in the shared folder.
    """
    edges = checkpointed(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    while True:
        ends = edges.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            edges.select("v", F.lit(0), F.lit(1))
        )
        # Finished when every node has one edge up, or only edges from below.
        unfinished = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if unfinished.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            break
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = checkpointed(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        edges = checkpointed(edges)
        lowest = checkpointed(edges.groupBy("u").agg(F.min("v").alias("m")))
        edges = edges.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(edges.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct())
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionAll(edges.select("v", "v").distinct())
