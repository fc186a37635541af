"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.session import checkpoint


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable node for each of the nodes 0 to n - 1."""
    label = np.arange(n)
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph.

    ``edges`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node that it reaches.  Each pass hangs the larger
    neighbours of every node, then the node itself, on its smallest neighbour;
    the number of passes grows with the logarithm of the longest path.  No node's
    neighbours are ever gathered in one place: passes only take minima and join.
    """
    edges = checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(small, "a")
        edges = checkpoint(joined.select("a", F.col("low").alias("b"))
                           .union(joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                           .distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
