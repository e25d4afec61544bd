"""Connected components of links between document ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointmine.llm.corpus import saved


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links a-b, each with the smallest node that these links lead to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, root): root is the smallest node reachable.

    Nodes without a link, and the roots themselves, have no row.  Every round
    hangs larger neighbours, then smaller ones, on a node's smallest neighbour,
    until each component is a star; the number of rounds grows with the
    logarithm of the number of nodes.  Only minima per node are gathered, never
    the neighbours of one node.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = _signature(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        edges = saved(large.join(low, "a").select(moved.alias("a"), F.col("low").alias("b")).distinct())
        before, state = state, _signature(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
