"""Connected components of large graphs, by alternating star contractions.

Every round replaces edges by edges to smaller neighbours: first larger
neighbours are linked to the smallest one, then smaller ones (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). At the end every node
of a component has one edge, to the component's smallest node. Rounds grow
with the logarithm of a component's size. The smallest neighbours are written
out before they are joined, so a node with very many edges, whose partition is
skewed, can be split by adaptive execution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.session import RunState


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node with the smallest node it is connected to, within one batch."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    child = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[child], nodes[label[child]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b) that isn't its own root.

    ``root`` is the smallest node of the component. Self-links and repeated
    links change nothing; an empty table gives an empty result.
    """
    state = RunState(links.sparkSession, "links")

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = state.keep(edges)
    before = summary(edges)
    while before[0]:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = state.keep(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        edges = state.keep(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = state.keep(edges.groupBy("a").agg(F.min("b").alias("low")))
        linked = edges.join(lowest, "a").select(
            F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        )
        edges = state.keep(linked.where("a != b").distinct())
        after = summary(edges)
        state.release_all_but(1)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
