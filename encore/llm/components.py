"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import release, write_and_read


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to a star per component: every node but the smallest, with that smallest node."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        # A node's old label follows it, or links between labelled groups would be lost.
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two star steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  The number of
    edges never grows and the number of passes is logarithmic in practice.  A
    node's smallest neighbour comes from a partial aggregate, and joins read
    written tables on both sides, so adaptive execution can split a node that
    holds a large share of the edges.  Every pass is written to the shared folder
    and replaces the one before.
    """
    edges = write_and_read(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = write_and_read(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        large = write_and_read(both.where("b > a").join(lowest, "a")
                               .select(F.col("b").alias("a"), F.col("low").alias("b"))
                               .where("a <> b").distinct(), "large-star")
        least = write_and_read(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(least, "a")
        stars = write_and_read(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                               .union(small.select("a", F.col("low").alias("b")))
                               .where("a <> b").distinct(), "small-star")
        release(edges, lowest, large, least)
        edges = stars
        # Equal counts and checksums of two passes: the stars are stable.
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
