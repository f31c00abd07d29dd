"""Connected groups of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.inputs import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b bigint): the smallest node reachable from it.

    Alternates two rewrites until nothing changes: link each node's larger
    neighbours, then its smaller ones, to the smallest of them all.  Both keep
    the groups and shrink every group towards a star around its smallest node
    in a number of rounds logarithmic in its size.  Loops, repeated edges and
    NULL ends are ignored; a hub is only ever reduced to a minimum or joined,
    never gathered in one task.
    """
    links = cut(_ordered(edges.select("a", "b")))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = _ordered(both.where("b > a").join(least, "a").select("b", F.col("m").alias("a")))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(least, "a")
        links = cut(_ordered(near.select("a", F.col("m").alias("b")).unionByName(near.select(F.col("b").alias("a"), F.col("m").alias("b")))))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with the larger node in ``a``."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of nodes i and j pair by pair; a label is the smallest node of its group."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j = i[apart], j[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent = up
        labels = parent[labels]
