"""Connected components of a graph held in DataFrames.

Alternating large-star and small-star steps turn any graph into stars around the smallest node of
each component in a number of rounds that grows with the logarithm of its size. Edges stay in Spark;
only a count and a checksum reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.tables import saved


def local_stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stars (node, smallest node) with the same components as the given links of one task."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    others = root != np.arange(len(nodes))
    return nodes[others], nodes[root[others]]


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself."""
    if smaller_only:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    else:
        around = links.select("a", "b").select(
            F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                              F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("e")
        ).select("e.*")
    lowest = around.groupBy("node").agg(F.min("near").alias("low"))
    lowest = lowest.select(F.col("node").alias("centre"), F.least("node", "low").alias("low"))
    moved = around.join(lowest, around.node == lowest.centre)
    if smaller_only:
        kept = moved.where("near != low").select(F.col("near").alias("a"), F.col("low").alias("b"))
        kept = kept.unionAll(lowest.select(F.col("centre").alias("a"), F.col("low").alias("b")))
    else:
        kept = moved.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    return kept.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links(a, b)``: the smallest node it reaches.

    Links may repeat, point either way or lead from a node to itself; a node without a link to
    another one is not in the result.
    """
    links = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    mark = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        mark = tuple(found)
        links = saved(_stars(_stars(links, smaller_only=False), smaller_only=True), "links")
