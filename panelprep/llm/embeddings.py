"""Near-duplicate embeddings by cosine, with binary codes deciding which pairs are computed exactly.

Vectors are turned by a random rotation and kept as signs plus one correction factor. The signs of one
vector and the rotated values of another give an unbiased estimate of their inner product; pairs whose
estimate lies below the threshold by more than the confidence bound are dropped, the others are
computed in double precision. Equal vectors are compared once and counted by their copies.

Vectors are compared within their label only. A large label is cut into blocks, and every pair of
blocks is one task, so no task holds more than two blocks however large a label is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.components import components, local_stars
from panelprep.llm.tables import saved

BLOCK_ROWS = 16384
LOT = 256
#: Half-width of the confidence bound in standard deviations of the estimate.
DEVIATIONS = 6.5


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """Random orthogonal matrix; short vectors are turned into a space of at least 64 dimensions."""
    wide = max(64, size)
    turned, upper = np.linalg.qr(np.random.default_rng(seed).normal(size=(wide, wide)))
    return (turned * np.sign(np.diag(upper)))[:size].astype(np.float32)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield (i, j) index arrays of the pairs of unit vectors with inner product >= threshold."""
    turn = rotation(left.shape[1])
    wide = turn.shape[1]
    values = right.astype(np.float32) @ turn
    rotated = left.astype(np.float32) @ turn
    factor = np.abs(rotated).sum(1) / np.sqrt(wide)
    signs = np.where(rotated >= 0, np.float32(1), np.float32(-1)) / (np.sqrt(wide) * factor)[:, None].astype(np.float32)
    spread = np.sqrt(np.maximum(0, 1 - factor**2) / (wide - 1)) / factor * np.sqrt(max(0.0, 1 - threshold**2))
    least = (threshold - DEVIATIONS * spread - 1e-4).astype(np.float32)
    for start in range(0, len(left), LOT):
        estimate = signs[start : start + LOT] @ values.T
        i, j = np.nonzero(estimate >= least[start : start + LOT, None])
        for lot in range(0, len(i), 1 << 17):
            a, b = i[lot : lot + (1 << 17)] + start, j[lot : lot + (1 << 17)]
            exact = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            yield a[exact], b[exact]


def _compare(rows: pa.Table, threshold: float) -> pa.Table:
    """Links between the one or two blocks of a task: per vector the copies it links to and its local star."""
    nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    vectors = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(nodes), -1)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    first = rows["block"].to_numpy() == rows["low"].to_numpy()
    left, right = np.flatnonzero(first), np.flatnonzero(~first)
    same = not len(right) and rows["low"][0] == rows["high"][0]
    links = np.zeros(len(nodes), np.int64)
    found = []
    for i, j in close_pairs(vectors[left], vectors[left if same else right], threshold):
        a, b = left[i], (left if same else right)[j]
        if same:
            a, b = a[i < j], b[i < j]
        links += np.bincount(a, copies[b], len(nodes)).astype(np.int64) + np.bincount(b, copies[a], len(nodes)).astype(np.int64)
        found.append(local_stars(nodes[a], nodes[b]))
    root = nodes.copy()
    if found:
        names, tops = local_stars(*map(np.concatenate, zip(*found)))
        order = np.argsort(nodes)
        root[order[np.searchsorted(nodes[order], names)]] = tops
    kept = links > 0
    return pa.table({"a": nodes[kept], "b": root[kept], "links": links[kept]})


def embedding_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93
) -> DataFrame:
    """Return (id, n_links, component_id, kept) for every row.

    Two vectors link when their labels and lengths are equal and their cosine reaches the threshold. A
    null label or a vector that is null, empty, zero or has a null or non-finite component links with
    nothing. ``component_id`` is the smallest id reachable by links, ``kept`` marks the rows with that id.
    """
    number = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: F.abs(number(x)) < float("inf")) & F.exists("embedding", lambda x: number(x) != 0), F.lit(False)
    )
    digest = F.when(usable, F.struct(F.xxhash64("label", "embedding").alias("x"), F.hash("embedding", "label").alias("y"), F.size("embedding").alias("size")))
    rows = saved(rows.withColumn("same", digest), "vectors")
    distinct = rows.where("same is not null").groupBy("same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"), F.any_value("label").alias("label")
    )
    distinct = saved(distinct.withColumn("size", F.col("same.size")), "distinct")
    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = distinct.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "size", "node", "copies", "embedding", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = saved(
        dealt.groupBy("label", "size", "low", "high").applyInArrow(lambda part: _compare(part, threshold), "a long, b long, links long"), "near"
    )
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = components(links.select("a", "b"))
    known = distinct.select("same", "node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.select("id", "same").join(known, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
