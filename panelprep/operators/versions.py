"""Versioned rows: keep the latest version per key, merge newer versions in.

The latest version is the maximum of a struct of the version columns, compared field by field
with NULL lowest. Spark finds such a maximum by sorting the rows by key. The rows are therefore first
dealt out by key, so that each task sorts one small share, and only once: sorting the input as it is
read would take memory for a whole split, which columnar files pack very tightly, and would save
little, as most keys have one or two rows. The sort spills, so no group has to fit into memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.functions.columns import latest_first


def latest_version(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    count_name: str | None = "n_versions",
    more: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct key: the row greatest by ``order`` (NULL lowest), columns unchanged.

    ``order`` lists the version columns, most significant first; rows tied on all of them are
    identical in those columns, so exact repeats collapse to one. With ``count_name`` the number
    of input rows per key is added, and with ``more`` further aggregates over them, by name.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = order + rest
    best = F.max(latest_first(ordered)).alias("_best")
    added = ({count_name: F.count(F.lit(1))} if count_name else {}) | (more or {})
    aggs = [best] + [total.alias(name) for name, total in added.items()]
    grouped = df.repartition(*keys).groupBy(*keys).agg(*aggs)
    cols = [F.col(k) if k in keys else F.col(f"_best.{k}").alias(k) for k in df.columns]
    return grouped.select(*cols, *added)


def upsert_versions(
    current: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    version_col: str,
    tie_order: list[str],
    source_col: str = "source",
    current_source: str = "history",
    incoming_source: str = "feed",
) -> DataFrame:
    """Merge ``incoming`` rows into ``current``: per key the newest version wins.

    Both inputs carry the same columns, including ``version_col``; ``current`` may also carry
    ``source_col`` from an earlier merge. Ties on the version time go to the incoming row, then to the greatest by ``tie_order`` (NULL lowest). The result is a
    maximum over the union, so it does not depend on the order of rows or batches, and merging
    the same incoming rows again changes nothing.
    """
    cols = [c for c in incoming.columns if c != source_col]
    rank = "_incoming"
    if source_col in current.columns:
        # a table that is itself the result of earlier merges keeps the origin of its rows
        current_rank = F.when(F.col(source_col) == incoming_source, 1).otherwise(0)
    else:
        current_rank = F.lit(0)
    both = current.select(*cols, current_rank.alias(rank)).unionByName(incoming.select(*cols, F.lit(1).alias(rank)))
    order = [version_col, rank, *tie_order]
    rest = [c for c in cols if c not in keys and c not in order]
    grouped = both.repartition(*keys).groupBy(*keys).agg(F.max(latest_first(order + rest)).alias("_best"))
    source = F.when(F.col(f"_best.{rank}") == 1, F.lit(incoming_source)).otherwise(F.lit(current_source))
    return grouped.select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols], source.alias(source_col)
    )
