"""Row selection: previews, the latest rows of one entity, repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelprep.session import stored

_HASH_SPAN = 2.0**64


def sort_rows(df: DataFrame, by: list[str], ascending: bool = True) -> DataFrame:
    """Sort on ``by`` in one direction, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) if ascending else F.desc_nulls_last(c) for c in by])


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small, limited result 1..n in ``order``."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (NULLs last) with ``position``.

    Plans as a top-n (each task keeps ``n`` rows), never a full sort.
    """
    order_by = order_by or df.columns
    order = [F.asc_nulls_last(c) for c in order_by]
    return with_position(df.orderBy(*order).limit(n), order)


def recent_history(df: DataFrame, date_col: str, n: int = 30, cols: list[str] | None = None) -> DataFrame:
    """The latest ``n`` rows by ``date_col``, oldest first, with ``position`` (1 = oldest)."""
    cols = cols or df.columns
    latest = df.orderBy(F.desc(date_col)).limit(n)
    return with_position(latest.select(*cols), [F.asc(date_col)])


def sample_n(df: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly ``min(n, rows)`` rows without replacement.

    Every row gets a 64-bit hash of the seed and all its values; the sample is the ``n`` rows with
    the smallest hashes (ties broken by the values), so the same table, ``n`` and seed give the
    same rows whatever the partitioning or cluster size. Copies of a row share a hash and are
    drawn together, each at most once.

    The values are read in one scan. It stores the rows of a hash range that holds slightly more than ``n`` rows, as the
    hash is uniform and the row count comes from the file footers. Only a table with very many copies
    can need a wider range and another scan.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.select("*", F.xxhash64(F.lit(seed), *cols).alias("_h"))
    total = df.count()
    if total <= n:
        return df
    fraction = (n + 6 * n**0.5 + 20) / total
    while fraction < 1:
        near = stored(hashed.where(F.col("_h") < int(fraction * _HASH_SPAN - _HASH_SPAN / 2)), "sample")
        if near.count() >= n:
            hashed = near
            break
        fraction *= 2
    return hashed.orderBy("_h", *cols).limit(n).drop("_h")
