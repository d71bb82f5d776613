"""Compare a Spark result with rows from DuckDB as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from panelprep.plans.sql import expected_sql

TABLES = ("store_days", "horizon_days", "store_meta", "feed_lines")


def duckdb_rows(base_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(expected_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows):
    assert list(spark_cols) == list(ref_cols), f"columns {spark_cols} != {ref_cols}"
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in ref_rows], key=_key)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for i, (x, y) in enumerate(zip(left, right)):
        for j, (a, b) in enumerate(zip(x, y)):
            assert same(a, b), f"row {i} column {spark_cols[j]}: {a!r} != {b!r}\n spark {x}\n ref   {y}"
