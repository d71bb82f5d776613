"""Preparation for forecasting: fills, audits and the two CSV exports.

The export job reads the history, the horizon and the store attributes; fills unknown horizon
open flags for named stores; fills missing competition distance with the store-table median
(before the join, so every store gets the same value); left-joins the attributes onto both fact
tables; and writes each as a CSV folder. The large fact tables are never shuffled for the fill:
the median is a one-row broadcast and the attribute join broadcasts the store table when Spark
measures it as small.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators import profile
from panelprep.operators.clean import fill_for_keys, fill_median
from panelprep.operators.join import enrich, join_audit as audit_joins
from panelprep.plans.common import (
    DEFAULT_FILL_STORES,
    KEY,
    STORE_ATTRIBUTES,
    horizon_days,
    latest_store_days,
    one_row_per_store,
    store_days,
    store_meta,
)
from panelprep.session import job_path
from panelprep.sources.csv import read_written_csv, write_csv
from panelprep.sources.tables import load_typed


def filled_horizon(horizon: DataFrame, fill_stores: list[str] | None = None) -> DataFrame:
    """Unknown open flags become 1 for the listed stores only; everything else is unchanged."""
    stores = DEFAULT_FILL_STORES if fill_stores is None else fill_stores
    return fill_for_keys(horizon, "open", 1, KEY, stores)


def filled_meta(meta: DataFrame, approx: bool = False) -> DataFrame:
    """Missing competition distance becomes the median distance of the store table."""
    return fill_median(meta, "competition_distance", approx=approx)


def fill_horizon_open(spark: SparkSession, base_dir: str, fill_stores: list[str] | None = None) -> DataFrame:
    """The horizon with unknown open flags of the named stores set to 1."""
    return filled_horizon(horizon_days(spark, base_dir), fill_stores)


def fill_store_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store table with missing competition distance set to the exact median."""
    return filled_meta(store_meta(spark, base_dir))


def approx_distance_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same fill with an approximate median, for store tables too large for an exact one."""
    return filled_meta(store_meta(spark, base_dir), approx=True)


def null_audit_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the horizon and store tables before and after cleaning."""
    h, m = horizon_days(spark, base_dir), store_meta(spark, base_dir)
    return profile.null_audit(
        {"horizon_days": h, "store_meta": m}, {"horizon_days": filled_horizon(h), "store_meta": filled_meta(m)}
    )


def prepare_exports(
    history: DataFrame, horizon: DataFrame, meta: DataFrame, fill_stores: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The two merged tables: history and horizon, each with the filled store attributes."""
    stores = filled_meta(meta)
    sales_meta = enrich(history, stores, KEY, STORE_ATTRIBUTES)
    future_meta = enrich(filled_horizon(horizon, fill_stores), stores, KEY, STORE_ATTRIBUTES)
    return sales_meta, future_meta


def join_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns before and after both store joins, nulls per resulting column."""
    history, horizon, meta = store_days(spark, base_dir), horizon_days(spark, base_dir), store_meta(spark, base_dir)
    sales_meta, future_meta = prepare_exports(history, horizon, meta)
    return audit_joins(
        {"sales_meta": (history, sales_meta), "future_meta": (filled_horizon(horizon), future_meta)},
        STORE_ATTRIBUTES,
    )


def run_export(
    spark: SparkSession, base_dir: str, out_dir: str, fill_stores: list[str] | None = None, fmt: str = "parquet"
) -> dict[str, str]:
    """The whole export job: read, fill, join, write ``sales-meta`` and ``future-meta`` CSV folders.

    Inputs are ``store_days``, ``horizon_days`` and ``store_meta`` under ``base_dir`` as Parquet or,
    with ``fmt="csv"``, as raw CSV files read by column name. Each output folder is replaced as a
    whole; Spark commits it only after every task succeeded, so a rerun after a stop rewrites the
    same output. Returns the two paths.
    """
    history, horizon, meta = (load_typed(spark, base_dir, n, fmt) for n in ("store_days", "horizon_days", "store_meta"))
    sales_meta, future_meta = prepare_exports(history, horizon, meta, fill_stores)
    paths = {"sales_meta": posixpath.join(out_dir, "sales-meta"), "future_meta": posixpath.join(out_dir, "future-meta")}
    write_csv(sales_meta, paths["sales_meta"])
    write_csv(future_meta, paths["future_meta"])
    return paths


def export_sales_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history with store attributes as CSV and return what was written."""
    history, meta = store_days(spark, base_dir), store_meta(spark, base_dir)
    out = enrich(history, filled_meta(meta), KEY, STORE_ATTRIBUTES)
    path = job_path(spark, "exports", "sales-meta", base_dir)
    write_csv(out, path)
    return read_written_csv(spark, path, out.schema)


def export_future_meta(spark: SparkSession, base_dir: str, fill_stores: list[str] | None = None) -> DataFrame:
    """Write the filled horizon with store attributes as CSV and return what was written."""
    horizon, meta = horizon_days(spark, base_dir), store_meta(spark, base_dir)
    out = enrich(filled_horizon(horizon, fill_stores), filled_meta(meta), KEY, STORE_ATTRIBUTES)
    path = job_path(spark, "exports", "future-meta", base_dir)
    write_csv(out, path)
    return read_written_csv(spark, path, out.schema)


def export_readback_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both exports as CSV and describe every column of what the files give back.

    Comparing the measures with those of the tables before writing proves that the delivery lost and
    changed nothing.
    """
    written = {"sales-meta": export_sales_meta(spark, base_dir), "future-meta": export_future_meta(spark, base_dir)}
    return profile.column_measures(written).withColumnRenamed("table_name", "dataset")


def store_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per store: span, open days and sales of the latest history, with filled attributes.

    A store listed more than once takes the attributes of its row smallest by type, assortment and
    distance (NULLs last), so the summary keeps one line per store.
    """
    latest = latest_store_days(store_days(spark, base_dir), count_name=None)
    is_open = F.col("open") == 1
    summary = latest.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(is_open).cast("bigint").alias("open_days"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.avg(F.when(is_open, F.col("sales"))).alias("mean_open_sales"),
    )
    attrs = one_row_per_store(filled_meta(store_meta(spark, base_dir)))
    return summary.join(attrs, KEY, "left")
