"""Streaming daily totals that close each trading day after a lateness limit.

A row counts when it was loaded at most ``late_days`` days after its trading day; later rows are
dropped. That depends on the row alone, so the totals are the same however the rows are batched. The
watermark follows the latest trading day seen and only decides when a day is final: its total is then
written once (append mode) and its state dropped. It trails one day more than the limit, so a day
stays open as long as rows delivered in load order may still count for it.

This is the job to use when totals must be published on a schedule and kept bounded in memory, while
``daily_totals`` keeps every day open forever. The sink is Spark's file sink, which records committed
files in its own log, so a restart from the checkpoint writes every closed day exactly once. Days are
UTC days in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.functions.columns import utc_date
from panelprep.session import stream_root
from panelprep.sources.tables import read_stream

LATE_DAYS = 7


def on_time(date_col: str = "date", loaded_col: str = "loaded_at", late_days: int = LATE_DAYS) -> Column:
    """Whether a row was loaded within the lateness limit of its trading day."""
    return F.datediff(utc_date(loaded_col), F.col(date_col)) <= late_days


def closed_daily_totals(rows: DataFrame, late_days: int = LATE_DAYS, date_col: str = "date", value: str = "sales") -> DataFrame:
    """Streaming aggregate: per trading day, total ``value`` (nulls as 0) and rows, final once closed."""
    midnight = F.timestamp_seconds(F.unix_date(date_col) * F.lit(86_400))
    grouped = (
        rows.where(on_time(date_col, late_days=late_days))
        .withColumn("_event_time", midnight)
        .withWatermark("_event_time", f"{late_days + 1} days")
        .groupBy(F.window("_event_time", "1 day").alias("_day"))
        .agg(
            F.sum(F.coalesce(F.col(value), F.lit(0))).cast("bigint").alias(f"total_{value}"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return grouped.select(utc_date("_day.start").alias(date_col), f"total_{value}", "n_rows")


def run_closed_daily_totals(rows: DataFrame, table: str, checkpoint: str, late_days: int = LATE_DAYS) -> None:
    """Append every day closed by the rows available now to ``table``, then stop."""
    query = (
        closed_daily_totals(rows, late_days)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_closed_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The published totals: the days closed so far."""
    return spark.read.parquet(table)


def stream_watermarked_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the history as a stream and return the totals of the days closed so far."""
    root = stream_root(spark, "watermarked_daily_totals", base_dir)
    run_closed_daily_totals(read_stream(spark, base_dir, "store_days"), f"{root}/table", f"{root}/checkpoint")
    return read_closed_daily_totals(spark, f"{root}/table")
