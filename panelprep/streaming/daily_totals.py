"""Streaming daily sales totals over the history as it loads.

Rows may arrive in any order and in any split into micro-batches. The running total of each
trading day lives in the streaming state store (one entry per day, however many rows), and every
micro-batch writes the new totals of the days it touched. There is no watermark: a row loaded
months late still adds to its day, so no row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from panelprep.session import stream_root
from panelprep.sources.tables import read_stream
from panelprep.streaming.sinks import keyed_upsert_writer, read_keyed, run_available

TOTALS_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("total_sales", LongType()), StructField("n_rows", LongType())]
)


def running_totals(rows: DataFrame, date_col: str = "date", value: str = "sales") -> DataFrame:
    """Streaming aggregate: per date, the sum of ``value`` (nulls as 0) and the row count."""
    return rows.where(F.col(date_col).isNotNull()).groupBy(date_col).agg(
        F.sum(F.coalesce(F.col(value), F.lit(0))).cast("bigint").alias(f"total_{value}"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def run_daily_totals(rows: DataFrame, table: str, checkpoint: str) -> None:
    """Fold every available row of the ``rows`` stream into the totals table, then stop."""
    run_available(running_totals(rows), keyed_upsert_writer(table), checkpoint, output_mode="update")


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current totals: per date, the latest value any batch wrote."""
    return read_keyed(spark, table, TOTALS_SCHEMA, ["date"])


def stream_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the history as a stream, keep running totals per date, return the totals table."""
    rows = read_stream(spark, base_dir, "store_days")
    root = stream_root(spark, "daily_totals", base_dir)
    table = f"{root}/table"
    run_daily_totals(rows, table, f"{root}/checkpoint")
    return read_daily_totals(spark, table)
