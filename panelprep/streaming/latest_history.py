"""Streaming upsert of the history: the latest version of each store and day as rows arrive.

The history table itself is the state. Each micro-batch adds, per (store_id, date) it touches, the greatest
version among its rows (the maximum of a struct of the version columns, NULL lowest) and their number;
readers take the maximum and the sum over all batches. Neither depends on arrival order or batch
boundaries, so the table equals the batch deduplication whatever order the rows arrive in. Memory and time
follow the rows that arrive, not all the days ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelprep.functions.columns import latest_first
from panelprep.plans.common import DATE, KEY, VERSION_ORDER
from panelprep.session import stream_root
from panelprep.sources.tables import STORE_DAYS_SCHEMA, read_stream
from panelprep.streaming.sinks import read_keyed, run_available, write_batch

LATEST_SCHEMA = StructType([*STORE_DAYS_SCHEMA.fields, StructField("n_versions", LongType())])


def merge_versions(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the latest version among ``parts`` and the number of rows that they stand for."""
    grouped = parts.repartition(*keys).groupBy(*keys).agg(
        F.max(latest_first(VERSION_ORDER)).alias("_best"), F.sum("n_versions").alias("n_versions")
    )
    return grouped.select(*keys, "_best.*", "n_versions")


def run_latest_history(rows: DataFrame, table: str, checkpoint: str) -> None:
    """Add every available row of the ``rows`` stream to the history table, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(merge_versions(batch.withColumn("n_versions", F.lit(1).cast("bigint")), [KEY, DATE]), table, batch_id)

    run_available(rows, write, checkpoint, output_mode="append")


def read_latest_history(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, LATEST_SCHEMA, [KEY, DATE], merge_versions).select([f.name for f in LATEST_SCHEMA.fields])


def stream_latest_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the history as a stream and keep the latest version of each store and day."""
    rows = read_stream(spark, base_dir, "store_days")
    root = stream_root(spark, "history_versions", base_dir)
    table = f"{root}/table"
    run_latest_history(rows, table, f"{root}/checkpoint")
    return read_latest_history(spark, table)
