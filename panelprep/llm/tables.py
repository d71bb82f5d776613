"""Intermediate tables and held-out folds shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.session import shared_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write the frame below the session's shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read, not a recomputation.
    Token lists and texts take a third less room with zstd than with Spark's default.
    """
    spark = frame.sparkSession
    path = shared_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def hand_over_in_small_batches(spark: SparkSession, rows: int = 512) -> None:
    """Let Spark hand at most ``rows`` rows at a time to Python, unless the session has a smaller number.

    Spark's default of 10,000 is meant for short values; with texts or token lists every copy of such
    a batch, in the JVM and in Python, takes tens of megabytes per core. Results don't change.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, rows)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the tables of a folder, in a session set up for long texts."""
    hand_over_in_small_batches(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a key: CRC-32 of its text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows in an order that depends only on the key, the same for any partitioning."""
    return frame.orderBy(F.xxhash64(F.lit(17), F.col(key)), F.col(key)).limit(rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled keys as (key, text, label), without null texts.

    The keys are drawn from the small label table, so the texts are filtered in one scan and not shuffled.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(key).alias("key"), (F.col(label_col) == 1).alias("label"))
    chosen = F.broadcast(bounded_sample(known, "key", rows))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(key).alias("own"), F.col(text_col).alias("text"))
    return texts.join(chosen, F.col("own") == F.col("key")).select("key", "text", "label")
