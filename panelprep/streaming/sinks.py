"""Exactly-once table sinks for streaming jobs, built on ``foreachBatch``.

Each micro-batch is written to its own folder ``<table>/batch=<id>`` in overwrite mode. Spark
re-runs a batch with the same id and the same input after a failure, so the replay replaces its
own earlier, possibly partial, output; a batch id that was committed is never run again. Readers
see the union of all batch folders.

For keyed results (running totals, latest versions) every batch holds the new value of each key
it changed; the current table is, per key, the row of the greatest batch id. ``compact_keyed``
folds the batches so far into a snapshot (under ``_snapshots``, which file listing skips), so a
reader combines the newest snapshot with the few batches after it instead of every batch ever
written. Nothing is deleted: old batch folders stay until an operator removes them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"


def batch_path(table: str, batch_id: int) -> str:
    return posixpath.join(table, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch with ``df``."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batch folders of ``table`` with their ``batch`` id; empty when nothing was written."""
    return read_partitioned(spark, table, schema, BATCH)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the greatest batch id (the key's current value)."""
    values = [c for c in batches.columns if c not in keys and c != BATCH]
    best = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return batches.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


SNAPSHOT = "upto"


def _snapshots(table: str) -> str:
    return posixpath.join(table, "_snapshots")


def _latest_snapshot(spark: SparkSession, table: str, schema: StructType):
    """``(batch id, DataFrame)`` of the newest complete snapshot, or ``(None, None)``."""
    return newest_committed(spark, _snapshots(table), schema, SNAPSHOT)


def newest_committed(spark: SparkSession, root: str, schema: StructType, column: str):
    """``(id, DataFrame)`` of the greatest ``<root>/<column>=<id>`` whose write was committed, or ``(None, None)``.

    Spark puts a ``_SUCCESS`` file into a folder when all tasks of its write are done, so a folder
    that a stopped job left half-written is passed over.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(root, f"{column}=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    done = [int(status.getPath().getParent().getName().split("=")[1]) for status in found or []]
    if not done:
        return None, None
    return max(done), spark.read.schema(schema).parquet(posixpath.join(root, f"{column}={max(done)}"))


def read_partitioned(spark: SparkSession, root: str, schema: StructType, column: str) -> DataFrame:
    """Folders ``<root>/<column>=<id>`` with ``column`` added; empty when nothing was written."""
    full = StructType([*schema.fields, StructField(column, LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def read_keyed(spark: SparkSession, table: str, schema: StructType, keys: list[str], merge=latest_per_key) -> DataFrame:
    """The current keyed table: the newest snapshot updated by the batches written after it.

    ``merge`` turns the rows of several batches into one per key; by default the greatest batch's row counts.
    """
    upto, snapshot = _latest_snapshot(spark, table, schema)
    batches = read_batches(spark, table, schema)
    if upto is None:
        return merge(batches, keys)
    newer = batches.where(F.col(BATCH) > upto)
    base = snapshot.withColumn(BATCH, F.lit(upto).cast("bigint"))
    return merge(base.unionByName(newer), keys)


def compact_keyed(spark: SparkSession, table: str, schema: StructType, keys: list[str], merge=latest_per_key) -> int | None:
    """Fold all batches written so far into a new snapshot; return its batch id (None if empty).

    Safe to rerun: a snapshot is written under its own batch id and Spark commits its files only
    when the write succeeds, so a half-written snapshot is never read.
    """
    upto = read_batches(spark, table, schema).agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    if _latest_snapshot(spark, table, schema)[0] == upto:
        return upto
    current = read_keyed(spark, table, schema, keys, merge)
    current.write.mode("overwrite").parquet(posixpath.join(_snapshots(table), f"{SNAPSHOT}={upto}"))
    return upto


def keyed_upsert_writer(table: str):
    """A ``foreachBatch`` function that stores the changed keys of each batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)

    return write


def run_available(stream: DataFrame, write_fn, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now through ``write_fn``, then stop.

    Progress and state are kept in ``checkpoint``; running again continues from there.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
