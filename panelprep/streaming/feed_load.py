"""Streaming load of CSV deliveries: parse, validate and quarantine lines as they arrive.

Lines of one file may arrive in different micro-batches and in any order, and a data line can
only be read once its file's header (line 1) is known. Each micro-batch ``b``:

1. stores the headers that arrived in ``b``;
2. judges the data lines of ``b`` whose header is known by now (arrived in ``b`` or earlier);
3. parks the data lines of ``b`` whose header is still unknown as *waiting*;
4. judges the lines that waited in earlier batches and whose header arrived in ``b``.

Every line is judged exactly once: in the batch where the later of itself and its header
arrives. Only headers (one row per file) and waiting lines are ever re-read, never the accepted
rows. All outputs are written per batch id (see ``sinks``), so a replayed batch overwrites its
own output and a restart from the checkpoint neither loses nor repeats a line. The accepted rows
and rejects equal those of the batch load over the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from panelprep.session import stream_root
from panelprep.sources.feed import (
    ACCEPTED_COLUMNS,
    ACCEPTED_SCHEMA,
    REJECT_COLUMNS,
    REJECT_SCHEMA,
    bind_and_validate,
    clean_lines,
    file_headers,
)
from panelprep.sources.tables import FEED_LINES_SCHEMA, read_stream
from panelprep.streaming.sinks import BATCH, read_batches, run_available, write_batch

HEADER_SCHEMA = StructType([StructField("file_name", StringType()), StructField("header", ArrayType(StringType()))])
WAITING_SCHEMA = StructType(
    [*FEED_LINES_SCHEMA.fields, StructField("text", StringType()), StructField("kind", StringType())]
)


class FeedTables:
    """Folders of a streaming feed load below one root."""

    def __init__(self, root: str):
        self.root = root
        self.headers = f"{root}/headers"
        self.waiting = f"{root}/waiting"
        self.accepted = f"{root}/accepted"
        self.rejected = f"{root}/rejected"
        self.checkpoint = f"{root}/checkpoint"


def feed_batch_writer(tables: FeedTables):
    """The ``foreachBatch`` function of the streaming feed load."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = clean_lines(batch).persist()
        try:
            write_batch(file_headers(cleaned), tables.headers, batch_id)
            headers = read_batches(spark, tables.headers, HEADER_SCHEMA).where(F.col(BATCH) <= batch_id)
            known = headers.drop(BATCH)
            data = cleaned.where(F.col("kind") == "data")
            now = data.join(known, "file_name", "inner")
            write_batch(data.join(known, "file_name", "left_anti"), tables.waiting, batch_id)
            earlier = read_batches(spark, tables.waiting, WAITING_SCHEMA).where(F.col(BATCH) < batch_id).drop(BATCH)
            new_headers = headers.where(F.col(BATCH) == batch_id).drop(BATCH)
            released = earlier.join(new_headers, "file_name", "inner")
            judged = bind_and_validate(now.unionByName(released.select(now.columns))).persist()
            try:
                write_batch(judged.where(F.col("reason").isNull()).select(ACCEPTED_COLUMNS), tables.accepted, batch_id)
                write_batch(judged.where(F.col("reason").isNotNull()).select(REJECT_COLUMNS), tables.rejected, batch_id)
            finally:
                judged.unpersist()
        finally:
            cleaned.unpersist()

    return write


def run_feed_load(lines: DataFrame, tables: FeedTables) -> None:
    """Load every available line of the ``lines`` stream, then stop."""
    run_available(lines, feed_batch_writer(tables), tables.checkpoint, output_mode="append")


def read_accepted(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return read_batches(spark, tables.accepted, ACCEPTED_SCHEMA).drop(BATCH)


def read_rejected(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The quarantine so far. Lines whose file has no header yet count as field-count rejects, as in
    the batch load, until the header arrives."""
    rejected = read_batches(spark, tables.rejected, REJECT_SCHEMA).drop(BATCH)
    waiting = read_waiting(spark, tables).withColumn("reason", F.lit("field_count"))
    return rejected.unionByName(waiting.select(rejected.columns))


def stream_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the delivery lines as a stream, load them and return the accepted rows."""
    tables = FeedTables(stream_root(spark, "feed_load", base_dir))
    run_feed_load(read_stream(spark, base_dir, "feed_lines"), tables)
    return read_accepted(spark, tables)


def read_waiting(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Data lines whose file's header has not arrived yet.

    A stream cannot know that a header will never come, so such lines stay here to be parsed once it does.
    """
    waiting = read_batches(spark, tables.waiting, WAITING_SCHEMA).drop(BATCH)
    headers = read_batches(spark, tables.headers, HEADER_SCHEMA).select("file_name")
    return waiting.join(headers, "file_name", "left_anti").select([f.name for f in FEED_LINES_SCHEMA.fields])
