"""Where jobs keep tables, exports and streaming checkpoints.

Jobs that must survive a lost executor or a restart write their results and checkpoints to the
shared folder the cluster names in ``spark.checkpoint.dir``. That folder is read from the session.
Only a local session (``local[...]`` master, one machine) without the setting gets a fresh scratch
folder of its own; on a cluster a missing setting fails loudly instead of writing to a
machine-local disk.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the shared place for tables and checkpoints."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelprep-", dir=os.environ.get("TMPDIR")))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (for example on the "
            "cluster file system) before running jobs that write tables or checkpoints"
        )
    return found


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``shared_path(spark, "tables", "latest_history")``."""
    return posixpath.join(shared_dir(spark), *parts)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared folder and read it back.

    Later steps start from the files: a lost executor costs a re-read, and Spark plans joins by the
    table's real size.
    """
    path = shared_path(frame.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def job_path(spark: SparkSession, area: str, job: str, source: str) -> str:
    """Output folder of a job, one per job and input folder (``area`` is tables, exports, ...).

    Rerunning a job over the same input rewrites the same folder; jobs over other inputs in the
    same session keep theirs.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return shared_path(spark, area, f"{job}-{digest}")


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a streaming job's checkpoint and tables, one per job and source.

    A restart over the same source resumes from the same checkpoint; another source gets its own.
    """
    return job_path(spark, "streams", job, source)


def recommended_settings(cores: int | None = None) -> dict[str, str]:
    """Session settings the jobs are designed for; pass them to ``SparkSession.builder.config``.

    Adaptive execution sizes shuffle partitions from measured data, turns a join into a broadcast
    when one side turns out small and splits skewed join partitions; the RocksDB state store keeps
    streaming state (one entry per day for the running totals) on local disk instead of the heap.
    ``cores``, when given, sets the initial shuffle parallelism (a few tasks per core).
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if cores:
        settings["spark.sql.shuffle.partitions"] = str(max(1, cores) * 2)
    return settings
