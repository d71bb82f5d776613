"""History maintenance: latest version per store and day, feed loads with quarantine, upserts.

The raw history holds every load of every row: re-sends, exact repeats and corrections. The
latest-history table keeps one row per store and day, the newest load winning. Raw CSV deliveries
are parsed into typed rows (bad lines go to a quarantine table with their reason) and merged into
the history, the newest version winning whichever side it came from.

Each job writes its tables below the session's shared folder in overwrite mode: Spark commits a
folder only after all its tasks succeed, so a rerun after a stop neither loses nor repeats a row.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from panelprep.operators.versions import upsert_versions
from panelprep.plans.common import DATE, KEY, feed_lines, latest_store_days, store_days
from panelprep.session import job_path
from panelprep.sources.feed import ACCEPTED_SCHEMA, FEED_COLUMNS, REJECT_COLUMNS, parse_feed

TIE_ORDER = ["sales", "customers", "open", "promo", "state_holiday", "school_holiday"]


def write_keyed(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Write ``df`` as Parquet with each file sorted by ``keys``; return the written table.

    The deduplicating aggregate already leaves the rows hash-partitioned by the key, so no extra
    shuffle is added; the sort lets readers skip row groups by key range.
    """
    df.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per store and day, the latest load winning, with the number of versions seen."""
    latest = latest_store_days(store_days(spark, base_dir))
    return write_keyed(latest, job_path(spark, "tables", "latest_history", base_dir), [KEY, DATE])


def load_feed(
    lines: DataFrame, path: str, columns: list[str] = FEED_COLUMNS, file_keys: list[str] | None = None
) -> dict[str, DataFrame]:
    """Parse delivery lines and write accepted rows and rejects in one pass.

    The parsed data lines are written once, partitioned by ``outcome``; the typed table and the
    quarantine are the two partitions, read back with partition pruning.
    """
    parsed = parse_feed(lines, columns, file_keys).where(F.col("kind") == "data")
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    accepted = ["file_name", "line_no", *columns, *(c for c in ("received_at",) if c in lines.columns)]
    staged = parsed.select("line_id", "line", "reason", *accepted, outcome.alias("outcome"))
    staged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = lines.sparkSession.read.schema(staged.schema).parquet(path)
    return {
        "accepted": written.where(F.col("outcome") == "accepted").select(accepted),
        "rejected": written.where(F.col("outcome") == "rejected").select(REJECT_COLUMNS),
    }


def load_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed history rows of the accepted delivery lines (the rejects are quarantined)."""
    return load_feed(feed_lines(spark, base_dir), job_path(spark, "tables", "sales_feed", base_dir))["accepted"]


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine of the feed load: each rejected line with the first reason it fails."""
    return load_feed(feed_lines(spark, base_dir), job_path(spark, "tables", "feed_quarantine", base_dir))["rejected"]


def merge_feed(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per store and day, the newest version from the history or the feed.

    History rows are versioned by ``loaded_at`` (or carry ``version_at`` and ``source`` when the
    history is itself an earlier merge), feed rows by ``received_at``; a tie goes to the feed row,
    then to the greatest values. Re-applying the same feed rows changes nothing.
    """
    if "source" in history.columns:
        current = history.select(*FEED_COLUMNS, "version_at", "source")
    else:
        current = history.select(*FEED_COLUMNS, F.col("loaded_at").alias("version_at"))
    incoming = accepted.select(*FEED_COLUMNS, F.col("received_at").alias("version_at"))
    return upsert_versions(current, incoming, [KEY, DATE], "version_at", TIE_ORDER)


def upsert_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the validated feed deliveries into the history table, newest version winning."""
    loaded = load_feed(feed_lines(spark, base_dir), job_path(spark, "tables", "feed_for_upsert", base_dir))
    merged = merge_feed(store_days(spark, base_dir), loaded["accepted"])
    return write_keyed(merged, job_path(spark, "tables", "history_upserted", base_dir), [KEY, DATE])


def history_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each store and day with the span in which it was current.

    A load that repeats the values before it starts no version, so exact re-sends leave no trace; of
    several rows loaded at the same time the greatest counts. ``valid_to`` is NULL for the current version.
    """
    values = F.struct(*TIE_ORDER)
    loads = store_days(spark, base_dir).groupBy(KEY, DATE, "loaded_at").agg(F.max(values).alias("v"))
    w = Window.partitionBy(KEY, DATE).orderBy("loaded_at")
    changed = loads.withColumn("same", F.col("v").eqNullSafe(F.lag("v").over(w))).where(~F.col("same"))
    return changed.select(
        KEY, DATE, F.row_number().over(w).cast("int").alias("version_no"), "v.*",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(w).alias("valid_to"),
    )


VERSION = "version"
MONTH = "month"


def _month_folders(spark: SparkSession, root: str) -> tuple[int | None, dict[str, str]]:
    """The newest committed version under ``root`` and, for each month, the folder of its newest rows.

    Spark puts a ``_SUCCESS`` file into a version when all tasks of its write are done, so the months
    that a stopped merge left behind are passed over.
    """
    def folders(*pattern: str) -> list[list[str]]:
        path = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(root, *pattern))
        found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
        return [status.getPath().toString() for status in found or []]

    number = lambda path: int(path.rsplit(f"/{VERSION}=", 1)[1].split("/")[0])
    done = {number(path) for path in folders(f"{VERSION}=*", "_SUCCESS")}
    months = sorted((number(path), path) for path in folders(f"{VERSION}=*", f"{MONTH}=*") if number(path) in done)
    return max(done, default=None), {path.rsplit("=", 1)[1]: path for _, path in months}


def _read_months(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = merge_feed_schema()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_history(spark: SparkSession, root: str) -> tuple[int | None, DataFrame | None]:
    """``(version, table)`` of the newest committed history under ``root``, or ``(None, None)``."""
    version, months = _month_folders(spark, root)
    return (None, None) if version is None else (version, _read_months(spark, list(months.values())))


def merge_feed_schema() -> StructType:
    """Columns of a merged history: the eight data columns, ``version_at`` and ``source``."""
    data = [f for f in ACCEPTED_SCHEMA.fields if f.name in FEED_COLUMNS]
    return StructType([*data, StructField("version_at", TimestampType()), StructField("source", StringType())])


def merge_deliveries(spark: SparkSession, root: str, lines: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Merge newly delivered lines into the current history and return it.

    The history is kept by month: a merge reads and writes only the months that the delivered rows fall
    into, as ``root/version=<n>/month=<yyyy-MM>``, and all other months keep their files. The first run starts
    from ``initial`` (for example the raw history). Rejected lines go to ``root/_quarantine/version=<n>``.
    Merging the same lines again leaves the rows as they are, and a merge that stops half-way leaves the version
    before it readable. Old folders stay until an operator removes them.
    """
    version, months = _month_folders(spark, root)
    if version is None and initial is None:
        raise ValueError("no history version yet: pass the initial history")
    nxt = 0 if version is None else version + 1
    loaded = load_feed(lines, f"{root}/_staging/version={nxt}")
    loaded["rejected"].write.mode("overwrite").parquet(f"{root}/_quarantine/version={nxt}")
    month = F.coalesce(F.date_format(DATE, "yyyy-MM"), F.lit("none"))
    if version is None:
        current = initial
    else:
        touched = {row[0] for row in loaded["accepted"].select(month).distinct().collect()}
        current = _read_months(spark, [folder for name, folder in months.items() if name in touched])
    merged = merge_feed(current, loaded["accepted"]).select([f.name for f in merge_feed_schema().fields])
    dealt = merged.withColumn(MONTH, month).hint("rebalance", MONTH).sortWithinPartitions(MONTH, KEY, DATE)
    dealt.write.mode("overwrite").partitionBy(MONTH).parquet(f"{root}/{VERSION}={nxt}")
    return current_history(spark, root)[1]
