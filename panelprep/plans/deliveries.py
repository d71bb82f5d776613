"""Jobs that start from delivered CSV text: an account of every sales delivery, and the whole preparation run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.operators.versions import upsert_versions
from panelprep.plans.common import DATE, KEY, feed_lines, store_days
from panelprep.plans.history import TIE_ORDER, load_feed, write_keyed
from panelprep.plans.prepare import prepare_exports
from panelprep.session import job_path
from panelprep.sources.csv import read_written_csv, write_csv
from panelprep.sources.feed import FEED_COLUMNS, HORIZON_COLUMNS, STORE_COLUMNS, clean_lines
from panelprep.sources.tables import FEED_LINES_SCHEMA, load_raw, typed

DELIVERY = ["file_name", "received_at"]


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: its lines without the header, its data lines, and whether it repeats.

    A delivery repeats if the one before it under the same file name has the same text on every line.
    Each line is compared with the same line of the delivery before, so no file has to fit in memory.
    """
    same_line = Window.partitionBy("file_name", "line_no").orderBy("received_at")
    lines = clean_lines(lines).select(
        *DELIVERY, "line_no", "kind", F.lag("received_at").over(same_line).alias("before"),
        F.col("line").eqNullSafe(F.lag("line").over(same_line)).alias("same"),
    )
    found = lines.groupBy(*DELIVERY).agg(
        F.count("*").alias("size"), F.count_if(F.col("line_no") != 1).alias("n_lines"), F.count_if(F.col("kind") == "data").alias("n_data"),
        F.min("before").alias("before"), F.bool_and("same").alias("same"),
    )
    same_file = Window.partitionBy("file_name").orderBy("received_at")
    repeat = F.col("same") & (F.col("before") == F.lag("received_at").over(same_file)) & (F.col("size") == F.lag("size").over(same_file))
    return found.select(*DELIVERY, "n_lines", "n_data", F.coalesce(repeat, F.lit(False)).alias("repeat"))


def merge_with_account(history: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Merge all deliveries of ``lines`` into ``history`` and return the account of each delivery.

    The merged history goes to ``root/history``, parsed lines with the quarantine to ``root/lines``.
    Deliveries that repeat the one before them are skipped.
    """
    listed = write_keyed(deliveries(lines), f"{root}/deliveries", DELIVERY)
    accepted = load_feed(lines, f"{root}/lines", file_keys=DELIVERY)["accepted"]
    fresh = accepted.join(listed.where(~F.col("repeat")), DELIVERY, "left_semi")
    current = history.select(*FEED_COLUMNS, F.col("loaded_at").alias("version_at"), F.lit(None).cast("string").alias("file_name"))
    incoming = fresh.select(*FEED_COLUMNS, F.col("received_at").alias("version_at"), "file_name")
    merged = upsert_versions(current, incoming, [KEY, DATE], "version_at", [*TIE_ORDER, "file_name"])
    merged = write_keyed(merged, f"{root}/history", [KEY, DATE])
    kept = merged.where("source = 'feed'").groupBy("file_name", F.col("version_at").alias("received_at")).agg(F.count("*").alias("n_current"))
    taken = accepted.groupBy(*DELIVERY).agg(F.count("*").alias("n_accepted"))
    account = listed.join(taken, DELIVERY, "left").join(kept, DELIVERY, "left").fillna(0, ["n_accepted", "n_current"])
    return account.select(
        *DELIVERY, "n_lines", "n_accepted", (F.col("n_data") - F.col("n_accepted")).alias("n_rejected"),
        F.when(F.col("repeat"), "repeat").otherwise("merged").alias("outcome"), "n_current",
    )


def delivery_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge first and repeated sales deliveries into the history and account for each of them."""
    again = typed(load_raw(spark, base_dir, "feed_resends"), FEED_LINES_SCHEMA)
    lines = feed_lines(spark, base_dir).unionByName(again)
    return merge_with_account(store_days(spark, base_dir), lines, job_path(spark, "tables", "delivery_ledger", base_dir))


def prepare_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The preparation run from raw CSV text: parse, quarantine, fill, join store attributes, export.

    Writes the history and the horizon as CSV folders and returns the rows of both. A bad date or number
    puts its line in quarantine and is never read as missing.
    """
    root = job_path(spark, "exports", "from-csv", base_dir)
    plan = load_raw(spark, base_dir, "plan_lines")
    load = lambda lines, name, columns: load_feed(lines, f"{root}/lines/{name}", columns)["accepted"].select(columns)
    sales = load(feed_lines(spark, base_dir), "sales", FEED_COLUMNS)
    future = load(plan.where(F.contains("file_name", F.lit("future_values"))), "future", HORIZON_COLUMNS)
    stores = load(plan.where(F.contains("file_name", F.lit("metadata"))), "stores", STORE_COLUMNS)
    written = []
    for name, rows in zip(("sales", "future"), prepare_exports(sales, future, stores)):
        write_csv(rows, f"{root}/{name}-meta")
        written.append(read_written_csv(spark, f"{root}/{name}-meta", rows.schema).withColumn("dataset", F.lit(name)))
    both = written[0].unionByName(written[1], allowMissingColumns=True)
    return both.select("dataset", *FEED_COLUMNS, *STORE_COLUMNS[1:])
