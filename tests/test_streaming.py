"""Streaming jobs end where the batch jobs end, whatever the arrival order, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from panelprep.functions.columns import utc_date

from panelprep.plans import explore, history
from panelprep.plans.common import latest_store_days
from panelprep.streaming.daily_totals import read_daily_totals, run_daily_totals
from panelprep.streaming.feed_load import FeedTables, read_accepted, read_rejected, read_waiting, run_feed_load
from panelprep.streaming.latest_history import LATEST_SCHEMA, merge_versions, read_latest_history, run_latest_history
from panelprep.streaming.sinks import compact_keyed, newest_committed
from panelprep.streaming.watermarked import read_closed_daily_totals, run_closed_daily_totals
from panelprep.sources.tables import FEED_LINES_SCHEMA, STORE_DAYS_SCHEMA


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver_in_parts(spark, df, part, n, folder):
    """Write ``df`` as ``n`` deliveries; yields after each so a stream can run (and restart)."""
    for i in range(n):
        df.where(part == i).write.parquet(f"{folder}/part={i}")
        yield


def test_stream_totals_and_latest_history_survive_restarts(spark, small_dir, tmp_path):
    sd = spark.read.parquet(os.path.join(small_dir, "store_days.parquet"))
    part = F.abs(F.xxhash64("store_id", "loaded_at", "sales")) % 3  # arrival out of load order
    src = str(tmp_path / "arrivals")
    totals, latest = str(tmp_path / "totals"), str(tmp_path / "latest")
    for _ in _deliver_in_parts(spark, sd, part, 3, src):
        rows = spark.readStream.schema(STORE_DAYS_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        run_daily_totals(rows, totals, str(tmp_path / "totals_cp"))
        run_latest_history(rows, latest, str(tmp_path / "latest_cp"))
    _same(read_daily_totals(spark, totals), explore.daily_totals(spark, small_dir))
    expected = latest_store_days(sd.select([f.name for f in STORE_DAYS_SCHEMA.fields]))
    _same(read_latest_history(spark, latest), expected)


def test_stream_feed_load_with_late_headers(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "feed_lines.parquet")).select([f.name for f in FEED_LINES_SCHEMA.fields])
    late_header = (F.col("line_no") == 1) & (F.xxhash64("file_name") % 2 == 0)
    part = F.when(late_header, 2).otherwise(F.abs(F.xxhash64("line_id")) % 3)
    src = str(tmp_path / "lines")
    tables = FeedTables(str(tmp_path / "feed"))
    for _ in _deliver_in_parts(spark, lines, part, 3, src):
        stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(src)
        run_feed_load(stream, tables)
    _same(read_accepted(spark, tables), history.load_sales_feed(spark, small_dir))
    _same(read_rejected(spark, tables), history.feed_rejects(spark, small_dir))
    assert read_waiting(spark, tables).count() == 0


def test_replayed_batch_overwrites_its_own_output(spark, tmp_path):
    from panelprep.streaming.sinks import keyed_upsert_writer, latest_per_key, read_batches

    table = str(tmp_path / "t")
    write = keyed_upsert_writer(table)
    write(spark.createDataFrame([("a", 1)], "k string, v bigint"), 0)
    write(spark.createDataFrame([("a", 3), ("b", 1)], "k string, v bigint"), 1)
    write(spark.createDataFrame([("a", 3), ("b", 1)], "k string, v bigint"), 1)  # replay of batch 1
    got = latest_per_key(read_batches(spark, table, spark.createDataFrame([], "k string, v bigint").schema), ["k"])
    assert sorted(map(tuple, got.collect())) == [("a", 3), ("b", 1)]


def test_compaction_keeps_the_current_values(spark, tmp_path):
    from panelprep.streaming.sinks import compact_keyed, keyed_upsert_writer, read_keyed

    schema = spark.createDataFrame([], "k string, v bigint").schema
    table = str(tmp_path / "keyed")
    write = keyed_upsert_writer(table)
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 2)], schema), 1)
    assert compact_keyed(spark, table, schema, ["k"]) == 1
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    got = sorted(map(tuple, read_keyed(spark, table, schema, ["k"]).collect()))
    assert got == [("a", 2), ("b", 5), ("c", 1)]
    assert compact_keyed(spark, table, schema, ["k"]) == 2
    assert compact_keyed(spark, table, schema, ["k"]) == 2
    assert sorted(map(tuple, read_keyed(spark, table, schema, ["k"]).collect())) == got


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/London"])
def test_closed_days_drop_late_rows_across_restarts_and_growth(spark, small_dir, tmp_path, zone):
    sd = spark.read.parquet(os.path.join(small_dir, "store_days.parquet")).select([f.name for f in STORE_DAYS_SCHEMA.fields])
    kept_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        part = F.when(utc_date("loaded_at") < "2014-03-31", 0).when(utc_date("loaded_at") < "2015-02-01", 1).otherwise(2)
        src, table = str(tmp_path / "arrivals"), str(tmp_path / "closed")
        for _ in _deliver_in_parts(spark, sd, part, 3, src):
            rows = spark.readStream.schema(STORE_DAYS_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
            run_closed_daily_totals(rows, table, str(tmp_path / "cp"))
            run_closed_daily_totals(rows, table, str(tmp_path / "cp"))
        in_time = sd.where(F.datediff(utc_date("loaded_at"), "date") <= 7)
        assert 0 < in_time.count() < sd.count()
        expected = in_time.where(F.col("date") < F.lit("2015-07-23").cast("date")).groupBy("date").agg(
            F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"), F.count("*").alias("n_rows")
        )
        _same(read_closed_daily_totals(spark, table), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", kept_zone)


def test_half_written_snapshot_is_passed_over(spark, tmp_path):
    schema = spark.range(1).schema
    spark.range(5).write.parquet(str(tmp_path / "version=0"))
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(tmp_path / "version=1"))
    version, rows = newest_committed(spark, str(tmp_path), schema, "version")
    assert version == 0 and rows.count() == 5
    assert newest_committed(spark, str(tmp_path / "none"), schema, "version") == (None, None)


def test_latest_history_keeps_no_state_per_day_in_the_checkpoint(spark, tmp_path):
    src, table, checkpoint = (str(tmp_path / name) for name in ("arrivals", "latest", "cp"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORE_DAYS_SCHEMA.fields)
    rows = [("a", 5), ("a", 7), (None, 1)], [("a", 6), ("b", None), (None, None)]
    for number, part in enumerate(rows):
        days = spark.createDataFrame(part, "store_id string, sales long").selectExpr("*", "DATE'2015-01-01' AS date")
        days.select(*[(F.col(f.name) if f.name in days.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in STORE_DAYS_SCHEMA.fields]).write.parquet(f"{src}/part={number}")
        run_latest_history(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src), table, checkpoint)
        if not number:
            assert compact_keyed(spark, table, LATEST_SCHEMA, ["store_id", "date"], merge_versions) == 0
    found = {row.store_id: (row.sales, row.n_versions) for row in read_latest_history(spark, table).collect()}
    assert found == {"a": (7, 3), "b": (None, 1), None: (1, 2)}
    assert not os.path.exists(f"{checkpoint}/state")
