"""Deliveries merged with an account of each, and the preparation run from CSV text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelprep.plans import deliveries, forecast
from panelprep.plans.history import current_history, merge_deliveries, upsert_history
from panelprep.sources.tables import FEED_LINES_SCHEMA, STORE_DAYS_SCHEMA

HEADER = "store_id,date,sales,customers,open,promo,state_holiday,school_holiday"
DAY = dt.date(2015, 6, 1)


def at(hour):
    return dt.datetime(2015, 6, 2, hour)


def test_account_of_made_up_deliveries(spark, tmp_path):
    # made up for the test: file a comes unchanged, then corrected, then as at first
    first = [HEADER, "s1,2015-06-01,10,1,1,0,0,0", "s2,2015-06-01,x,1,1,0,0,0", ""]
    corrected = [HEADER, "s1,2015-06-01,11,1,1,0,0,0", "s2,2015-06-01,x,1,1,0,0,0", ""]
    sent = [("a", 1, first), ("a", 2, first), ("a", 3, corrected), ("a", 4, first), ("b", 4, first[:2]), ("c", 5, [HEADER])]
    rows = [(i * 10 + n, name, n + 1, line, at(hour)) for i, (name, hour, text) in enumerate(sent) for n, line in enumerate(text)]
    history = spark.createDataFrame([("s1", DAY, 9, 1, 1, 0, "0", 0, at(0)), ("s9", DAY, 9, 1, 1, 0, "0", 0, at(9))], STORE_DAYS_SCHEMA)
    root = str(tmp_path / "ledger")
    found = deliveries.merge_with_account(history, spark.createDataFrame(rows, FEED_LINES_SCHEMA), root)
    assert sorted((r.file_name, r.received_at.hour, *r[2:]) for r in found.collect()) == [
        ("a", 1, 3, 1, 1, "merged", 0), ("a", 2, 3, 1, 1, "repeat", 0), ("a", 3, 3, 1, 1, "merged", 0),
        ("a", 4, 3, 1, 1, "merged", 0), ("b", 4, 1, 1, 0, "merged", 1), ("c", 5, 0, 0, 0, "merged", 0),
    ]
    merged = spark.read.parquet(f"{root}/history").orderBy("store_id").select("store_id", "sales", "source").collect()
    assert [tuple(r) for r in merged] == [("s1", 10, "feed"), ("s9", 9, "history")]


def test_merges_touch_only_their_months(spark, tmp_path):
    """The deliveries are made up for the test. A version without its _SUCCESS file is what a stopped merge leaves."""
    root = str(tmp_path / "history")
    day = lambda month: dt.date(2015, month, 1)
    history = spark.createDataFrame([(f"s{m}", day(m), m, 1, 1, 0, "0", 0, at(0)) for m in (3, 4, 5)], STORE_DAYS_SCHEMA)
    lines = lambda *rows: spark.createDataFrame([(i, "a", i + 1, row, at(1)) for i, row in enumerate([HEADER, *rows])], FEED_LINES_SCHEMA)
    merge_deliveries(spark, root, lines(), history)
    sales = lambda frame: sorted((r.store_id, r.sales, r.source) for r in frame.collect())
    correction = lines("s4,2015-04-01,40,1,1,0,0,0", "s6,2015-06-01,60,1,1,0,0,0", "bad")
    merged = [("s3", 3, "history"), ("s4", 40, "feed"), ("s5", 5, "history"), ("s6", 60, "feed")]
    assert sales(merge_deliveries(spark, root, correction)) == merged
    assert sorted(p.name for p in (tmp_path / "history" / "version=1").glob("month=*")) == ["month=2015-04", "month=2015-06"]
    assert sales(merge_deliveries(spark, root, correction)) == merged
    merge_deliveries(spark, root, lines("s3,2015-03-01,30,1,1,0,0,0"))
    (tmp_path / "history" / "version=3" / "_SUCCESS").rename(tmp_path / "taken-away")
    version, rows = current_history(spark, root)
    assert version == 2 and sales(rows) == merged


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ledger_adds_up(spark, request, which):
    base_dir = request.getfixturevalue(which)
    ledger = deliveries.delivery_ledger(spark, base_dir).toPandas()
    assert not ledger.duplicated(["file_name", "received_at"]).any()
    assert (ledger.n_accepted + ledger.n_rejected <= ledger.n_lines).all() and (ledger.n_rejected >= 0).all()
    lines = spark.read.parquet(f"{base_dir}/feed_lines.parquet").unionByName(spark.read.parquet(f"{base_dir}/feed_resends.parquet")).toPandas()
    before = {}
    outcome = {}
    for (name, time), part in sorted(lines.groupby(["file_name", "received_at"]), key=lambda item: item[0]):
        text = sorted(zip(part.line_no, part.line))
        outcome[name, time] = "repeat" if before.get(name) == text else "merged"
        before[name] = text
    assert {(r.file_name, r.received_at): r.outcome for r in ledger.itertuples()} == outcome
    assert "repeat" in set(ledger.outcome) and (ledger[ledger.outcome == "repeat"].n_current == 0).all()
    # keys with a feed version stay feed versions when files are sent again, unless the history was newer
    assert ledger.n_current.sum() >= upsert_history(spark, base_dir).where("source = 'feed'").count()


def test_preparation_from_text(spark, small_dir):
    found = deliveries.prepare_from_csv(spark, small_dir)
    assert found.columns == [
        "dataset", "store_id", "date", "sales", "customers", "open", "promo", "state_holiday", "school_holiday",
        "store_type", "assortment", "competition_distance",
    ]
    counts = {r.dataset: r for r in found.groupBy("dataset").agg(
        F.count("*").alias("n"), F.count("sales").alias("sales"), F.count("store_type").alias("typed"),
        F.count("competition_distance").alias("distance"),
    ).collect()}
    assert counts["future"].sales == 0 and counts["sales"].sales > 0
    assert all(row.n > 0 and row.distance == row.typed > 0 for row in counts.values())
    assert found.where("dataset = 'future' AND store_id = 'store_1' AND open IS NULL").count() == 0


def test_backtest_beats_the_chain_mean(spark, medium_dir):
    rows = forecast.forecast_accuracy_backtest(spark, medium_dir).collect()
    total = sum(r.n_days for r in rows)
    assert total > 0
    assert sum(r.model_error * r.n_days for r in rows) < 0.8 * sum(r.naive_error * r.n_days for r in rows)


def test_store_shut_for_months_keeps_its_own_level(spark):
    day = lambda n: dt.date(2015, 1, 5) + dt.timedelta(days=n)
    rows = [("shut", day(n), 1000, 1, 1, 0, "0", 0, at(0)) for n in range(14)]
    rows += [("other", day(n), 10, 1, 1, 0, "0", 0, at(0)) for n in range(200)]
    history = spark.createDataFrame(rows, STORE_DAYS_SCHEMA)
    horizon = spark.createDataFrame([("shut", day(201), 1, 0), ("new", day(201), 1, 0)], "store_id string, date date, open int, promo int")
    meta = spark.createDataFrame([("shut", "a"), ("other", "a"), ("new", "a")], "store_id string, store_type string")
    found = {r.store_id: (r.forecast_sales, r.basis) for r in forecast.forecast_sales(history, horizon, meta).collect()}
    assert found == {"shut": (1000.0, "store_weekday_promo_earlier"), "new": (10.0, "store_type_weekday_promo")}
