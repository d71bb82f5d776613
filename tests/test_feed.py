"""Delivery-line parsing on hand-made files, and the line accounting law on the delivered tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from panelprep.sources.feed import accepted_rows, parse_feed, rejected_lines
from panelprep.sources.tables import FEED_LINES_SCHEMA

T = dt.datetime(2015, 6, 2, 5, 0, 0)

# made-up deliveries with the dirt real senders produce: BOM, CR, quotes, tokens, bad values
FILE_A = [
    "﻿date,store_id,open,promo,sales,customers,school_holiday,state_holiday\r",
    "2015-06-01,store_7,1.0,0.0, 4621 ,381,0,0\r",
    '2015-06-01,"store_8",1,0,NA,None,0,null\r',
    "2015-06-31,store_9,1,0,5,5,0,0\r",
    "15/06/2015,store_9,1,0,5,5,0,0\r",
    "yesterday,store_9,1,0,5,5,0,0\r",
    "2015-06-01,store_9,1,0,12.5,5,0,0\r",
    "2015-06-01,store_9,2,0,5,5,0,0\r",
    "2015-06-01,store_9,1,0,5,5,0\r",
    "\r",
    "# totals\r",
    "2015-06-01,,1,0,5,5,0,0\r",
    "2015-06-01, store_10,1,0,0,0,0,a\r",
    "2015-06-01,store_11,1,0, null ,5,0,0\r",
    " 2015-06-01 ,store_11,1,0,5,5,0,0\r",
]
FILE_B_WITHOUT_HEADER = ["store_1,2015-06-01,1,1,1,1,0,0"]


def _lines(spark):
    rows = []
    for i, text in enumerate(FILE_A):
        rows.append((100 + i, "incoming/a.csv", i + 1, text, T))
    for i, text in enumerate(FILE_B_WITHOUT_HEADER):
        rows.append((200 + i, "incoming/b.csv", i + 2, text, T))
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def test_parse_binds_by_header_and_quarantines_with_first_reason(spark):
    parsed = parse_feed(_lines(spark))
    ok = {r.line_no: r for r in accepted_rows(parsed).collect()}
    assert set(ok) == {2, 3, 13}
    assert (ok[2].store_id, ok[2].date, ok[2].sales, ok[2].customers, ok[2].open, ok[2].promo) == (
        "store_7", dt.date(2015, 6, 1), 4621, 381, 1, 0)
    assert (ok[3].store_id, ok[3].sales, ok[3].customers, ok[3].state_holiday) == ("store_8", None, None, None)
    assert ok[13].store_id == " store_10" and ok[13].state_holiday == "a"
    reasons = {r.line_no: r.reason for r in rejected_lines(parsed).collect() if r.file_name == "incoming/a.csv"}
    assert set(reasons) == {4, 5, 6, 7, 8, 9, 11, 12, 14, 15}
    assert reasons[4] == reasons[5] == reasons[6] == "bad_date"
    assert reasons[7] == reasons[8] == reasons[14] == "bad_number" and reasons[15] == "bad_date"
    assert reasons[9] == reasons[11] == "field_count"
    assert reasons[12] == "missing_key"
    b_lines = [r for r in rejected_lines(parsed).collect() if r.file_name == "incoming/b.csv"]
    assert [r.reason for r in b_lines] == ["field_count"]
    assert 10 not in reasons and 1 not in reasons


def test_every_line_is_accounted_for(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "feed_lines.parquet"))
    parsed = parse_feed(lines)
    kinds = {r.kind: r["count"] for r in parsed.groupBy("kind").count().collect()}
    accepted, rejected = accepted_rows(parsed).count(), rejected_lines(parsed).count()
    assert accepted + rejected == kinds["data"]
    assert accepted + rejected + kinds["header"] + kinds.get("blank", 0) == lines.count()
    assert parsed.where(F.col("kind") != "data").where(F.col("reason").isNotNull()).count() == 0
