"""Semantics the operators must keep, on small frames built here (including odd rows)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from panelprep.functions.columns import pandas_round, pearson
from panelprep.operators import profile, stats, timeseries
from panelprep.operators.clean import fill_for_keys, fill_median, with_weekday
from panelprep.operators.versions import latest_version
from panelprep.sources.csv import read_csv


def test_sum_of_only_nulls_is_zero_and_null_keys_drop(spark):
    df = spark.createDataFrame([(None, 1), (dt.date(2015, 1, 1), None), (dt.date(2015, 1, 1), None)], "date date, sales bigint")
    rows = stats.daily_totals(df, "date", "sales").collect()
    assert [(r.date, r.total_sales, r.n_rows) for r in rows] == [(dt.date(2015, 1, 1), 0, 2)]


def test_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert profile.duplicate_count(df).first().duplicates == 1
    assert profile.duplicate_count(df, ["a"]).first().duplicates == 2
    empty = spark.createDataFrame([], "a int, b int")
    assert profile.duplicate_count(empty).first().duplicates == 0


def test_exact_interpolated_quartiles_and_sample_std(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,), (None,)], "x bigint")
    r = profile.describe_numeric(df, ["x"]).first()
    assert (r["count"], r.q25, r.q50, r.q75, r["min"], r["max"]) == (4, 1.75, 3.0, 5.5, 1.0, 10.0)
    assert math.isclose(r["std"], math.sqrt(16.25))


def test_missing_counts_as_rule_break(spark):
    from panelprep.operators.quality import rule_violations

    df = spark.createDataFrame([(0, 0), (0, 1), (0, None), (None, 5), (1, 5)], "open int, sales bigint")
    r = rule_violations(df, F.col("open") == 0, {"bad": F.col("sales") == 0}).first()
    assert (r.n_rows, r.bad) == (3, 2)


def test_pearson_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (3.0, 7.0, 5.0), (None, 9.0, 5.0)], "a double, b double, c double")
    r = df.agg(pearson("a", "b").alias("ab"), pearson("a", "c").alias("ac")).first()
    assert math.isclose(r.ab, 0.7777137710478189, rel_tol=1e-12)
    assert r.ac is None


def test_half_even_rounding_of_the_binary_double(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.015,)], "x double")
    assert [r.y for r in df.select(pandas_round("x", 2).alias("y")).collect()] == [0.12, 2.68, 1.01]


def test_weekday_names_in_full(spark):
    df = spark.createDataFrame([(dt.date(2015, 7, 20),)], "date date")
    assert with_weekday(df, "date").first().weekday == "Monday"


def test_histogram_constant_column_and_top_edge(spark):
    df = spark.createDataFrame([(3,), (3,)], "x bigint")
    rows = stats.histogram(df, "x", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    assert (rows[0].lower, rows[-1].upper) == (2.5, 3.5)
    df = spark.createDataFrame([(0,), (10,), (5,)], "x bigint")
    assert [r["count"] for r in stats.histogram(df, "x", 2).orderBy("bin").collect()] == [1, 2]


def test_box_whiskers_are_data_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (100,)], "x bigint")
    r = stats.box_stats(df, "x").first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_low, r.n_high) == (2.0, 3.0, 4.0, 1.0, 4.0, 0, 1)
    empty = spark.createDataFrame([(None,)], "x bigint")
    r = stats.box_stats(empty, "x").first()
    assert (r.q1, r.n_low, r.n_high) == (None, 0, 0)


def test_rolling_mean_counts_rows_and_needs_a_full_window(spark):
    values = [1, 2, 3, None, 5, 6, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v bigint")
    got = [r.rolling_mean for r in timeseries.rolling_mean(df, "i", "v", 3).orderBy("i").collect()]
    assert got == [None, None, 2.0, None, None, None, 6.0]


def test_median_fill_is_fractional_idempotent_and_keeps_all_null(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 3.0), ("c", None), ("c", None)], "k string, d double")
    once = fill_median(df, "d")
    assert sorted(r.d for r in once.collect()) == [2.0, 2.5, 2.5, 3.0]
    assert sorted(r.d for r in fill_median(once, "d").collect()) == [2.0, 2.5, 2.5, 3.0]
    nulls = spark.createDataFrame([("a", None)], "k string, d double")
    assert fill_median(nulls, "d").first().d is None


def test_fill_only_listed_keys(spark):
    df = spark.createDataFrame([("store_1", None), ("store_2", None), ("store_1", 0)], "store_id string, open int")
    out = sorted((r.store_id, r.open) for r in fill_for_keys(df, "open", 1, "store_id", ["store_1"]).collect())
    assert out == [("store_1", 0), ("store_1", 1), ("store_2", None)]
    assert fill_for_keys(df, "open", 1, "store_id", []).where("open IS NULL").count() == 2


def test_date_continuity_and_missing_dates_agree(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("s", d(2015, 1, 1)), ("s", d(2015, 1, 2)), ("s", d(2015, 1, 2)), ("s", d(2015, 1, 5)), ("t", d(2015, 1, 1))],
        "store_id string, date date",
    )
    c = {r.store_id: r for r in timeseries.date_continuity(df, "store_id", "date").collect()}
    assert (c["s"].actual_days, c["s"].expected_days, c["s"].missing_days) == (3, 5, 2)
    gone = sorted(r.missing_date for r in timeseries.missing_dates(df, "store_id", "date").collect())
    assert gone == [d(2015, 1, 3), d(2015, 1, 4)]
    panel = timeseries.complete_panel(df.dropDuplicates(), "store_id", "date", [])
    assert panel.where("store_id = 's'").count() == 5
    assert panel.where("is_missing").count() == 2


def test_latest_version_prefers_later_load_then_greater_values_null_lowest(spark):
    t = dt.datetime
    rows = [
        ("s", 1, t(2015, 1, 2), None),
        ("s", 1, t(2015, 1, 2), 5),
        ("s", 1, t(2015, 1, 1), 9),
        ("s", 2, None, 7),
        ("s", 2, t(2014, 1, 1), 1),
    ]
    df = spark.createDataFrame(rows, "store_id string, day int, loaded_at timestamp, sales bigint")
    out = {r.day: r for r in latest_version(df, ["store_id", "day"], ["loaded_at", "sales"]).collect()}
    assert (out[1].sales, out[1].n_versions) == (5, 3)
    assert out[2].sales == 1


def test_csv_binds_by_header_name_and_reads_missing_tokens(spark, tmp_path):
    path = tmp_path / "in.csv"
    # made-up delivery: columns out of order, a flag written 1.0, an NA token, an empty column
    path.write_text("open,store_id,sales,note\n1.0, store_9 ,NA,\n0,store_1,12,\n")
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

    schema = StructType([StructField("store_id", StringType()), StructField("sales", LongType()),
                         StructField("open", IntegerType()), StructField("promo", IntegerType())])
    rows = sorted(read_csv(spark, str(path), schema).collect(), key=lambda r: r.open)
    assert [tuple(r) for r in rows] == [("store_1", 12, 0, None), (" store_9 ", None, 1, None)]


def test_projection_filters_and_missing_rows(spark):
    from panelprep.operators.clean import filter_equal, project, rows_missing

    df = spark.createDataFrame([("a", 1, None), ("b", None, float("nan")), ("c", 0, 2.0)], "k string, open int, d double")
    assert project(df, ["d", "k"], {"k": "store"}).columns == ["d", "store"]
    assert [r.k for r in filter_equal(df, "open", 0).collect()] == ["c"]
    assert sorted(r.k for r in rows_missing(df, "d").collect()) == ["a", "b"]
    assert [r.k for r in rows_missing(df, "open").collect()] == ["b"]


def test_parse_dates_is_strict_and_idempotent(spark):
    import pytest

    from panelprep.operators.clean import parse_dates

    df = spark.createDataFrame([("2015-07-20",)], "d string")
    once = parse_dates(df, ["d"])
    assert once.first().d == dt.date(2015, 7, 20)
    assert parse_dates(once, ["d"]).first().d == dt.date(2015, 7, 20)
    bad = spark.createDataFrame([("2015-02-30",)], "d string")
    with pytest.raises(Exception):
        parse_dates(bad, ["d"]).collect()


def test_sort_rows_puts_nulls_last_in_binary_order(spark):
    from panelprep.operators.rows import sort_rows

    df = spark.createDataFrame([("store_2",), (None,), ("store_10",)], "k string")
    assert [r.k for r in sort_rows(df, ["k"]).collect()] == ["store_10", "store_2", None]
    assert [r.k for r in sort_rows(df, ["k"], ascending=False).collect()] == ["store_2", "store_10", None]


def test_table_health_and_key_agreement_laws(spark):
    from panelprep.operators.quality import key_set_difference, key_sets_equal

    meta = spark.createDataFrame([("s1", "a", None), ("s1", "a", None), ("s2", None, 3.0)], "store_id string, t string, d double")
    r = profile.table_health(meta, "store_id").first()
    assert (r.distinct_keys, r.null_cells, r.duplicate_rows) == (2, 3, 1)
    tables = {
        "a": spark.createDataFrame([("s1",), ("s2",), ("s2",), (None,)], "store_id string"),
        "b": spark.createDataFrame([("s2",), ("S2",)], "store_id string"),
    }
    eq = key_sets_equal(tables, "store_id", [("a", "b")]).first()
    diff = key_set_difference(tables, "store_id", [("a", "b"), ("b", "a")])
    assert (eq.only_a, eq.only_b, eq.equal) == (1, 1, False)
    assert sorted((r.table_a, r.store_id) for r in diff.collect()) == [("a", "s1"), ("b", "S2")]
