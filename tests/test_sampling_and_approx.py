"""Repeatable sampling and approximate quantiles, checked against brute force."""

import os

from pyspark.sql import functions as F

from panelprep.operators.rows import sample_n
from panelprep.plans import explore, prepare


def test_sample_is_exact_size_without_replacement_and_partition_independent(spark):
    rows = [(i % 37, i % 5) for i in range(3000)] + [(1, 1)] * 40  # repeated rows on purpose
    df = spark.createDataFrame(rows, "a int, b int")
    one = sample_n(df.repartition(1), 500, seed=7)
    many = sample_n(df.repartition(13), 500, seed=7)
    assert one.count() == 500
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    counts = {tuple(r[:2]): r[2] for r in df.groupBy("a", "b").count().collect()}
    for r in one.groupBy("a", "b").count().collect():
        assert r["count"] <= counts[(r.a, r.b)]
    assert sample_n(df, 10_000).count() == df.count()
    assert sorted(map(tuple, sample_n(df, 500, seed=8).collect())) != sorted(map(tuple, one.collect()))


def _sorted_values(df, col):
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).collect())


def _rank_ok(values, q, p, eps):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return any(abs(r - p * n) <= eps * n + 1 for r in ranks)


def test_approximate_quantiles_within_rank_error(spark, medium_dir):
    sd = spark.read.parquet(os.path.join(medium_dir, "store_days.parquet"))
    out = {r.column_name: r for r in explore.approx_sales_quantiles(spark, medium_dir).collect()}
    for col in ("sales", "customers"):
        values = _sorted_values(sd, col)
        r = out[col]
        assert r["count"] == len(values)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, q, p, 0.001)


def test_approximate_box_stats_consistent_with_its_quartiles(spark, medium_dir):
    sd = spark.read.parquet(os.path.join(medium_dir, "store_days.parquet"))
    values = _sorted_values(sd, "sales")
    r = explore.approx_box_stats(spark, medium_dir).first()
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        assert _rank_ok(values, q, p, 0.001)
    lo, hi = r.q1 - 1.5 * r.iqr, r.q3 + 1.5 * r.iqr
    assert r.n_low == sum(v < lo for v in values) and r.n_high == sum(v > hi for v in values)
    assert r.lower_whisker == min(r.q1, min(v for v in values if v >= lo))
    assert r.upper_whisker == max(r.q3, max(v for v in values if v <= hi))


def test_approximate_promo_medians_and_distance_fill(spark, medium_dir):
    sd = spark.read.parquet(os.path.join(medium_dir, "store_days.parquet"))
    for r in explore.approx_promo_medians(spark, medium_dir).collect():
        values = _sorted_values(sd.where(F.col("promo") == r.promo), "sales")
        assert r.n_sales == len(values) and _rank_ok(values, r.median_sales, 0.5, 0.01)
    meta = spark.read.parquet(os.path.join(medium_dir, "store_meta.parquet"))
    known = _sorted_values(meta, "competition_distance")
    filled = prepare.approx_distance_fill(spark, medium_dir)
    assert filled.count() == meta.count()
    fills = {r.competition_distance for r in filled.join(meta.where("competition_distance IS NULL").select("store_id").distinct(), "store_id").collect()}
    assert len(fills) <= 1
    for m in fills:
        assert _rank_ok(known, m, 0.5, 0.01)


def test_approximate_describe_stays_within_rank_error(spark, medium_dir):
    from panelprep.operators.profile import describe_numeric

    sd = spark.read.parquet(os.path.join(medium_dir, "store_days.parquet"))
    exact = {r.column_name: r for r in describe_numeric(sd, ["sales", "customers"]).collect()}
    approx = {r.column_name: r for r in describe_numeric(sd, ["sales", "customers"], approx=True).collect()}
    for col in ("sales", "customers"):
        values = _sorted_values(sd, col)
        assert approx[col]["count"] == exact[col]["count"] and approx[col]["max"] == exact[col]["max"]
        for p, q in ((0.25, approx[col].q25), (0.5, approx[col].q50), (0.75, approx[col].q75)):
            assert _rank_ok(values, q, p, 0.001)


def test_export_folders_round_trip(spark, odd_dir, tmp_path):
    from panelprep.plans.common import horizon_days, store_days, store_meta
    from panelprep.plans.prepare import prepare_exports, run_export
    from panelprep.sources.csv import read_written_csv

    paths = run_export(spark, odd_dir, str(tmp_path / "out"))
    sales_meta, future_meta = prepare_exports(
        store_days(spark, odd_dir), horizon_days(spark, odd_dir), store_meta(spark, odd_dir)
    )
    for key, expected in (("sales_meta", sales_meta), ("future_meta", future_meta)):
        back = read_written_csv(spark, paths[key], expected.schema)
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_export_from_raw_csv_inputs_matches_parquet_inputs(spark, small_dir, tmp_path):
    from panelprep.plans.common import horizon_days, store_days, store_meta
    from panelprep.plans.prepare import run_export
    from panelprep.sources.csv import write_csv

    raw = tmp_path / "raw"
    for name, load in (("store_days", store_days), ("horizon_days", horizon_days), ("store_meta", store_meta)):
        write_csv(load(spark, small_dir), str(raw / f"{name}.csv"))
    from_csv = run_export(spark, str(raw), str(tmp_path / "a"), fmt="csv")
    from_parquet = run_export(spark, small_dir, str(tmp_path / "b"))
    for key in from_csv:
        schema = spark.read.option("header", "true").csv(from_parquet[key]).schema
        a = spark.read.option("header", "true").csv(from_csv[key])
        b = spark.read.option("header", "true").csv(from_parquet[key])
        assert a.schema == schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
