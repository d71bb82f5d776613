"""The baseline forecast beats a naive one on held-out days; the exploration report is whole."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelprep.plans import explore
from panelprep.plans.common import latest_store_days
from panelprep.plans.forecast import forecast_sales


def test_forecast_beats_chain_mean_on_held_out_weeks(spark, medium_dir):
    sd = spark.read.parquet(os.path.join(medium_dir, "store_days.parquet"))
    meta = spark.read.parquet(os.path.join(medium_dir, "store_meta.parquet"))
    latest = latest_store_days(sd, count_name=None)
    cut = latest.agg(F.max("date")).first()[0] - dt.timedelta(days=42)
    train = latest.where(F.col("date") <= F.lit(cut))
    held = latest.where((F.col("date") > F.lit(cut)) & F.col("sales").isNotNull() & F.col("open").isNotNull())
    fc = forecast_sales(train, held.select("store_id", "date", "open", "promo"), meta)
    assert fc.count() == held.count()
    assert fc.where(F.col("forecast_sales").isNull()).count() == 0
    naive = train.where("open = 1").agg(F.avg("sales")).first()[0]
    scored = held.join(fc.select("store_id", "date", "forecast_sales"), ["store_id", "date"]).where("open = 1 AND sales > 0")
    err = scored.agg(
        F.avg(F.abs(F.col("sales") - F.col("forecast_sales")) / F.col("sales")).alias("model"),
        F.avg(F.abs(F.col("sales") - F.lit(naive)) / F.col("sales")).alias("naive"),
    ).first()
    assert err.model < 0.8 * err.naive


def test_forecast_covers_every_horizon_row(spark, small_dir):
    from panelprep.plans.forecast import forecast_horizon_sales

    h = spark.read.parquet(os.path.join(small_dir, "horizon_days.parquet"))
    fc = forecast_horizon_sales(spark, small_dir)
    assert fc.count() == h.count()
    assert fc.where("open = 0 AND forecast_sales <> 0").count() == 0


# Each section of the report: its job, the column that names the item, and the metrics with the job's column for them.
SECTIONS = {
    "histogram": (explore.sales_histogram, "bin", {"lower": "lower", "upper": "upper", "count": "count"}),
    "box_plot": (explore.sales_box_stats, None, {c: c for c in ("q1", "median", "q3", "lower_whisker", "upper_whisker", "n_low", "n_high")}),
    "corr_with_sales": (explore.corr_with_sales, "column_name", {"corr": "corr", "rank": "rank"}),
    "corr_matrix": (explore.corr_matrix, ("col_a", "col_b"), {"corr": "corr"}),
    "customers_vs_sales": (explore.corr_customers_sales, None, {"corr": "corr", "n_pairs": "n_pairs"}),
    "daily_trend": (explore.rolling_mean_daily_totals, "date", {"total_sales": "total_sales", "rolling_mean": "rolling_mean"}),
    "weekday_all_days": (explore.weekday_profile_all_days, "weekday", {"n_values": "n_values", "mean_sales": "mean_sales"}),
    "weekday_open_days": (explore.weekday_profile_open_days, "weekday", {"n_values": "n_values", "mean_sales": "mean_sales"}),
    "promo_effect": (explore.promo_effect, "label", {c: c for c in ("n_sales", "mean_sales", "median_sales", "std_sales")}),
    "promo_means": (explore.promo_conditional_means, "promo", {"mean_all": "mean_all", "mean_open": "mean_open"}),
    "holiday_means": (explore.holiday_conditional_means, "state_holiday", {c: c for c in ("n_rows", "open_rows", "mean_all", "mean_open")}),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty"])
def test_report_sections_equal_their_jobs(spark, request, small_dir, tmp_path, folder):
    if folder == "empty":
        folder = str(tmp_path)
        for name in ("store_days", "store_meta"):
            spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    else:
        folder = request.getfixturevalue(folder)
    found = {}
    for row in explore.explore_sales_report(spark, folder).collect():
        key = (row.section, row.item, row.metric)
        assert key not in found
        found[key] = row.value
    expected = {}
    for section, (job, item, metrics) in SECTIONS.items():
        for row in job(spark, folder).collect():
            name = {"box_plot": "sales", "customers_vs_sales": "customers"}.get(section) or (" ".join(row[c] for c in item) if isinstance(item, tuple) else str(row[item]))
            expected |= {(section, name, metric): None if row[column] is None else float(row[column]) for metric, column in metrics.items()}
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == (None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)), key
