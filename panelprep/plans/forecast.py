"""Baseline daily sales forecast for the horizon, and its error on held-out weeks.

For each store, weekday and promotion flag, the forecast is the mean open-day sales of the store's
latest history over a recent window (default the last 12 weeks before the history ends). Where a
store has no such day, the forecast falls back, in order, to the store's recent mean for that promotion
flag, the same two means over the store's whole history (a store that was shut keeps its own level),
the store type's mean for that weekday and flag, and the chain-wide mean for that weekday
and flag. Closed days are forecast as 0. A day with an unknown open flag is forecast as if open.

The history is reduced once to sums and counts per store, weekday and flag; every coarser mean comes
from those few rows. The ``basis`` column records which level produced each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.functions.columns import weekday_position
from panelprep.plans.common import DATE, KEY, horizon_days, latest_store_days, store_days, store_meta
from panelprep.plans.history import write_keyed
from panelprep.plans.prepare import filled_horizon
from panelprep.session import job_path


def sales_levels(history: DataFrame, last_day: Column, lookback_days: int = 84) -> DataFrame:
    """Open-day sales per store, weekday and promotion flag: sum and count, over all days and recent ones."""
    sales = F.col("sales").cast("double")
    recent = F.when(F.col(DATE) > F.date_sub(last_day, lookback_days), sales)
    rows = history.where((F.col("open") == 1) & F.col("sales").isNotNull() & F.col("promo").isNotNull())
    return rows.groupBy(KEY, weekday_position(DATE).alias("weekday"), "promo").agg(
        F.sum(sales).alias("total"), F.count(sales).alias("days"),
        F.sum(recent).alias("recent_total"), F.count(recent).alias("recent_days"),
    )


def with_forecast(days: DataFrame, levels: DataFrame, meta: DataFrame) -> DataFrame:
    """Add ``store_type``, ``forecast_sales`` and ``basis`` to every row of ``days`` (store, date, open, promo)."""
    types = meta.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("store_type").alias("store_type"))
    recent, whole = F.try_divide(F.sum("recent_total"), F.sum("recent_days")), F.try_divide(F.sum("total"), F.sum("days"))
    typed = levels.join(types, KEY).where(F.col("store_type").isNotNull())
    means = [
        (levels, [KEY, "weekday", "promo"], [recent.alias("store_weekday_promo"), whole.alias("store_weekday_promo_earlier")]),
        (levels, [KEY, "promo"], [recent.alias("store_promo"), whole.alias("store_promo_earlier")]),
        (typed, ["store_type", "weekday", "promo"], [recent.alias("store_type_weekday_promo")]),
        (levels, ["weekday", "promo"], [recent.alias("chain_weekday_promo")]),
    ]
    joined = days.withColumn("weekday", weekday_position(DATE)).join(types, KEY, "left")
    for rows, keys, columns in means:
        joined = joined.join(rows.groupBy(*keys).agg(*columns), keys, "left")
    order = [
        "store_weekday_promo", "store_promo", "store_weekday_promo_earlier", "store_promo_earlier",
        "store_type_weekday_promo", "chain_weekday_promo",
    ]
    closed = F.col("open") == 0
    value = F.when(closed, F.lit(0.0)).otherwise(F.coalesce(*order))
    basis = F.when(closed, F.lit("closed")).otherwise(F.coalesce(*[F.when(F.col(name).isNotNull(), F.lit(name)) for name in order]))
    return joined.select(*days.columns, "store_type", value.alias("forecast_sales"), basis.alias("basis"))


def forecast_sales(history: DataFrame, horizon: DataFrame, meta: DataFrame, lookback_days: int = 84) -> DataFrame:
    """Forecast ``sales`` for every ``horizon`` row (``store_id``, ``date``, ``open``, ``promo``).

    ``history`` is the latest history (one row per store and day); ``meta`` the store attributes.
    """
    levels = sales_levels(history, history.agg(F.max(DATE)).scalar(), lookback_days)
    return with_forecast(horizon, levels, meta).select(KEY, DATE, "open", "promo", "forecast_sales", "basis")


def forecast_horizon_sales(spark: SparkSession, base_dir: str, lookback_days: int = 84) -> DataFrame:
    """Forecast daily sales for every horizon row from the latest history and the store attributes."""
    loads = store_days(spark, base_dir)
    levels = sales_levels(latest_store_days(loads, count_name=None), loads.agg(F.max(DATE)).scalar(), lookback_days)
    levels = write_keyed(levels, job_path(spark, "tables", "sales_levels", base_dir), [KEY])
    days = with_forecast(filled_horizon(horizon_days(spark, base_dir)), levels, store_meta(spark, base_dir))
    return days.select(KEY, DATE, "open", "promo", "forecast_sales", "basis")


def forecast_accuracy_backtest(spark: SparkSession, base_dir: str, held_days: int = 42, lookback_days: int = 84) -> DataFrame:
    """Mean absolute error of the forecast on the last ``held_days`` days, per store type, beside a naive one.

    Only earlier days are learned from. The naive forecast is the mean open-day sales of the whole chain.
    """
    latest = latest_store_days(store_days(spark, base_dir), count_name=None)
    history = write_keyed(latest, job_path(spark, "tables", "backtest_history", base_dir), [KEY, DATE])
    cut = F.date_sub(history.agg(F.max(DATE)).scalar(), held_days)
    earlier = history.where(F.col(DATE) <= cut)
    levels = write_keyed(sales_levels(earlier, cut, lookback_days), job_path(spark, "tables", "backtest_levels", base_dir), [KEY])
    naive = earlier.where("open = 1").agg(F.avg("sales")).scalar()
    held = history.where((F.col(DATE) > cut) & (F.col("open") == 1) & F.col("sales").isNotNull())
    scored = with_forecast(held, levels, store_meta(spark, base_dir)).where(F.col("store_type").isNotNull())
    return scored.groupBy("store_type").agg(
        F.count("*").alias("n_days"), F.avg("sales").alias("mean_sales"),
        F.avg(F.abs(F.col("sales") - naive)).alias("naive_error"),
        F.avg(F.abs(F.col("sales") - F.col("forecast_sales"))).alias("model_error"),
    )
