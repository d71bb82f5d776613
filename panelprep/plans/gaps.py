"""Date continuity of the history: spans, missing days and a gap-free daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelprep.operators import timeseries
from panelprep.plans.common import DATE, KEY, latest_store_days, store_days

PANEL_VALUES = ["sales", "customers", "open", "promo", "state_holiday", "school_holiday"]


def date_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: first and last date, days present, days expected in that span, days missing."""
    return timeseries.date_continuity(store_days(spark, base_dir), KEY, DATE)


def missing_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day absent from a store's history between its own first and last date."""
    return timeseries.missing_dates(store_days(spark, base_dir), KEY, DATE)


def gap_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many stores miss how many days."""
    return timeseries.gap_distribution(date_continuity(spark, base_dir))


def gap_report(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stores with gaps in store-id order, with their spans and missing days."""
    return timeseries.gap_report(date_continuity(spark, base_dir), KEY, n)


def gap_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores checked, stores with gaps and days missing."""
    return timeseries.gap_totals(date_continuity(spark, base_dir))


def complete_daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's latest history with absent days inserted and flagged, values left empty."""
    latest = latest_store_days(store_days(spark, base_dir), count_name=None)
    return timeseries.complete_panel(latest, KEY, DATE, PANEL_VALUES)
