"""Inputs and conventions shared by the store-panel jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators.versions import latest_version
from panelprep.sources.tables import load_raw, load_typed

KEY = "store_id"
DATE = "date"

# Stores whose unknown horizon open flags are set to 1 by default (the flagship store).
DEFAULT_FILL_STORES = ["store_1"]

# Version order of history rows: latest load first, then the greatest values.
VERSION_ORDER = ["loaded_at", "sales", "customers", "open", "promo", "state_holiday", "school_holiday"]

# Store attributes that the joins add.
STORE_ATTRIBUTES = ["store_type", "assortment", "competition_distance"]

# Numeric history columns profiled and correlated.
HISTORY_NUMERIC = ["sales", "customers", "open", "promo", "school_holiday"]
CORR_VARIABLES = ["sales", "customers", "promo", "school_holiday", "competition_distance"]


def store_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "store_days")


def horizon_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "horizon_days")


def store_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "store_meta")


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed(spark, base_dir, "feed_lines")


def panel(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "store_days": store_days(spark, base_dir),
        "horizon_days": horizon_days(spark, base_dir),
        "store_meta": store_meta(spark, base_dir),
    }


def raw_tables(spark: SparkSession, base_dir: str, names=("store_days", "horizon_days", "store_meta", "feed_lines")):
    return {name: load_raw(spark, base_dir, name) for name in names}


def latest_store_days(history: DataFrame, count_name: str | None = "n_versions") -> DataFrame:
    """History reduced to the latest version of each store and day."""
    return latest_version(history, [KEY, DATE], VERSION_ORDER, count_name=count_name)


def one_row_per_store(meta: DataFrame) -> DataFrame:
    """Store attributes with one row per store: the smallest by type, assortment and distance, NULLs last."""
    order = []
    for c in STORE_ATTRIBUTES:
        order += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    best = meta.groupBy(KEY).agg(F.min(F.struct(*order)).alias("_a"))
    return best.select(KEY, *[F.col(f"_a.{c}").alias(c) for c in STORE_ATTRIBUTES])
