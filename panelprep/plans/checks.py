"""Input checks over the three panel tables and the feed: do the inputs hold what the jobs assume?

Shapes, column profiles, null counts, duplicates, key agreement between tables, schemas,
value distributions of the flag and code columns, closed-store rule breaks, horizon readiness
and a per-store quality scorecard. Every check is one or two aggregate passes per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.functions.columns import utc_date
from panelprep.operators import profile, quality
from panelprep.operators.clean import category_levels as levels_of
from panelprep.operators.clean import rows_missing
from panelprep.plans.common import (
    HISTORY_NUMERIC,
    KEY,
    horizon_days,
    panel,
    raw_tables,
    store_days,
    store_meta,
)
from panelprep.sources.tables import SCHEMAS

HISTORY_PAIRS = [("store_days", "horizon_days"), ("store_days", "store_meta"), ("horizon_days", "store_meta")]
DIFFERENCE_PAIRS = [("store_days", "store_meta"), ("horizon_days", "store_meta"), ("store_meta", "store_days")]
CODE_COLUMNS = ["open", "promo", "state_holiday", "school_holiday"]


def _code_columns(t: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "store_days": (t["store_days"], CODE_COLUMNS),
        "horizon_days": (t["horizon_days"], CODE_COLUMNS),
        "store_meta": (t["store_meta"], ["store_type", "assortment"]),
    }


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each source table."""
    return profile.table_shape(raw_tables(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every column of every source table."""
    return profile.column_profile(raw_tables(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of every source table, zero counts included."""
    return profile.null_counts(raw_tables(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows repeating an earlier row, per source table."""
    return profile.duplicate_rows(raw_tables(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeating an earlier row's key, per panel table and key."""
    t = panel(spark, base_dir)
    return profile.duplicate_keys(
        {
            "store_days": (t["store_days"], ["store_id", "date"]),
            "horizon_days": (t["horizon_days"], ["store_id", "date"]),
            "store_meta": (t["store_meta"], ["store_id"]),
        }
    )


def store_meta_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line: distinct stores, null cells and repeated rows of the store table."""
    return profile.table_health(store_meta(spark, base_dir), KEY).withColumnRenamed("distinct_keys", "distinct_stores")


def store_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stores (exact text) in each panel table."""
    return profile.key_counts(panel(spark, base_dir), KEY, "n_stores")


def key_sets_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each pair of panel tables holds the same stores, with the counts on each side."""
    return quality.key_sets_equal(panel(spark, base_dir), KEY, HISTORY_PAIRS)


def key_set_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores in one table and absent from another, for the three pairs that matter to the joins."""
    return quality.key_set_difference(panel(spark, base_dir), KEY, DIFFERENCE_PAIRS)


def date_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """First date, last date and distinct dates of the history and of the horizon."""
    from panelprep.operators.timeseries import date_span

    t = panel(spark, base_dir)
    return date_span({"store_days": t["store_days"], "horizon_days": t["horizon_days"]}, "date")


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected against actual column types of each source table, before any job reads it."""
    return quality.schema_check(spark, raw_tables(spark, base_dir), SCHEMAS)


def describe_history_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of the numeric history columns."""
    return profile.describe_numeric(store_days(spark, base_dir), HISTORY_NUMERIC)


def describe_store_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary for the raw, unfilled competition distance of the store table."""
    return profile.describe_numeric(store_meta(spark, base_dir), ["competition_distance"]).drop("column_name")


def describe_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null count, distinct values, most frequent value and its frequency of the text columns."""
    t = panel(spark, base_dir)
    return profile.describe_categorical(
        {
            "store_days": (t["store_days"], ["store_id", "state_holiday"]),
            "horizon_days": (t["horizon_days"], ["state_holiday"]),
            "store_meta": (t["store_meta"], ["store_type", "assortment"]),
        }
    )


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of each flag and code column, most frequent first.

    Missing history holiday codes are counted as their own row: they are a data defect worth
    seeing next to the codes.
    """
    return profile.value_counts(_code_columns(panel(spark, base_dir)), keep_null={("store_days", "state_holiday")})


def value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each value among the non-null rows of each flag and code column."""
    return profile.value_shares(_code_columns(panel(spark, base_dir)))


def category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted levels and 0-based codes of the categorical columns."""
    t = panel(spark, base_dir)
    return levels_of(
        {
            "store_days": (t["store_days"], ["store_id", "state_holiday"]),
            "horizon_days": (t["horizon_days"], ["store_id", "state_holiday"]),
            "store_meta": (t["store_meta"], ["store_id", "store_type", "assortment"]),
        }
    )


def customers_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many horizon rows lack customers: the column is unknown ahead of time."""
    return profile.column_availability(horizon_days(spark, base_dir), "customers")


def horizon_open_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Horizon rows whose open flag is unknown."""
    return rows_missing(horizon_days(spark, base_dir), "open")


def horizon_rows_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Horizon days listed per store (rows with a date, repeats included)."""
    return profile.rows_per_key(horizon_days(spark, base_dir), KEY, "date")


def horizon_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of horizon rows per store, and how many stores have as many rows as the longest."""
    return profile.count_completeness(horizon_rows_per_store(spark, base_dir))


def horizon_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per horizon store: days listed, unknown open days, history days and attribute presence."""
    t = panel(spark, base_dir)
    h = t["horizon_days"].where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("open").isNull()).cast("bigint").alias("null_open"),
    )
    history = (
        t["store_days"].where(F.col("date").isNotNull())
        .groupBy(KEY, "date").agg(F.lit(1).alias("_one"))
        .groupBy(KEY).agg(F.count(F.lit(1)).alias("history_days"))
    )
    meta = t["store_meta"].groupBy(KEY).agg(
        F.count(F.lit(1)).alias("meta_rows"),
        F.max(F.col("competition_distance").isNotNull() & ~F.isnan("competition_distance")).alias("known"),
    )
    return (
        h.join(history, KEY, "left")
        .join(meta, KEY, "left")
        .select(
            KEY, "n_rows", "first_date", "last_date", "null_open",
            F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"),
            F.coalesce("meta_rows", F.lit(0)).cast("bigint").alias("meta_rows"),
            F.coalesce("known", F.lit(False)).alias("distance_known"),
        )
    )


def closed_store_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed history rows, and those that still report sales or customers (a null counts)."""
    rules = {"sales_violations": F.col("sales") == 0, "customers_violations": F.col("customers") == 0}
    return quality.rule_violations(store_days(spark, base_dir), F.col("open") == 0, rules, count_name="closed_rows")


def closed_violation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closed-day rows that report sales or customers, flagged per measure, for review."""
    rules = {"sales_bad": F.col("sales") == 0, "customers_bad": F.col("customers") == 0}
    return quality.violating_rows(store_days(spark, base_dir), F.col("open") == 0, rules)


def late_arrivals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and stores per day of delay between the trading day and its load (UTC date)."""
    sd = store_days(spark, base_dir)
    lag = F.datediff(utc_date("loaded_at"), F.col("date")).cast("int")
    return sd.select(lag.alias("lag_days"), KEY).groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(KEY)).alias("n_stores")
    )


def _weighted(cond, n="n"):
    return F.coalesce(F.sum(F.when(cond, F.col(n)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def store_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store of the raw history: repeats, conflicting keys, nulls, rule breaks, gaps, late loads.

    Built from one grouping of whole rows (exact repeats collapse on the map side), from which
    the per-store row measures and the per-store-day key measures are both derived.
    """
    t = panel(spark, base_dir)
    rows = profile.row_groups(t["store_days"]).where(F.col(KEY).isNotNull())
    late = F.datediff(utc_date("loaded_at"), F.col("date")) > 1
    closed_bad = (F.col("open") == 0) & ~F.coalesce(F.col("sales") == 0, F.lit(False))
    per_row = rows.groupBy(KEY).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.col("n") - 1).cast("bigint").alias("duplicate_rows"),
        _weighted(F.col("sales").isNull()).alias("null_sales"),
        _weighted(F.col("customers").isNull()).alias("null_customers"),
        _weighted(F.col("open").isNull()).alias("null_open"),
        _weighted(closed_bad).alias("closed_with_sales"),
        _weighted(late).alias("late_rows"),
    )
    per_day = rows.groupBy(KEY, "date").agg(F.sum("n").alias("n"))
    per_store = per_day.groupBy(KEY).agg(
        F.count("date").alias("distinct_dates"),
        F.sum("n").alias("_rows"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
    )
    meta = t["store_meta"].select(KEY).where(F.col(KEY).isNotNull()).distinct().withColumn("_in", F.lit(True))
    return (
        per_row.join(per_store, KEY)
        .join(meta, KEY, "left")
        .select(
            KEY, "n_rows", "duplicate_rows",
            (F.col("_rows") - F.col("distinct_dates")).cast("bigint").alias("duplicate_keys"),
            "null_sales", "null_customers", "null_open", "closed_with_sales",
            F.coalesce(F.datediff("_last", "_first") + 1 - F.col("distinct_dates"), F.lit(0)).cast("bigint").alias("missing_days"),
            "late_rows",
            F.coalesce(F.col("_in"), F.lit(False)).alias("in_meta"),
        )
    )


def _table_checks(name: str, df: DataFrame, keys: list[str], other: DataFrame, absent: str) -> DataFrame:
    """Rows ``(table_name, check_name, value)`` of one table, all from one grouping of its rows.

    Distinct rows with their multiplicity are reduced to keys, the keys to stores and the stores to one
    row of totals, so the table is read once and each step works on the smaller result of the one
    before. ``absent`` counts the stores that the table ``other`` lacks.
    """
    nulls = reduce(lambda a, b: a + b, [profile.is_missing(df, c).cast("bigint") for c in df.columns])
    per_key = profile.row_groups(df).groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.sum(nulls * F.col("n")).alias("null_cells"), F.count(F.lit(1)).alias("rows")
    )
    dated = "date" in keys
    span = [F.min("date").alias("first"), F.max("date").alias("last"), F.count("date").alias("days")] if dated else []
    per_store = per_key.groupBy(KEY).agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "null_cells", "rows")], F.count(F.lit(1)).alias("keys"), *span
    )
    listed = other.select(F.col(KEY).alias("_listed")).where(F.col(KEY).isNotNull()).distinct()
    per_store = per_store.join(listed, F.col(KEY) == F.col("_listed"), "left")
    known = F.col(KEY).isNotNull()
    missing = F.when(known, F.datediff("last", "first") + 1 - F.col("days")) if dated else None
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    measures = {
        "n_rows": total("n_rows"),
        "n_cols": F.lit(len(df.columns)),
        "null_cells": total("null_cells"),
        "duplicate_rows": total(F.col("n_rows") - F.col("rows")),
        "duplicate_keys": total(F.col("n_rows") - F.col("keys")),
        "distinct_stores": F.count_if(known),
    } | ({"stores_with_gaps": F.count_if(missing > 0), "missing_days": total(missing)} if dated else {}) | {
        absent: F.count_if(known & F.col("_listed").isNull())
    }
    return _to_long(per_store.agg(*[F.coalesce(v, F.lit(0)).alias(k) for k, v in measures.items()]).withColumn("table_name", F.lit(name)), list(measures))


def check_inputs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One report of the input check: shape, nulls, duplicates, gaps and key agreement per table.

    Rows ``(table_name, check_name, value)``.
    """
    t = panel(spark, base_dir)
    sd, hd, sm = t["store_days"], t["horizon_days"], t["store_meta"]
    return profile.union_all(
        [
            _table_checks("store_days", sd, [KEY, "date"], sm, "stores_not_in_meta"),
            _table_checks("horizon_days", hd, [KEY, "date"], sm, "stores_not_in_meta"),
            _table_checks("store_meta", sm, [KEY], sd, "stores_without_history"),
        ]
    )


def _to_long(wide: DataFrame, checks: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("value")) for c in checks]
    return wide.select("table_name", F.inline(F.array(*rows)))
