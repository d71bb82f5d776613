"""How stores trade: weekly figures, comparable growth, competition and long closures.

All jobs work on the latest history, at most one row per store and day, so that re-sent rows never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.plans.common import DATE, KEY, latest_store_days, one_row_per_store, store_days, store_meta

DISTANCE_LIMITS = [1000, 2000, 5000, 10000, 20000]


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_store_days(store_days(spark, base_dir), count_name=None)


def _open_with_sales():
    return (F.col("open") == 1) & F.col("sales").isNotNull()


def weekly_store_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, open days and promotion days per store and ISO week; weeks cut short by a gap stay, shorter."""
    monday = F.date_sub(DATE, F.weekday(DATE))
    weeks = _latest(spark, base_dir).groupBy(KEY, monday.alias("week_start")).agg(
        F.count("*").alias("n_days"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count_if(F.col("open") == 1).cast("bigint").alias("open_days"),
        F.count_if(F.col("promo") == 1).cast("bigint").alias("promo_days"),
    )
    return weeks.select(
        KEY, F.year(F.date_add("week_start", 3)).alias("iso_year"), F.weekofyear("week_start").alias("iso_week"), "week_start",
        "n_days", "total_sales", "open_days", "promo_days",
    )


def competition_distance_bands(spark: SparkSession, base_dir: str, limits: list[float] | None = None) -> DataFrame:
    """Mean sales per open day by store type and distance to the nearest competitor.

    ``limits`` are the band borders in metres; a distance equal to one belongs to the band above it.
    Stores without a known distance are left out.
    """
    edges = [float(limit) for limit in (limits or DISTANCE_LIMITS)]
    stores = _latest(spark, base_dir).where(_open_with_sales()).groupBy(KEY).agg(F.count("*").alias("days"), F.sum("sales").alias("sales"))
    band = sum((F.col("competition_distance") >= edge).cast("int") for edge in edges) + 1
    known = one_row_per_store(store_meta(spark, base_dir)).where("competition_distance IS NOT NULL")
    bands = stores.join(known.select(KEY, "store_type", band.alias("band")), KEY).groupBy("store_type", "band").agg(
        F.count("*").alias("n_stores"), F.sum("days").alias("open_days"), (F.sum("sales") / F.sum("days")).alias("mean_sales")
    )
    border = lambda values: F.get(F.array(*[F.lit(v).cast("double") for v in values]), F.col("band") - 1)
    return bands.select(
        "store_type", "band", border([0.0, *edges]).alias("band_from"), border([*edges, None]).alias("band_to"),
        "n_stores", "open_days", "mean_sales",
    )


def like_for_like_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly growth over the year before, on days that the same store also traded 364 days earlier."""
    day = F.unix_date(DATE)
    year_before = Window.partitionBy(KEY).orderBy(day).rangeBetween(-364, -364)
    rows = _latest(spark, base_dir).where(_open_with_sales()).select(KEY, DATE, "sales", F.max("sales").over(year_before).alias("base"))
    months = rows.where("base IS NOT NULL").groupBy(F.trunc(DATE, "month").alias("month")).agg(
        F.count_distinct(KEY).alias("n_stores"), F.count("*").alias("n_days"),
        F.sum("sales").alias("total_sales"), F.sum("base").alias("base_sales"),
    )
    return months.withColumn("growth", F.try_divide("total_sales", "base_sales") - 1)


def closure_periods(spark: SparkSession, base_dir: str, min_days: int = 14) -> DataFrame:
    """Spans of at least ``min_days`` days without trading, recorded as closed or missing altogether.

    The days before a store's first date and after its last stand in as traded, so every span lies
    between two neighbouring traded days.
    """
    w = Window.partitionBy(KEY).orderBy(DATE)
    traded = F.coalesce(F.col("open") == 1, F.lit(False))
    rows = _latest(spark, base_dir).select(
        KEY, DATE, traded.alias("traded"), F.lag(DATE).over(w).isNull().alias("first"), F.lead(DATE).over(w).isNull().alias("last")
    )
    mark = lambda used, date, traded, rows: F.struct(used.alias("used"), date.alias(DATE), traded.alias("traded"), F.lit(rows).alias("rows"))
    marks = F.array(
        mark(F.col("first"), F.date_sub(DATE, 1), F.lit(True), 0),
        mark(F.lit(True), F.col(DATE), F.col("traded"), 1),
        mark(F.col("last"), F.date_add(DATE, 1), F.lit(True), 0),
    )
    days = rows.select(KEY, F.inline(F.filter(marks, lambda m: m["used"])))
    counted = days.withColumn("place", F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, 0))).where("traded")
    spans = counted.select(
        KEY, F.date_add(DATE, 1).alias("start_date"), F.date_sub(F.lead(DATE).over(w), 1).alias("end_date"),
        (F.lead(F.col("place") - F.col("rows")).over(w) - F.col("place")).alias("present"),
    ).withColumn("n_days", F.datediff("end_date", "start_date") + 1)
    return spans.where(F.col("n_days") >= min_days).select(
        KEY, "start_date", "end_date", "n_days", (F.col("n_days") - F.col("present")).cast("int").alias("missing_days")
    )
