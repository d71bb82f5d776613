"""Exploration of the sales history: the numbers behind the analyst's charts.

Distributions (histogram, box plot), correlations, the daily trend and its rolling mean, weekday,
promotion and holiday effects, the customers relation, and the per-store promotion lift.
Effects by store type join the store attributes onto the history first (a left join on the exact
store id, a store listed twice counting twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.functions.columns import WEEKDAYS, weekday_position
from panelprep.operators import stats
from panelprep.operators.clean import filter_equal, label_values
from panelprep.operators.join import enrich
from panelprep.operators.profile import union_all
from panelprep.operators.rows import preview, recent_history, sample_n
from panelprep.operators.timeseries import rolling_mean
from panelprep.plans.common import (
    CORR_VARIABLES,
    DATE,
    KEY,
    latest_store_days,
    store_days,
    store_meta,
)

PROMO_LABELS = {0: "No Promotion", 1: "Promotion"}
PREVIEW_ORDER = ["store_id", "date", "loaded_at", "sales", "customers", "open", "promo", "state_holiday", "school_holiday"]


def _is_open():
    return F.col("open") == 1


def with_attributes(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """History rows with raw (unfilled) store attributes."""
    return enrich(store_days(spark, base_dir), store_meta(spark, base_dir), KEY, columns)


def stats_by_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, maximum and mean of sales and customers on open against closed days."""
    return stats.grouped_stats(store_days(spark, base_dir), "open", ["sales", "customers"])


def sales_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Counts of sales in equal-width bins from the minimum to the maximum."""
    return stats.histogram(store_days(spark, base_dir), "sales", bins)


def sales_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles, fences, whiskers and outlier counts of sales."""
    return stats.box_stats(store_days(spark, base_dir), "sales")


def sales_box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose sales lie outside the box-plot fences, with the side."""
    return stats.box_outliers(store_days(spark, base_dir), "sales", keep=[KEY, DATE, "sales"])


def approx_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers from approximate quartiles; whiskers and counts exact given those."""
    out = stats.box_stats(store_days(spark, base_dir), "sales", approx=True)
    return out.drop("low_fence", "high_fence")


def approx_sales_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of sales and customers, for inputs too large for exact ones."""
    return stats.approx_quantiles(store_days(spark, base_dir), ["sales", "customers"])


def approx_promo_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion effect with an approximate median per promotion flag."""
    out = stats.effect_summary(store_days(spark, base_dir), ["promo"], "sales", approx=True)
    return out.select("promo", "n_sales", "mean_sales", "std_sales", "median_sales")


def corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson matrix of sales, customers, promotion, school holiday and competition distance."""
    joined = with_attributes(spark, base_dir, ["competition_distance"])
    return stats.corr_matrix(joined, CORR_VARIABLES)


def corr_with_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of each variable with sales, strongest positive first."""
    joined = with_attributes(spark, base_dir, ["competition_distance"])
    return stats.corr_with_target(joined, "sales", CORR_VARIABLES)


def corr_customers_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of customers with sales over the full history."""
    return stats.corr_pair(store_days(spark, base_dir), "customers", "sales")


def corr_matrix_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-variable correlation matrix within each store type."""
    joined = with_attributes(spark, base_dir, ["store_type", "competition_distance"])
    return stats.corr_matrix(joined, CORR_VARIABLES, by=["store_type"])


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total sales and rows per date over all stores, every loaded row counted."""
    return stats.daily_totals(store_days(spark, base_dir), DATE, "sales")


def daily_totals_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales totals, open rows and stores, split by store type."""
    joined = with_attributes(spark, base_dir, ["store_type"]).where(F.col("store_type").isNotNull())
    return joined.groupBy(DATE, "store_type").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count_if(_is_open()).cast("bigint").alias("open_rows"),
        F.count_distinct(F.col(KEY)).alias("n_stores"),
    )


def rolling_mean_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-row trailing mean of the daily totals (one row per day, so one small window)."""
    totals = daily_totals(spark, base_dir).select(DATE, "total_sales")
    return rolling_mean(totals, DATE, "total_sales", 7)


def rolling_mean_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-row trailing mean of each store's daily sales on the latest history."""
    latest = latest_store_days(store_days(spark, base_dir), count_name=None).select(KEY, DATE, "sales")
    return rolling_mean(latest, DATE, "sales", 7, partition_by=[KEY])


def weekday_profile_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sales per weekday, Monday first, closed days included."""
    return stats.weekday_profile(store_days(spark, base_dir), DATE, "sales")


def weekday_profile_open_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sales per weekday, Monday first, open days only."""
    return stats.weekday_profile(store_days(spark, base_dir).where(_is_open()), DATE, "sales")


def weekday_profile_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday profile per store type, over all days and over open days."""
    joined = with_attributes(spark, base_dir, ["store_type"])
    return stats.weekday_profile(joined, DATE, "sales", by=["store_type"], means={"mean_all": None, "mean_open": _is_open()})


def promo_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, exact median and sample deviation of sales with and without promotion."""
    out = stats.effect_summary(store_days(spark, base_dir), ["promo"], "sales")
    return out.select(
        "promo", label_values("promo", PROMO_LABELS).alias("label"),
        "n_sales", "mean_sales", "median_sales", "std_sales",
    )


def promo_conditional_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sales per promotion flag over all days and over open days."""
    return stats.conditional_means(store_days(spark, base_dir), ["promo"], "sales", _is_open())


def holiday_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, exact median and sample deviation of sales per holiday type."""
    return stats.effect_summary(store_days(spark, base_dir), ["state_holiday"], "sales")


def holiday_conditional_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sales per holiday type over all days and open days: holidays look weak since stores close."""
    return stats.conditional_means(store_days(spark, base_dir), ["state_holiday"], "sales", _is_open(), counts=True)


def holiday_effect_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holiday effect per store type, over all days and open days."""
    joined = with_attributes(spark, base_dir, ["store_type"])
    return stats.conditional_means(joined, ["store_type", "state_holiday"], "sales", _is_open(), counts=True)


def promo_lift_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store, mean open-day sales with and without promotion on the latest history, and the lift."""
    latest = latest_store_days(store_days(spark, base_dir), count_name=None)
    rows = latest.where(_is_open() & F.col("sales").isNotNull() & F.col("promo").isNotNull())
    promo = F.col("promo") == 1
    plain = F.col("promo") == 0
    out = rows.groupBy(KEY).agg(
        F.count_if(promo).cast("bigint").alias("promo_days"),
        F.count_if(plain).cast("bigint").alias("plain_days"),
        F.avg(F.when(promo, F.col("sales"))).alias("mean_promo"),
        F.avg(F.when(plain, F.col("sales"))).alias("mean_plain"),
    )
    return out.withColumn("lift", F.try_divide(F.col("mean_promo"), F.col("mean_plain")) - F.lit(1.0))


def entry_promo_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """What promotions do to sales on open days, for each store type."""
    joined = with_attributes(spark, base_dir, ["store_type"]).where(_is_open())
    return stats.effect_summary(joined, ["store_type", "promo"], "sales")


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the history in store and date order."""
    return preview(store_days(spark, base_dir), n, PREVIEW_ORDER)


def recent_store_history(spark: SparkSession, base_dir: str, store: str = "store_1", n: int = 30) -> DataFrame:
    """One store's latest ``n`` days of history, oldest first."""
    one = filter_equal(store_days(spark, base_dir), KEY, store)
    latest = latest_store_days(one, count_name=None)
    return recent_history(latest, DATE, n, cols=[DATE, "open", "sales", "promo"])


def sample_history_rows(spark: SparkSession, base_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly ``n`` history rows without replacement."""
    return sample_n(store_days(spark, base_dir), n, seed)


def _long(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
    """Chart data as ``(section, item, metric, value)`` rows."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(entries))


def _sections(df: DataFrame, item, sections: dict[str, tuple]) -> DataFrame:
    """Chart data of several sections from the same rows: ``{section: (rows, {metric: column})}``."""
    entries = F.array(*[
        F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"), F.lit(metric).alias("metric"), value.cast("double").alias("value"), rows.alias("_in"))
        for section, (rows, metrics) in sections.items()
        for metric, value in metrics.items()
    ])
    return df.select(F.inline(entries)).where("_in").drop("_in")


def explore_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data behind every chart of the sales exploration, as one long table.

    Sections: sales histogram, box plot, correlations with sales, correlation matrix, customers
    against sales, daily trend with its rolling mean, weekday profiles (all and open days), promotion
    effect, promotion means and holiday means (all and open days). Rows are ``(section, item, metric, value)``,
    with the values of the single jobs above. The trend and all means by weekday, promotion and holiday
    share one scan of the history, and both correlation sections share another.
    """
    history = store_days(spark, base_dir)
    keys = {DATE: F.col(DATE), "weekday": weekday_position(DATE), "promo": F.col("promo"), "state_holiday": F.col("state_holiday")}
    means = stats.profile_by_each(history, keys, "sales", _is_open(), complete={"weekday": 7})
    means = rolling_mean(means.withColumn("total", F.coalesce("total", F.lit(0))), "item", "total", 7, partition_by=["key"])
    of = lambda key: F.col("key") == key
    weekday = F.when(of("weekday"), F.element_at(F.array(*[F.lit(day) for day in WEEKDAYS]), F.col("item").try_cast("int")))
    both = {"mean_all": F.col("mean_all"), "mean_open": F.col("mean_open")}
    by_key = _sections(means, F.coalesce(weekday, F.col("item")), {
        "daily_trend": (of(DATE), {"total_sales": F.col("total"), "rolling_mean": F.col("rolling_mean")}),
        "weekday_all_days": (of("weekday"), {"n_values": F.col("n_all"), "mean_sales": F.col("mean_all")}),
        "weekday_open_days": (of("weekday"), {"n_values": F.col("n_open"), "mean_sales": F.col("mean_open")}),
        "promo_means": (of("promo"), both),
        "holiday_means": (of("state_holiday"), {"n_rows": F.col("n_rows"), "open_rows": F.col("open_rows")} | both),
    })
    strongest = Window.partitionBy("col_a").orderBy(F.desc_nulls_last("corr"), "col_b")
    matrix = corr_matrix(spark, base_dir).withColumn("rank", F.row_number().over(strongest))
    pairs = _sections(matrix, F.concat_ws(" ", "col_a", "col_b"), {"corr_matrix": (F.lit(True), {"corr": F.col("corr")})} | {
        "corr_with_sales": (F.col("col_a") == "sales", {"corr": F.col("corr"), "rank": F.col("rank")})
    })
    pairs = pairs.withColumn("item", F.when(F.col("section") == "corr_with_sales", F.substring_index("item", " ", -1)).otherwise(F.col("item")))
    return union_all([
        by_key,
        pairs,
        _long(sales_histogram(spark, base_dir), "histogram", F.col("bin"), ["lower", "upper", "count"]),
        _long(sales_box_stats(spark, base_dir), "box_plot", F.lit("sales"),
              ["q1", "median", "q3", "lower_whisker", "upper_whisker", "n_low", "n_high"]),
        _long(corr_customers_sales(spark, base_dir), "customers_vs_sales", F.lit("customers"), ["corr", "n_pairs"]),
        _long(promo_effect(spark, base_dir), "promo_effect", F.col("label"), ["n_sales", "mean_sales", "median_sales", "std_sales"]),
    ])
