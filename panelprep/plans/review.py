"""Jobs that judge and mend the history before a model trains on it.

Mistyped store ids, unknown open flags of the horizon, sales that fit neither the store nor the day, and what promotions
and school holidays add once store and weekday are held equal. All work on the latest history, one row per store and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators.versions import latest_version
from panelprep.plans.common import DATE, KEY, VERSION_ORDER, horizon_days, latest_store_days, store_days, store_meta
from panelprep.plans.history import write_keyed
from panelprep.session import job_path, stored


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_store_days(store_days(spark, base_dir), count_name=None)


def infer_open(history: DataFrame, unknown: DataFrame) -> DataFrame:
    """Whether each ``(store_id, date, state_holiday)`` of ``unknown`` will trade, from how often it did.

    The evidence is the store's own days on the same weekday that were holidays or not alike; a store
    without any takes those of the whole chain. History is first reduced to counts per store and kind of day.
    """
    kind = {"weekday": F.weekday(DATE), "holiday": F.col("state_holiday") != "0"}
    known = history.where("open IS NOT NULL AND state_holiday IS NOT NULL").groupBy(KEY, *[c.alias(n) for n, c in kind.items()])
    own = known.agg(F.count("*").alias("own_days"), F.sum("open").alias("own_open"))
    chain = own.groupBy("weekday", "holiday").agg(F.sum("own_days").alias("all_days"), F.sum("own_open").alias("all_open"))
    rows = unknown.select(KEY, DATE, "state_holiday").distinct().withColumns(kind)
    rows = rows.join(own, [KEY, "weekday", "holiday"], "left").join(chain, ["weekday", "holiday"], "left")
    share = F.coalesce(F.col("own_open") / F.col("own_days"), F.col("all_open") / F.col("all_days"))
    basis = F.when(F.col("own_days").isNotNull(), "store").when(F.col("all_days").isNotNull(), "chain").otherwise("none")
    found = rows.select(
        KEY, DATE, "state_holiday", basis.alias("basis"), F.coalesce("own_days", "all_days", F.lit(0)).cast("bigint").alias("n_days"), share.alias("open_share")
    )
    return found.withColumn("open", (F.col("open_share") >= 0.5).cast("int"))


def infer_horizon_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred open flag of every horizon day without one; also writes the horizon with the flags filled in."""
    horizon = horizon_days(spark, base_dir)
    found = stored(infer_open(_latest(spark, base_dir), horizon.where("open IS NULL")), "inferred-open")
    key = [KEY, DATE, "state_holiday"]
    flags = found.select(*[F.col(c).alias(f"_{c}") for c in key], F.col("open").alias("_open"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    filled = horizon.join(flags, same, "left").select(*[F.coalesce("open", "_open").alias("open") if c == "open" else F.col(c) for c in horizon.columns])
    filled.write.mode("overwrite").parquet(job_path(spark, "tables", "horizon_inferred", base_dir))
    return found


def match_store_ids(typed: DataFrame, listed: DataFrame) -> DataFrame:
    """``(typed_id, right_id)`` of all ids in ``typed`` that ``listed`` lacks.

    ``right_id`` is the one listed id that is equal but for letter case and outer spaces, NULL if there is none or
    more than one.
    """
    plain = F.lower(F.trim(F.col(KEY)))
    stores = listed.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    by_plain = stores.groupBy(plain.alias("plain")).agg(F.min(KEY).alias("right_id"), F.count("*").alias("n")).where("n = 1").drop("n")
    unknown = typed.select(KEY).where(F.col(KEY).isNotNull()).distinct().join(stores, KEY, "left_anti")
    return unknown.select(F.col(KEY).alias("typed_id"), plain.alias("plain")).join(by_plain, "plain", "left").drop("plain")


def repair_store_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each mistyped store id recovers; also writes the repaired history, one row per store and date."""
    history = store_days(spark, base_dir)
    ids = stored(match_store_ids(history, store_meta(spark, base_dir)), "store-ids")
    rows = history.withColumnRenamed(KEY, "typed_id").join(ids, "typed_id", "left")
    moved = F.col("right_id").isNotNull()
    rows = rows.select(F.coalesce("right_id", "typed_id").alias(KEY), *[c for c in history.columns if c != KEY], "typed_id", (~moved).alias("typed_right"))
    # of equal rows the one typed right wins, then the smallest typed id: the greatest after turning its characters round
    reverse = F.transform(F.split("typed_id", ""), lambda c: -F.ascii(c))
    best = latest_version(
        rows.withColumn("typed_order", F.concat(reverse, F.array(F.lit(1)))), [KEY, DATE], [*VERSION_ORDER, "typed_right", "typed_order"], None,
        {"known": F.bool_or("typed_right")},
    )
    best = write_keyed(best.drop("typed_order"), job_path(spark, "tables", "history_repaired", base_dir), [KEY, DATE])
    # only rows under unlisted ids are counted; whether their day was known already stands in the repaired history
    unlisted = history.select(F.col(KEY).alias("typed_id"), DATE).join(ids, "typed_id")
    per_day = unlisted.groupBy("typed_id", "right_id", DATE).agg(F.count("*").alias("n")).withColumn(KEY, F.coalesce("right_id", "typed_id"))
    kept = best.select(KEY, DATE, F.col("typed_id").alias("kept_id"), "known")
    counted = per_day.join(kept, [per_day[KEY] == kept[KEY], per_day[DATE].eqNullSafe(kept[DATE])]).groupBy("typed_id", "right_id").agg(
        F.sum("n").alias("n_rows"), F.count_if(~F.col("known")).alias("n_new_days"), F.count_if(F.col("kept_id") == F.col("typed_id")).alias("n_current")
    )
    only_moved = [F.when(F.col("right_id").isNotNull(), F.col(c)).alias(c) for c in ("n_new_days", "n_current")]
    return counted.select("typed_id", F.col("right_id").alias(KEY), "n_rows", *only_moved)


def sales_anomalies(spark: SparkSession, base_dir: str, limit: float = 1.75) -> DataFrame:
    """Open days whose sales are ``limit`` times above or below what the store and the day lead to expect.

    The store's habit is its median for the same weekday and promotion flag; the day's factor is the median over all
    stores of sales against habit, so a rush or slump of the whole chain counts as normal.
    """
    used = _latest(spark, base_dir).where("open = 1 AND sales IS NOT NULL").withColumn("weekday", F.weekday(DATE))
    kind = [KEY, "weekday", "promo"]
    habit = used.groupBy(*kind).agg(F.median("sales").alias("normal")).where("normal <> 0")
    rows = stored(used.join(habit, kind).select(KEY, DATE, "sales", "normal"), "habits")
    day = rows.groupBy(DATE).agg(F.median(F.col("sales") / F.col("normal")).alias("day_factor")).where("day_factor > 0")
    ratio = F.col("sales") / (F.col("normal") * F.col("day_factor"))
    return rows.join(day, DATE).select(KEY, DATE, "sales", "normal", "day_factor", ratio.alias("ratio")).where((F.col("ratio") > limit) | (F.col("ratio") < 1 / limit))


def sales_driver_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative change of sales with promotions and school holidays, by store type, with store and weekday held equal.

    A least-squares fit of log sales with one constant per store and weekday. Taking each variable's mean within store and
    weekday away removes the constants, so five sums per store and weekday are all that the fit needs.
    """
    types = store_meta(spark, base_dir).groupBy(KEY).agg(F.min("store_type").alias("store_type"))
    used = _latest(spark, base_dir).where("open = 1 AND sales > 0 AND state_holiday = '0'")
    used = used.select(KEY, F.weekday(DATE).alias("weekday"), F.log("sales").alias("y"), F.col("promo").cast("double").alias("a"), F.col("school_holiday").cast("double").alias("b"))
    cells = used.groupBy(KEY, "weekday").agg(
        F.count("*").alias("n"), F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.regr_sxx("y", "a").alias("aa"), F.regr_sxx("y", "b").alias("bb"),
        F.regr_sxy("a", "b").alias("ab"), F.regr_sxy("y", "a").alias("ay"), F.regr_sxy("y", "b").alias("by"),
    )
    sums = cells.join(types, KEY).groupBy("store_type").agg(*[F.sum(c).alias(c) for c in ("n", "n_a", "n_b", "aa", "bb", "ab", "ay", "by")])
    det = F.col("aa") * F.col("bb") - F.col("ab") * F.col("ab")
    solved = lambda one, other, mine, others: F.when(det > 1e-9 * F.col("aa") * F.col("bb"), (F.col(other) * F.col(mine) - F.col("ab") * F.col(others)) / det)
    drivers = F.array(*[
        F.struct(F.lit(name).alias("driver"), F.col("n").alias("n_days"), F.col(on).cast("bigint").alias("n_on"), coefficient.alias("coefficient"))
        for name, on, coefficient in (("promo", "n_a", solved("aa", "bb", "ay", "by")), ("school_holiday", "n_b", solved("bb", "aa", "by", "ay")))
    ])
    return sums.select("store_type", F.inline(drivers)).withColumn("effect", F.exp("coefficient") - 1)
