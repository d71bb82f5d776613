"""What a sales model needs: a feature table, forecasts with a range, and groups of stores that can share a model.

All jobs start from the latest history, one row per store and day. Windows run within a store, which then has at most
one row per calendar day, however often its rows were sent.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.functions.columns import WEEKDAYS
from panelprep.operators.versions import latest_version
from panelprep.plans.common import DATE, KEY, VERSION_ORDER, horizon_days, latest_store_days, one_row_per_store, store_days, store_meta
from panelprep.plans.history import write_keyed
from panelprep.plans.prepare import filled_meta
from panelprep.session import job_path, stored

PLAN = ["open", "promo", "state_holiday", "school_holiday"]
HORIZON_DAYS = 42
#: History rows for each task that works on whole stores; more history makes more tasks, not larger ones.
TASK_ROWS = 500_000


def planned_days(horizon: DataFrame) -> DataFrame:
    """One row per store and day of the horizon: the greatest by its flags, NULL lowest."""
    return latest_version(horizon.select(KEY, DATE, *PLAN), [KEY, DATE], PLAN, count_name=None)


def with_known_features(days: DataFrame, ahead: int = HORIZON_DAYS, weeks: int = 20) -> DataFrame:
    """Add features that are known ``ahead`` days before: earlier sales, the run of promotion days, the next holiday.

    ``days`` holds one row per store and day, with NULL ``sales`` where they are still to come. The weekday mean covers
    open days of the same weekday from ``ahead`` days back, over ``weeks`` further weeks. Rows are sorted twice: by
    weekday for that mean, then by store and day for all else, and they leave in that order.
    """
    day = F.unix_date(DATE)
    by_day = Window.partitionBy(KEY).orderBy(DATE)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    same_weekday = Window.partitionBy(KEY, F.weekday(DATE)).orderBy(day).rangeBetween(-ahead - 7 * weeks, -ahead)
    promoted = F.coalesce(F.col("promo") == 1, F.lit(False))
    goes_on = F.coalesce((F.lag("promo").over(by_day) == 1) & (F.lag(day).over(by_day) == day - 1), F.lit(False))
    holiday = F.when(F.col("state_holiday") != "0", day)
    rows = days.withColumn("weekday_mean", F.avg(F.when(F.col("open") == 1, F.col("sales"))).over(same_weekday))
    rows = rows.withColumns({
        # only SQL takes a range of days over a date
        f"sales_{ahead}": F.expr(f"max(sales) OVER (PARTITION BY {KEY} ORDER BY {DATE} RANGE BETWEEN {ahead} PRECEDING AND {ahead} PRECEDING)"),
        "_start": F.when(promoted & ~goes_on, day),
        "_holidays": F.collect_list(holiday).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_passed": F.count(holiday).over(so_far),
    })
    # the store's holidays are in order, so the number of those passed is the place of the next one
    rows = rows.withColumn("days_to_holiday", (F.get("_holidays", F.col("_passed").cast("int")) - day).cast("int")).drop("_holidays", "_passed")
    run = F.when(promoted, day - F.max("_start").over(so_far) + 1).otherwise(0).cast("int")
    return rows.withColumn("promo_run", run).drop("_start")


def model_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table that sales models train on and predict from: history and horizon, store attributes, known features."""
    own = [KEY, DATE, "sales", *PLAN]
    history = store_days(spark, base_dir).withColumn("dataset", F.lit("history"))
    future = horizon_days(spark, base_dir).select(KEY, DATE, *PLAN, F.lit("future").alias("dataset"))
    # "history" is the greater word: a day that has its history is not to be forecast any more
    both = latest_version(history.unionByName(future, allowMissingColumns=True), [KEY, DATE], ["dataset", *VERSION_ORDER], count_name=None)
    attributes = one_row_per_store(filled_meta(store_meta(spark, base_dir)))
    days = both.select("dataset", *own).repartition(1 + history.count() // TASK_ROWS, KEY)
    table = with_known_features(days).join(attributes, KEY, "left").select(
        "dataset", *own, "store_type", "assortment", "competition_distance", "sales_42", "weekday_mean", "promo_run", "days_to_holiday"
    )
    return write_keyed(table, job_path(spark, "tables", "model_features", base_dir), [KEY, DATE])


DAY_NAMES = [name.lower() for name in WEEKDAYS]
LEVELS = ["level", "habit"]
FLAGS = ["promo_flag", "school", "holiday", "season_sin", "season_cos", *DAY_NAMES[1:]]
#: Days of evidence that the wider group counts for when a store has few days of its own.
PRIOR_DAYS = 5.0


def store_levels(used: DataFrame, types: DataFrame) -> DataFrame:
    """Sums and counts of log sales per store, weekday and promotion flag, with the store's type."""
    cells = used.groupBy(KEY, F.weekday(DATE).alias("weekday"), F.coalesce("promo", F.lit(0)).alias("promo_flag"))
    return cells.agg(F.sum("y").alias("total"), F.count("y").alias("days")).join(types, KEY, "left")


def with_model_inputs(days: DataFrame, levels: DataFrame, types: DataFrame) -> DataFrame:
    """Add the model's inputs to every row of ``days``: the store's level and weekday habit in logs, and the day's flags.

    A store's level leans on its type's, and its habit for a weekday and promotion flag on the chain's, by
    ``PRIOR_DAYS`` days; a store without history has those of its type or of the whole chain.
    """
    mean = F.sum("total") / F.sum("days")
    chain = F.coalesce(levels.agg(mean).scalar(), F.lit(0.0))
    kinds = levels.where("store_type IS NOT NULL").groupBy("store_type").agg(mean.alias("type_level"))
    stores = levels.groupBy(KEY).agg(F.sum("total").alias("store_total"), F.sum("days").alias("store_days"), mean.alias("own_mean"))
    cells = levels.join(stores.select(KEY, "own_mean"), KEY)
    beyond = F.sum(F.col("total") - F.col("days") * F.col("own_mean"))
    common = cells.groupBy("weekday", "promo_flag").agg((beyond / F.sum("days")).alias("common_habit"))
    own = cells.where("weekday IS NOT NULL").groupBy(KEY, "weekday", "promo_flag").agg(beyond.alias("own_beyond"), F.sum("days").alias("own_days"))
    # one row per store, so that the days are dealt out once, by store
    kind = F.struct("weekday", "promo_flag")
    habits = own.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct(kind, F.struct("own_beyond", "own_days")))).alias("habits"))
    rows = days.withColumns({"weekday": F.weekday(DATE), "promo_flag": F.coalesce("promo", F.lit(0))}).join(types, KEY, "left")
    rows = rows.join(stores, KEY, "left").join(habits, KEY, "left").join(kinds, "store_type", "left").join(common, ["weekday", "promo_flag"], "left")
    rows = rows.withColumn("own", F.try_element_at("habits", kind)).select("*", "own.*")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    angle = F.dayofyear(DATE) * (2 * 3.141592653589793 / 365.25)
    return rows.withColumns({
        "level": (zero("store_total") + PRIOR_DAYS * F.coalesce("type_level", chain)) / (zero("store_days") + PRIOR_DAYS),
        "habit": (zero("own_beyond") + PRIOR_DAYS * zero("common_habit")) / (zero("own_days") + PRIOR_DAYS),
        "school": F.coalesce("school_holiday", F.lit(0)),
        "holiday": F.coalesce((F.col("state_holiday") != "0").cast("int"), F.lit(0)),
        "season_sin": F.sin(angle), "season_cos": F.cos(angle),
        **{name: (F.col("weekday") == number).cast("int") for number, name in enumerate(DAY_NAMES) if number},
    }).select(*days.columns, "weekday", *LEVELS, *FLAGS)


def forecast_ranges(history: DataFrame, days: DataFrame, meta: DataFrame) -> DataFrame:
    """Add ``low``, ``mid`` and ``high`` to ``days``: the 10th, 50th and 90th percentile of the sales to expect.

    One linear model of log sales is fitted to all open days with sales of all stores. Its errors' percentiles on each
    weekday give the range. Closed days are forecast as 0, unknown ones as open; without any history all are 0.
    """
    used = history.where("sales > 0 AND coalesce(open, 1) = 1").withColumn("y", F.log("sales"))
    types = meta.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("store_type").alias("store_type"))
    levels = stored(store_levels(used, types), "sales-levels")
    if levels.isEmpty():
        return days.withColumns({name: F.lit(0.0) for name in ("low", "mid", "high")})
    gather = VectorAssembler(inputCols=LEVELS + FLAGS, outputCol="inputs")
    known = stored(with_model_inputs(used, levels, types).select("y", "weekday", *LEVELS, *FLAGS), "model-inputs")
    model = LinearRegression(featuresCol="inputs", labelCol="y", regParam=1e-6, solver="normal").fit(gather.transform(known))

    def predicted(rows: DataFrame) -> Column:
        return sum((float(w) * F.col(name) for w, name in zip(model.coefficients, LEVELS + FLAGS)), F.lit(float(model.intercept)))

    points = F.percentile_approx(F.col("y") - predicted(known), [0.1, 0.5, 0.9], 10000)
    spread = known.groupBy("weekday").agg(points.alias("spread"))
    overall = known.agg(points).scalar()
    rows = with_model_inputs(days, levels, types).join(spread, "weekday", "left")
    sales = lambda i: F.when(F.col("open") == 0, 0.0).otherwise(F.exp(predicted(rows) + F.coalesce("spread", overall)[i]))
    return rows.select(*days.columns, *[sales(i).alias(name) for i, name in enumerate(("low", "mid", "high"))])


def sales_forecast_ranges(spark: SparkSession, base_dir: str, held_days: int = HORIZON_DAYS) -> DataFrame:
    """Low, middle and high forecast of the horizon, and of the last ``held_days`` days from the days before them.

    The held-out days show how far to trust the forecast; the horizon's own model learns from them too.
    """
    history = stored(latest_store_days(store_days(spark, base_dir), count_name=None).select(KEY, DATE, "sales", *PLAN), "latest")
    meta = store_meta(spark, base_dir)
    cut = F.date_sub(history.agg(F.max(DATE)).scalar(), held_days)
    future = planned_days(horizon_days(spark, base_dir)).withColumn("sales", F.lit(None).cast("bigint"))
    held = forecast_ranges(history.where(F.col(DATE) <= cut), history.where(F.col(DATE) > cut), meta)
    ahead = forecast_ranges(history, future, meta)
    columns = [KEY, DATE, "open", "sales", "low", "mid", "high"]
    return ahead.select(F.lit("future").alias("dataset"), *columns).union(held.select(F.lit("holdout").alias("dataset"), *columns))


PROFILE = [*DAY_NAMES, "promotion"]


def sales_profiles(history: DataFrame) -> DataFrame:
    """Mean sales of each store per weekday and on promotion days, relative to its mean over all open days."""
    kinds = [F.weekday(DATE) == number for number in range(7)] + [F.col("promo") == 1]
    means = [F.avg(F.when(kind, F.col("sales"))).alias(name) for name, kind in zip(PROFILE, kinds)]
    stores = history.where("open = 1 AND sales IS NOT NULL").groupBy(KEY).agg(F.avg("sales").alias("mean"), *means).where("mean > 0")
    return stores.select(KEY, *[F.coalesce(F.col(name) / F.col("mean"), F.lit(0.0)).alias(name) for name in PROFILE])


def segments(profiles: DataFrame, k: int = 4, starts: int = 8) -> DataFrame:
    """Put every profile into one of ``k`` segments by k-means, numbered from the largest, with its distance to the centre.

    The best of several starts counts. With ``k`` distinct profiles or fewer, each is a segment of its own.
    """
    point = F.array(*PROFILE)
    if profiles.select(PROFILE).distinct().limit(k + 1).count() <= k:
        placed = profiles.withColumn("cluster", point)
    else:
        points = profiles.withColumn("point", array_to_vector(point))
        fits = [KMeans(k=k, featuresCol="point", predictionCol="cluster", seed=seed, maxIter=200, tol=0.0).fit(points) for seed in range(starts)]
        placed = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points).drop("point")
    centres = placed.groupBy("cluster").agg(F.count("*").alias("stores"), F.array(*[F.avg(name) for name in PROFILE]).alias("centre"))
    # at most k rows
    centres = centres.withColumn("segment", F.row_number().over(Window.orderBy(F.desc("stores"), "cluster")))
    squares = F.transform(F.arrays_zip(point.alias("own"), F.col("centre").alias("mid")), lambda pair: F.pow(pair["own"] - pair["mid"], 2))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))
    return placed.join(centres, "cluster").select(KEY, "segment", distance.alias("distance"), *PROFILE)


def store_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Stores with a similar weekly rhythm and response to promotions, so that each group can share a model."""
    listed = store_meta(spark, base_dir).select(KEY)
    history = latest_store_days(store_days(spark, base_dir), count_name=None).join(listed, KEY, "left_semi")
    return segments(stored(sales_profiles(history), "profiles"), k)
