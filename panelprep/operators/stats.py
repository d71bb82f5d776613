"""Statistics: group summaries, effects, distributions and correlations.

Every statistic is one aggregate pass (partial aggregation on the map side, a final merge per
group). Scalars that a second pass needs, such as histogram edges or box-plot fences, are scalar
subqueries: computed once by Spark and inlined, never joined to the rows or collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.functions.columns import WEEKDAYS, nan_to_null, pearson, weekday_position
from panelprep.operators.ranking import exact_quantiles, many_valued


def _value(df: DataFrame, col: str) -> Column:
    return nan_to_null(F.col(col), df.schema[col].dataType)


def grouped_stats(df: DataFrame, by: str, cols: list[str], stats=("min", "max", "mean")) -> DataFrame:
    """One row per non-null ``by`` value with ``<col>_<stat>`` for each column and statistic."""
    fns = {"min": F.min, "max": F.max, "mean": F.avg, "sum": F.sum, "count": F.count}
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(*[fns[s](F.col(c)).alias(f"{c}_{s}") for c in cols for s in stats])
    )


def effect_summary(
    df: DataFrame,
    by: list[str],
    value: str,
    where: Column | None = None,
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group of non-null ``by`` keys: ``n_<v>``, ``mean_<v>``, ``median_<v>``, ``std_<v>``.

    The median is exact (mean of the two middle values for an even count) unless ``approx``;
    ``std`` is the sample deviation, NULL below two values. Nulls in the value are ignored.
    """
    rows = df if where is None else df.where(where)
    not_null = F.lit(True)
    for b in by:
        not_null = not_null & F.col(b).isNotNull()
    v = _value(df, value).cast("double")
    rows = rows.where(not_null)
    ranged = many_valued(df, value) and not approx
    median = F.percentile_approx(v, 0.5, accuracy).cast("double") if approx else F.median(v)
    out = rows.groupBy(*by).agg(
        F.count(v).alias(f"n_{value}"),
        F.avg(v).alias(f"mean_{value}"),
        *([] if ranged else [median.alias(f"median_{value}")]),
        F.stddev_samp(v).alias(f"std_{value}"),
    )
    if ranged:
        medians = exact_quantiles(rows, [value], [0.5], by).select(*by, F.col("quantiles")[0].alias(f"median_{value}"))
        out = out.join(medians, by, "left").select(*by, f"n_{value}", f"mean_{value}", f"median_{value}", f"std_{value}")
    return out


def conditional_means(df: DataFrame, by: list[str], value: str, where: Column, counts: bool = False) -> DataFrame:
    """Per group of non-null ``by`` keys: ``mean_all`` and ``mean_open`` in one pass.

    ``mean_open`` averages only rows where ``where`` holds (NULL counts as false); a group with no
    such row keeps a NULL mean. With ``counts``, ``n_rows`` and ``open_rows`` are added.
    """
    not_null = F.lit(True)
    for b in by:
        not_null = not_null & F.col(b).isNotNull()
    cond = F.coalesce(where, F.lit(False))
    v = _value(df, value)
    extra = [F.count(F.lit(1)).alias("n_rows"), F.count_if(cond).cast("bigint").alias("open_rows")] if counts else []
    return (
        df.where(not_null)
        .groupBy(*by)
        .agg(*extra, F.avg(v).alias("mean_all"), F.avg(F.when(cond, v)).alias("mean_open"))
    )


def weekday_profile(
    df: DataFrame,
    date_col: str,
    value: str,
    by: list[str] | None = None,
    means: dict[str, Column | None] | None = None,
) -> DataFrame:
    """Mean of ``value`` per weekday, Monday first, every weekday present for every group.

    ``means`` maps an output name to a row condition (``None`` for all rows); the default is one
    ``mean_<value>`` over all rows plus ``n_values``. Each group of ``by`` gets exactly seven rows
    with ``position`` 1-7 and ``weekday``; a weekday without values has a NULL mean. The seven
    weekdays are generated per group from the grouped result, not by a cross join.
    """
    by = by or []
    v = _value(df, value)
    if means is None:
        aggs = [F.count(v).alias("n_values"), F.avg(v).alias(f"mean_{value}")]
        defaults = {"n_values": F.lit(0).cast("bigint")}
    else:
        aggs = [
            F.avg(v if cond is None else F.when(F.coalesce(cond, F.lit(False)), v)).alias(name)
            for name, cond in means.items()
        ]
        defaults = {}
    not_null = F.lit(True)
    for b in by:
        not_null = not_null & F.col(b).isNotNull()
    grouped = df.where(not_null).groupBy(*by, weekday_position(F.col(date_col)).alias("position")).agg(*aggs)
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    if by:
        frame = grouped.select(*by).distinct()
    else:
        frame = grouped.sparkSession.range(1).select()
    frame = frame.select(*by, F.explode(F.sequence(F.lit(1), F.lit(7))).alias("position"))
    out = frame.join(grouped, [*by, "position"], "left")
    value_cols = [a for a in grouped.columns if a not in (*by, "position")]
    return out.select(
        *by,
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position")).alias("weekday"),
        *[F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c) for c in value_cols],
    )


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """``(bin, lower, upper, count)``: equal-width bins from the minimum to the maximum.

    The last bin includes the maximum and empty bins appear with 0. A constant column spans its
    value +- 0.5. No rows when the column has no value. The edges are a scalar subquery computed
    once; the rows are binned and counted in one aggregate.
    """
    v = _value(df, col).cast("double")
    values = df.select(v.alias("x")).where(F.col("x").isNotNull())
    lo0, hi0 = F.min("x"), F.max("x")
    edges = values.agg(
        F.struct(
            F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
            F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
        )
    ).scalar()
    lo, hi = edges.getField("lo"), edges.getField("hi")
    b = F.least(F.floor((F.col("x") - lo) * F.lit(float(bins)) / (hi - lo)), F.lit(bins - 1))
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = values.agg(F.min("x").alias("_lo")).where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    w = (hi - lo) / F.lit(float(bins))
    return frame.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (lo + F.col("bin") * w).alias("lower"),
        (lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def _quartiles(v: Column, approx: bool, accuracy: int) -> Column:
    if approx:
        return F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>")
    return F.percentile(v, [0.25, 0.5, 0.75])


def box_fences(df: DataFrame, col: str, whis: float = 1.5, approx: bool = False, accuracy: int = 10000) -> Column:
    """A scalar struct: q1, median, q3, iqr, low_fence, high_fence (NULL fields without values).

    It is a scalar subquery: Spark computes the quartiles once and inlines them where used.
    """
    v = _value(df, col).cast("double")
    q = _quartiles(v, approx, accuracy)
    if many_valued(df, col) and not approx:
        df, q = exact_quantiles(df, [col], [0.25, 0.5, 0.75]), F.first("quantiles")
    q1, med, q3 = q[0], q[1], q[2]
    return df.agg(
        F.struct(
            q1.alias("q1"), med.alias("median"), q3.alias("q3"), (q3 - q1).alias("iqr"),
            (q1 - F.lit(whis) * (q3 - q1)).alias("low_fence"),
            (q3 + F.lit(whis) * (q3 - q1)).alias("high_fence"),
        )
    ).scalar()


def box_stats(df: DataFrame, col: str, whis: float = 1.5, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Box-plot numbers: quartiles, fences, whiskers and outlier counts. One row.

    Whiskers are the most extreme data values within the fences, never inside the box:
    ``lower_whisker = least(q1, min(x >= low_fence))`` and its mirror image. The fences come from
    a scalar subquery, so the rows are read by two aggregates and never joined.
    """
    v = _value(df, col).cast("double")
    f = box_fences(df, col, whis, approx, accuracy)
    x = F.col("x")
    low, high = f.getField("low_fence"), f.getField("high_fence")
    tail = df.select(v.alias("x")).where(x.isNotNull()).agg(
        F.min(F.when(x >= low, x)).alias("lo_in"),
        F.max(F.when(x <= high, x)).alias("hi_in"),
        F.count_if(x < low).alias("n_low"),
        F.count_if(x > high).alias("n_high"),
    )
    return tail.select(
        *[f.getField(c).alias(c) for c in ("q1", "median", "q3", "iqr", "low_fence", "high_fence")],
        F.least(f.getField("q1"), F.col("lo_in")).alias("lower_whisker"),
        F.greatest(f.getField("q3"), F.col("hi_in")).alias("upper_whisker"),
        F.coalesce(F.col("n_low"), F.lit(0)).cast("bigint").alias("n_low"),
        F.coalesce(F.col("n_high"), F.lit(0)).cast("bigint").alias("n_high"),
    )


def box_outliers(df: DataFrame, col: str, whis: float = 1.5, keep: list[str] | None = None) -> DataFrame:
    """Rows whose ``col`` lies strictly outside the exact box-plot fences, with ``side``."""
    f = box_fences(df, col, whis)
    v = _value(df, col).cast("double")
    side = F.when(v < f.getField("low_fence"), F.lit("low")).when(v > f.getField("high_fence"), F.lit("high"))
    keep = keep or df.columns
    return df.select(*keep, side.alias("side")).where(F.col("side").isNotNull())


def approx_quantiles(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """``(column_name, count, q25, q50, q75)`` by ``percentile_approx``.

    Each quantile is a value of the column whose rank is within ``count / accuracy`` of the exact
    rank; the sketch is merged across tasks, so memory is bounded whatever the row count.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = _value(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}")]
    stats = df.agg(*aggs)
    names = [f"q{int(round(p * 100))}" for p in probs]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            *[F.col(f"q{i}")[j].cast("double").alias(names[j]) for j in range(len(probs))],
        )
        for i, c in enumerate(cols)
    ]
    return stats.select(F.inline(F.array(*rows)))


def _moments(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Sums per group and set of non-null columns: ``n``, and for the columns ``s``, ``lo``, ``hi`` and products ``p``.

    Values are taken relative to the mean of a few rows, so large values with a small spread keep
    their digits. A null counts as 0; ``present`` has a bit for each column that is not null.
    """
    places = range(len(cols))
    values = df.select(*by, *[_value(df, c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    near = values.limit(1000).agg(F.struct(*[F.coalesce(F.avg(f"v{i}"), F.lit(0.0)).alias(f"v{i}") for i in places])).scalar()
    present = sum((F.when(F.col(f"v{i}").isNotNull(), 1 << i).otherwise(0) for i in places), F.lit(0))
    shifted = values.select(
        *by, present.alias("present"), *[F.coalesce(F.col(f"v{i}") - near.getField(f"v{i}"), F.lit(0.0)).alias(f"v{i}") for i in places]
    )
    return shifted.groupBy(*by, "present").agg(
        F.count(F.lit(1)).alias("n"),
        *[fold(f"v{i}").alias(f"{name}{i}") for name, fold in (("s", F.sum), ("lo", F.min), ("hi", F.max)) for i in places],
        *[F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"p{i}_{j}") for i in places for j in places if i <= j],
    )


def corr_matrix(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """``([by...], col_a, col_b, corr)`` for every ordered pair of ``cols``.

    Each pair uses its own rows where both are non-null; a constant input or fewer than two rows
    gives NULL. All pairs come from one narrow aggregate with a row per group and set of non-null
    columns; the few resulting rows are then combined for each pair, so no input row is multiplied.
    """
    by = by or []
    rows = df.where(reduce(lambda a, b: a & b, [F.col(b).isNotNull() for b in by], F.lit(True)))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    names = [F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b")) for i, j in pairs]
    entries = F.array(*[
        F.struct(
            F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.lit(1 << i | 1 << j).alias("needed"),
            *[F.col(source).alias(name) for source, name in (
                (f"s{i}", "sx"), (f"s{j}", "sy"), (f"p{i}_{i}", "sxx"), (f"p{j}_{j}", "syy"), (f"p{i}_{j}", "sxy"),
                (f"lo{i}", "lo_x"), (f"hi{i}", "hi_x"), (f"lo{j}", "lo_y"), (f"hi{j}", "hi_y"),
            )],
        )
        for i, j in pairs
    ])
    sums = _moments(rows, cols, by).select(*by, "present", "n", F.inline(entries)).where(F.col("present").bitwiseAND(F.col("needed")) == F.col("needed"))
    sums = sums.groupBy(*by, "col_a", "col_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        ((F.min("lo_x") < F.max("hi_x")) & (F.min("lo_y") < F.max("hi_y"))).alias("varies"),
    )
    around_mean = lambda product, x, y: F.col(product) - F.col(x) * F.col(y) / F.col("n")
    corr = F.try_divide(around_mean("sxy", "sx", "sy"), F.sqrt(around_mean("sxx", "sx", "sx")) * F.sqrt(around_mean("syy", "sy", "sy")))
    corr = F.when(F.col("col_a") == F.col("col_b"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    upper = sums.select(*by, "col_a", "col_b", F.when(F.col("varies"), corr).alias("corr"))
    if not by:
        # every pair appears even when the input is empty: NULL, like too few rows
        upper = df.sparkSession.range(1).select(F.inline(F.array(*names))).join(upper, ["col_a", "col_b"], "left")
    both = F.array(
        F.struct(F.col("col_a").alias("a"), F.col("col_b").alias("b")),
        F.struct(F.col("col_b").alias("a"), F.col("col_a").alias("b")),
    )
    mirrored = upper.select(
        *by, "corr", F.explode(F.when(F.col("col_a") == F.col("col_b"), F.slice(both, 1, 1)).otherwise(both)).alias("p")
    )
    return mirrored.select(*by, F.col("p.a").alias("col_a"), F.col("p.b").alias("col_b"), "corr")


def profile_by_each(df: DataFrame, keys: dict[str, Column], value: str, where: Column, complete: dict[str, int] | None = None) -> DataFrame:
    """Totals and means of ``value`` for every value of each key, all from one scan of the rows.

    One row per key and non-null value: ``key``, ``item`` (its value as text), ``n_rows``, ``open_rows``
    (rows where ``where`` holds), ``n_all`` and ``n_open`` (those with a value), ``total``, ``mean_all``
    and ``mean_open``. The rows are first reduced to one row per combination of the keys; the grouping
    sets, one per key, then work on that small table. ``complete`` names keys numbered from 1 to n of
    which every number must appear.
    """
    cond = F.coalesce(where, F.lit(False))
    rows = df.select(*[column.alias(name) for name, column in keys.items()], _value(df, value).alias("_value"), cond.alias("_open"))
    measures = {
        "n_rows": F.count(F.lit(1)), "open_rows": F.count_if("_open"), "n_all": F.count("_value"),
        "n_open": F.count(F.when(F.col("_open"), F.col("_value"))), "total": F.sum("_value"), "total_open": F.sum(F.when(F.col("_open"), F.col("_value"))),
    }
    cells = rows.groupBy(*keys).agg(*[column.alias(name) for name, column in measures.items()])
    for name, count in (complete or {}).items():
        blank = {c.name: F.lit(None).cast(c.dataType) for c in cells.schema} | {c: F.lit(0) for c in ("n_rows", "open_rows", "n_all", "n_open")}
        numbers = df.sparkSession.range(1, count + 1)
        cells = cells.union(numbers.select(*[(F.col("id").cast(rows.schema[name].dataType) if c == name else blank[c]).alias(c) for c in cells.columns]))
    sets = cells.groupingSets([[F.col(name)] for name in keys], *[F.col(name) for name in keys]).agg(
        *[F.grouping(name).alias(f"_without_{name}") for name in keys], *[F.sum(name).alias(name) for name in measures]
    )
    key = F.coalesce(*[F.when(F.col(f"_without_{name}") == 0, F.lit(name)) for name in keys])
    return sets.select(
        key.alias("key"), F.coalesce(*[F.col(name).cast("string") for name in keys]).alias("item"), "n_rows", "open_rows", "n_all", "n_open", "total",
        F.try_divide(F.col("total").cast("double"), F.col("n_all")).alias("mean_all"),
        F.try_divide(F.col("total_open").cast("double"), F.col("n_open")).alias("mean_open"),
    ).where(F.col("item").isNotNull())


def corr_with_target(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """``(column_name, corr, rank)``: correlation of each column with ``target``.

    Ranked by signed correlation, strongest positive first, NULL last, ties by column name.
    """
    values = {c: _value(df, c).cast("double") for c in cols}
    t = _value(df, target).cast("double")
    stats = df.agg(*[pearson(t, values[c]).alias(f"r{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("corr")) for i, c in enumerate(cols)]
    # ranking five rows: sort the small array instead of a window over one partition
    ranked = stats.select(
        F.array_sort(
            F.array(*entries),
            lambda a, b: F.when(a["corr"].isNull() & b["corr"].isNull(), F.when(a["column_name"] < b["column_name"], -1).otherwise(1))
            .when(a["corr"].isNull(), 1)
            .when(b["corr"].isNull(), -1)
            .when(a["corr"] > b["corr"], -1)
            .when(a["corr"] < b["corr"], 1)
            .when(a["column_name"] < b["column_name"], -1)
            .otherwise(1),
        ).alias("s")
    )
    return ranked.select(F.posexplode("s").alias("pos", "e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.corr").alias("corr"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def corr_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: ``n_pairs`` (rows with both non-null) and their Pearson ``corr``."""
    x, y = _value(df, a), _value(df, b)
    return df.agg(
        F.count_if(x.isNotNull() & y.isNotNull()).cast("bigint").alias("n_pairs"),
        pearson(x, y).alias("corr"),
    )


def daily_totals(df: DataFrame, date_col: str, value: str, by: list[str] | None = None) -> DataFrame:
    """Per date (and group): ``total_<value>`` with nulls as 0 and ``n_rows``."""
    by = by or []
    return df.where(F.col(date_col).isNotNull()).groupBy(date_col, *by).agg(
        F.coalesce(F.sum(F.col(value)), F.lit(0)).cast("bigint").alias(f"total_{value}"),
        F.count(F.lit(1)).alias("n_rows"),
    )


__all__ = [
    "approx_quantiles",
    "box_fences",
    "box_outliers",
    "box_stats",
    "conditional_means",
    "corr_matrix",
    "corr_pair",
    "corr_with_target",
    "daily_totals",
    "effect_summary",
    "grouped_stats",
    "histogram",
    "profile_by_each",
    "weekday_profile",
]
