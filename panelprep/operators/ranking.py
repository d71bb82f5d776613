"""Positions, running totals and exact quantiles of columns with any number of distinct values.

A window over a whole column puts all its values into one task. Here the values are dealt to sorted ranges:
each range is summed on its own, the sums of the ranges before it are added from a table with one row
per range, and no task ever holds more than its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from panelprep.functions.columns import nan_to_null
from panelprep.session import stored

EARLIER = (Window.unboundedPreceding, -1)


def running_total(df: DataFrame, group: list[str], order: list[Column], amount: Column, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows that come earlier in their group's ``order``.

    With an amount of 1 this is the row's position from 0. The order must be total within a group for
    repeatable results. Null group values form a group of their own.
    """
    ranged = df.withColumn("_amount", amount.cast("bigint")).repartitionByRange(*[F.col(g) for g in group], *order)
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    before = lambda window: F.coalesce(F.sum("_amount").over(window.rowsBetween(*EARLIER)), F.lit(0))
    sums = ranged.groupBy(*group, "_range").agg(F.sum("_amount").alias("_amount"))
    sums = sums.select(*[F.col(g).alias(f"_of_{g}") for g in group], F.col("_range").alias("_of_range"), before(Window.partitionBy(*group).orderBy("_range")).alias("_offset"))
    within = ranged.withColumn("_within", before(Window.partitionBy(*group, "_range").orderBy(*order)))
    same = F.col("_range") == F.col("_of_range")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return within.join(sums, same).select(*df.columns, (F.col("_offset") + F.col("_within")).alias(name))


def many_valued(df: DataFrame, col: str) -> bool:
    """Whether nearly every row may hold a value of its own: true for fractions, not for whole numbers such as daily sales."""
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], by: list[str] | None = None) -> DataFrame:
    """``([by...], column_name, count, quantiles)``: exact quantiles, interpolated linearly between neighbours.

    ``quantiles`` is an array in the order of ``probs``. Nulls and NaN are left out, and so are columns
    or groups without any value. Equal values are counted before the shuffle. Memory does not grow with the
    number of distinct values; where that number is known to be small, Spark's own ``percentile`` is quicker.
    """
    by = by or []
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c), df.schema[c].dataType).cast("double").alias("value")) for c in cols])
    group = [*by, "column_name"]
    counts = df.select(*by, F.inline(entries)).where(F.col("value").isNotNull()).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = stored(running_total(counts, group, [F.asc("value")], F.col("n")), "quantiles")
    totals = ranked.groupBy(*group).agg(F.sum("n").alias("count"))
    same = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    ranked = ranked.join(totals.select(*[F.col(g).alias(f"_of_{g}") for g in group], "count"), same)

    def value_at(place: Column) -> Column:
        """The value with this place among all sorted values of the group."""
        return F.min(F.when(F.col("before") + F.col("n") > place, F.col("value")))

    found = []
    for prob in probs:
        place = (F.col("count") - 1) * F.lit(float(prob))
        found += [value_at(F.floor(place)), value_at(F.ceil(place))]
    picked = ranked.groupBy(*group, "count").agg(*[value.alias(f"_q{i}") for i, value in enumerate(found)])
    quantiles = []
    for i, prob in enumerate(probs):
        low, high, place = F.col(f"_q{2 * i}"), F.col(f"_q{2 * i + 1}"), (F.col("count") - 1) * F.lit(float(prob))
        share = place - F.floor(place)
        quantiles.append(F.when(low == high, low).otherwise(low * (1 - share) + high * share))
    return picked.select(*group, "count", F.array(*quantiles).alias("quantiles"))
