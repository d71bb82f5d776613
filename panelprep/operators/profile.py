"""Profiling: shapes, columns, nulls, duplicates and summary statistics.

Multi-table operators take a ``dict`` of named DataFrames and return one table with a
``table_name`` column. Every profile scans each table once for all its columns and produces a
handful of rows; only partial aggregates cross the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import DoubleType, FloatType, NumericType, TimestampType

from panelprep.functions.columns import nan_to_null
from panelprep.operators.ranking import exact_quantiles, many_valued, running_total
from panelprep.session import stored


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn one wide aggregate row into one row per struct in ``rows``."""
    return df.select(F.inline(F.array(*rows)))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_cols)`` per table; an empty table gives 0 rows."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
            )
            for name, df in tables.items()
        ]
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, position, column_name, data_type, non_null)``; NaN counts as missing."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(~is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
        rows = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").cast("bigint").alias("non_null"),
            )
            for i, c in enumerate(df.columns)
        ]
        parts.append(_long_rows(counts, rows))
    return union_all(parts)


def null_counts(tables: dict[str, DataFrame], only_missing: bool = False) -> DataFrame:
    """``(table_name, column_name, null_count)``, zero counts included unless ``only_missing``."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
        rows = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").cast("bigint").alias("null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
        parts.append(_long_rows(counts, rows))
    out = union_all(parts)
    return out.where(F.col("null_count") > 0) if only_missing else out


def column_availability(df: DataFrame, col: str) -> DataFrame:
    """``(missing, total, missing_share)`` for one column."""
    return df.agg(
        F.count_if(is_missing(df, col)).cast("bigint").alias("missing"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("missing_share", F.try_divide(F.col("missing").cast("double"), F.col("total")))


def row_groups(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct rows (or key values) with their multiplicity ``n``; nulls compare equal.

    A group-by with map-side partial counts: repeated copies collapse before the shuffle, so a
    value repeated in a third of all rows costs one row per map task.
    """
    cols = cols or df.columns
    return df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("n"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their multiplicity ``n``; nulls compare equal.

    Rows are first counted by a 64-bit fingerprint, so a table without repeats shuffles 16 bytes a row.
    Only rows whose fingerprint repeats are then compared in full, which keeps the result exact.
    """
    mark = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    seen = df.groupBy(mark.alias("_mark")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_mark")
    return row_groups(df.join(stored(seen, "fingerprints"), mark == F.col("_mark"), "left_semi")).where(F.col("n") > 1)


def duplicate_count(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row ``duplicates``: rows minus distinct rows (or keys); 0 for an empty table."""
    groups = row_groups(df, cols) if cols else repeated_rows(df)
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, duplicate_rows)``: whole rows that repeat an earlier row."""
    return union_all(
        [
            duplicate_count(df).select(F.lit(name).alias("table_name"), F.col("duplicates").alias("duplicate_rows"))
            for name, df in tables.items()
        ]
    )


def duplicate_keys(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``(table_name, key_columns, duplicate_keys)``: rows that repeat an earlier row's key."""
    return union_all(
        [
            duplicate_count(df, keys).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.col("duplicates").alias("duplicate_keys"),
            )
            for name, (df, keys) in tables.items()
        ]
    )


def table_health(df: DataFrame, key: str) -> DataFrame:
    """One row: ``distinct_keys`` (distinct non-null keys), ``null_cells``, ``duplicate_rows``."""
    nulls_in_row = reduce(lambda a, b: a + b, [is_missing(df, c).cast("bigint") for c in df.columns])
    return df.agg(
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.coalesce(F.sum(nulls_in_row), F.lit(0)).cast("bigint").alias("null_cells"),
    ).withColumn("duplicate_rows", duplicate_count(df).scalar())


def column_measures(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, position, column_name, n_rows, n_nulls, n_distinct, total)`` for every column.

    ``total`` is the sum of a numeric column, NULL for other types and without values. Equal values of a
    column are counted before the shuffle; all measures follow from those counts.
    """
    parts = []
    for name, df in tables.items():
        numeric = [isinstance(f.dataType, NumericType) for f in df.schema]
        text = [F.unix_micros(c).cast("string") if isinstance(df.schema[c].dataType, TimestampType) else F.col(f"`{c}`").cast("string") for c in df.columns]
        cells = df.select(F.posexplode(F.array(*text)).alias("i", "value")).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
        amount = F.when(F.element_at(F.array(*[F.lit(x) for x in numeric]), F.col("i") + 1), F.col("value").try_cast("double"))
        found = cells.groupBy("i").agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"),
            F.count("value").alias("n_distinct"), F.sum(amount * F.col("n")).alias("total"),
        )
        listed = df.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(c) for c in df.columns])).alias("place", "column_name"))
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_nulls", "n_distinct")]
        parts.append(listed.join(found, F.col("place") == F.col("i"), "left").select(
            F.lit(name).alias("table_name"), (F.col("place") + 1).alias("position"), "column_name", *counts, "total"
        ))
    return union_all(parts)


def describe_numeric(df: DataFrame, cols: list[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """``(column_name, count, mean, std, min, q25, q50, q75, max)`` per column.

    Quantiles are exact and interpolated linearly (1, 2, 4, 10 gives 1.75, 3, 5.5); ``std`` is the
    sample deviation. NaN counts as missing. With ``approx`` the quartiles come from
    ``percentile_approx`` (rank error below ``1 / accuracy`` of the count), in one scan and less time.
    """
    ranged = [] if approx else [c for c in cols if many_valued(df, c)]
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c), df.schema[c].dataType).cast("double")
        q = (
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>")
            if approx
            else F.lit(None).cast("array<double>") if c in ranged
            else F.percentile(v, [0.25, 0.5, 0.75])
        )
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            (F.first(q) if c in ranged else q).alias(f"q{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    if ranged:
        found = exact_quantiles(df, ranged, [0.25, 0.5, 0.75]).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "quantiles")))).scalar()
        stats = stats.withColumns({f"q{i}": found.getItem(c) for i, c in enumerate(cols) if c in ranged})
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"),
            F.col(f"q{i}")[1].alias("q50"),
            F.col(f"q{i}")[2].alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _long_rows(stats, rows)


def long_values(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``(table_name, column_name, value)`` with every value as text, nulls kept."""
    parts = []
    for name, (df, cols) in tables.items():
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
        )
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(entries)))
    return union_all(parts)


def value_frequencies(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``(table_name, column_name, value, n_rows)`` including a NULL value row where nulls exist."""
    return (
        long_values(tables)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def describe_categorical(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``(table_name, column_name, count, n_unique, top, freq)`` per text column.

    ``top`` is the most frequent non-null value, ties going to the smallest in binary order.
    """
    freq = value_frequencies(tables)
    spark = freq.sparkSession
    present = spark.createDataFrame(
        [(name, c) for name, (_, cols) in tables.items() for c in cols], "table_name string, column_name string"
    )
    stats = (
        freq.where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n_rows").cast("bigint").alias("count"),
            F.count(F.lit(1)).cast("bigint").alias("n_unique"),
            F.min(F.struct((-F.col("n_rows")).alias("neg"), F.col("value").alias("value"))).alias("best"),
        )
    )
    return present.join(stats, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
        F.col("best.value").alias("top"),
        (-F.col("best.neg")).cast("bigint").alias("freq"),
    )


def value_counts(
    tables: dict[str, tuple[DataFrame, list[str]]], keep_null: set[tuple[str, str]] = frozenset()
) -> DataFrame:
    """``(table_name, column_name, value, n_rows, rank)``, most frequent first.

    Nulls are left out except for the (table, column) pairs in ``keep_null``, where they form one
    row with a NULL value. Ties rank by value, NULL last. Ranks are counted over sorted ranges, so a
    column may have any number of distinct values.
    """
    freq = value_frequencies(tables)
    keep = F.lit(False)
    for t, c in keep_null:
        keep = keep | ((F.col("table_name") == t) & (F.col("column_name") == c))
    freq = freq.where(F.col("value").isNotNull() | keep)
    order = [F.desc("n_rows"), F.asc_nulls_last("value")]
    ranked = running_total(freq, ["table_name", "column_name"], order, F.lit(1), "rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def value_shares(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``(table_name, column_name, value, share, share_4, percent)`` over non-null rows.

    ``share_4`` and ``percent`` round the share half to even at 4 digits (0.125 -> 0.12 percent
    style), as a notebook would display it.
    """
    freq = value_frequencies(tables).where(F.col("value").isNotNull())
    w = Window.partitionBy("table_name", "column_name")
    share = F.col("n_rows").cast("double") / F.sum("n_rows").over(w).cast("double")
    k = F.rint(F.col("share") * F.lit(10000.0))
    return (
        freq.withColumn("share", share)
        .select(
            "table_name",
            "column_name",
            "value",
            "share",
            (k / F.lit(10000.0)).alias("share_4"),
            (k / F.lit(100.0)).alias("percent"),
        )
    )


__all__ = [
    "column_availability",
    "column_measures",
    "column_profile",
    "describe_categorical",
    "describe_numeric",
    "duplicate_count",
    "duplicate_keys",
    "duplicate_rows",
    "long_values",
    "null_counts",
    "repeated_rows",
    "row_groups",
    "table_health",
    "table_shape",
    "union_all",
    "value_counts",
    "value_frequencies",
    "value_shares",
]


def null_audit(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, nulls_before, nulls_after, filled)`` for tables before and after cleaning."""
    b = null_counts(before).withColumnRenamed("null_count", "nulls_before")
    a = null_counts(after).withColumnRenamed("null_count", "nulls_after")
    return b.join(a, ["table_name", "column_name"]).withColumn("filled", F.col("nulls_before") - F.col("nulls_after"))


def key_counts(tables: dict[str, DataFrame], key: str, name: str = "n_keys") -> DataFrame:
    """``(table_name, <name>)``: distinct non-null values of ``key`` per table, as exact text."""
    return union_all(
        [
            df.agg(F.count_distinct(F.col(key)).alias(name)).select(F.lit(t).alias("table_name"), name)
            for t, df in tables.items()
        ]
    )


def rows_per_key(df: DataFrame, key: str, date_col: str, name: str = "n_rows") -> DataFrame:
    """``(key, <name>)``: rows with a non-null ``date_col`` per non-null key, repeats included."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(date_col).alias(name))


def count_completeness(per_key: DataFrame, count_col: str = "n_rows") -> DataFrame:
    """Describe per-key row counts and count the keys having as many rows as the largest one.

    One row: n_stores, mean, std, min, q25, q50, q75, max, stores_at_max. "Complete" only means
    "as many rows as the longest key", not a calendar check. The largest count is a scalar
    subquery, so everything is one aggregate over the per-key counts.
    """
    n = F.col(count_col).cast("double")
    per = per_key.select(n.alias("n"))
    largest = per.agg(F.max("n")).scalar()
    q = F.percentile("n", [0.25, 0.5, 0.75])
    return per.agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.avg("n").alias("mean"),
        F.stddev_samp("n").alias("std"),
        F.min("n").alias("min"),
        q[0].alias("q25"),
        q[1].alias("q50"),
        q[2].alias("q75"),
        F.max("n").alias("max"),
        F.count_if(F.col("n") == largest).cast("bigint").alias("stores_at_max"),
    )
