"""Cleaning: targeted fills, median fills, date parsing, category levels and value labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.functions.columns import WEEKDAYS, as_col, nan_to_null
from panelprep.operators.profile import long_values
from panelprep.operators.ranking import exact_quantiles, many_valued, running_total


def fill_where(df: DataFrame, col: str, value, where: Column) -> DataFrame:
    """Set ``col`` to ``value`` only where it is NULL and ``where`` holds; other nulls stay.

    Idempotent: a second application finds nothing left to fill.
    """
    c = F.col(col)
    filled = F.when(c.isNull() & F.coalesce(where, F.lit(False)), F.lit(value).cast(df.schema[col].dataType))
    return df.withColumn(col, filled.otherwise(c))


def fill_for_keys(df: DataFrame, col: str, value, key: str, keys: list[str]) -> DataFrame:
    """``fill_where`` for the rows whose ``key`` is one of ``keys`` (exact text)."""
    if not keys:
        return df
    return fill_where(df, col, value, F.col(key).isin(list(keys)))


def fill_median(df: DataFrame, col: str, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Fill NULL (and NaN) in ``col`` with the median of its known values over all rows.

    The exact median is the middle value, or the mean of the two middle values, so it may be
    fractional; the column is filled as a double. With ``approx`` the median comes from
    ``percentile_approx`` (rank error below ``1 / accuracy`` of the count), for tables too large
    for an exact one. With no known value, nulls stay null.

    The median is a scalar subquery: Spark computes it once and inlines the value, so the rows
    are neither joined nor shuffled.
    """
    v = nan_to_null(F.col(col), df.schema[col].dataType)
    stat = F.percentile_approx(v, 0.5, accuracy).cast("double") if approx else F.median(v)
    if many_valued(df, col) and not approx:
        fill = exact_quantiles(df, [col], [0.5]).agg(F.first("quantiles")[0]).scalar()
    else:
        fill = df.agg(stat).scalar()
    return df.withColumn(col, F.coalesce(v, fill))


def parse_dates(df: DataFrame, cols: list[str], fmt: str | None = None) -> DataFrame:
    """Text to date. A date column passes unchanged, so repeating it is harmless.

    Bad text is an error (under ANSI mode), not a silent NULL.
    """
    out = df
    for c in cols:
        if df.schema[c].dataType.simpleString() == "date":
            continue
        out = out.withColumn(c, F.to_date(F.col(c), fmt) if fmt else F.to_date(F.col(c)))
    return out


def with_weekday(df: DataFrame, date_col: str, name: str = "weekday") -> DataFrame:
    """Add the full English weekday name of ``date_col``."""
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return df.withColumn(name, F.element_at(names, F.weekday(F.col(date_col)) + 1))


def label_values(col: str | Column, labels: dict) -> Column:
    """A label per value (by value, not by position); unlisted values give NULL."""
    c = as_col(col)
    out = None
    for value, label in labels.items():
        out = (F.when(c == F.lit(value), F.lit(label)) if out is None else out.when(c == F.lit(value), F.lit(label)))
    return out if out is not None else F.lit(None).cast("string")


def category_levels(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``(table_name, column_name, level, code)``: sorted distinct non-null values and 0-based codes.

    Levels sort in binary text order, so 'store_10' precedes 'store_2'; values are not trimmed.
    Codes are counted over sorted ranges of the levels, so a column may have any number of them.
    """
    levels = (
        long_values(tables)
        .where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", F.col("value").alias("level"))
        .agg(F.lit(1).alias("_one"))
        .drop("_one")
    )
    codes = running_total(levels, ["table_name", "column_name"], [F.asc("level")], F.lit(1), "code")
    return codes.withColumn("code", F.col("code").cast("int"))


def as_category(df: DataFrame, cols: list[str]) -> DataFrame:
    """Categorical columns stay text: values are unchanged, levels come from ``category_levels``."""
    return df.select([F.col(c).cast("string").alias(c) if c in cols else F.col(c) for c in df.columns])


def project(df: DataFrame, cols: list[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Pick and order columns, optionally renaming some (``{old: new}``)."""
    out = df.select(*cols)
    return out.withColumnsRenamed(rename) if rename else out


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (NULL never equals), e.g. closed days or one store."""
    return df.where(F.col(col) == F.lit(value))


def rows_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL (or NaN for a floating column)."""
    c = F.col(col)
    if df.schema[col].dataType.simpleString() in ("double", "float"):
        return df.where(c.isNull() | F.isnan(c))
    return df.where(c.isNull())
