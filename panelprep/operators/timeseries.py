"""Time-series checks on daily panels: spans, continuity, gaps, rolling means, gap-free panels.

Per-entity work first collapses the rows to distinct (entity, date) pairs with a map-side partial
aggregate, so an entity whose rows are re-sent many times (a third of the table, say) shuffles at
most one row per day and task. Windows then run per entity over at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelprep.operators.profile import union_all


def date_span(tables: dict[str, DataFrame], date_col: str) -> DataFrame:
    """``(table_name, first_date, last_date, n_dates)``; an empty table gives NULLs and 0."""
    return union_all(
        [
            df.agg(
                F.min(date_col).alias("first_date"),
                F.max(date_col).alias("last_date"),
                F.count_distinct(F.col(date_col)).alias("n_dates"),
            ).select(F.lit(name).alias("table_name"), "first_date", "last_date", "n_dates")
            for name, df in tables.items()
        ]
    )


def key_dates(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Distinct non-null (key, date) pairs."""
    return (
        df.where(F.col(key).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(key, date_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def date_continuity(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Per key: start_date, end_date, actual_days, expected_days, missing_days.

    Each key is measured against its own first and last date; repeated rows count once.
    """
    return (
        key_dates(df, key, date_col)
        .groupBy(key)
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            F.count(F.lit(1)).alias("actual_days"),
        )
        .select(
            key,
            "start_date",
            "end_date",
            "actual_days",
            (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("expected_days"),
        )
        .withColumn("missing_days", F.col("expected_days") - F.col("actual_days"))
    )


def missing_dates(df: DataFrame, key: str, date_col: str, name: str = "missing_date") -> DataFrame:
    """``(key, missing_date)``: every day absent between a key's own first and last date.

    The next present date comes from ``lead`` over the key's distinct dates; only steps longer
    than one day expand, so the output is as large as the gaps, not as the calendar.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    steps = key_dates(df, key, date_col).select(key, date_col, F.lead(date_col).over(w).alias("_next"))
    gaps = steps.where(F.datediff("_next", date_col) > 1)
    return gaps.select(
        key, F.explode(F.sequence(F.date_add(date_col, 1), F.date_sub("_next", 1))).alias(name)
    )


def gap_distribution(continuity: DataFrame) -> DataFrame:
    """``(missing_days, number_of_stores)`` from ``date_continuity``, 0 included."""
    return continuity.groupBy("missing_days").agg(F.count(F.lit(1)).alias("number_of_stores"))


def gap_report(continuity: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first ``n`` keys with gaps in ascending key order (not the worst ``n``), with ``position``.

    A top-n: each task keeps its ``n`` smallest keys and only those meet in the final step.
    """
    cols = [key, "start_date", "end_date", "actual_days", "expected_days", "missing_days"]
    first = continuity.where(F.col("missing_days") > 0).orderBy(key).limit(n)
    w = Window.orderBy(key)
    return first.select(F.row_number().over(w).cast("int").alias("position"), *cols)


def gap_totals(continuity: DataFrame) -> DataFrame:
    """One row: stores_checked, stores_with_gaps, total_missing_days; zeros when empty."""
    return continuity.agg(
        F.count(F.lit(1)).alias("stores_checked"),
        F.count_if(F.col("missing_days") > 0).cast("bigint").alias("stores_with_gaps"),
        F.coalesce(F.sum("missing_days"), F.lit(0)).cast("bigint").alias("total_missing_days"),
    )


def rolling_mean(
    df: DataFrame,
    order_by: str,
    value: str,
    window: int = 7,
    partition_by: list[str] | None = None,
    name: str = "rolling_mean",
) -> DataFrame:
    """Trailing mean over ``window`` rows (not days); NULL unless all ``window`` rows hold a value.

    With ``partition_by`` the window restarts per group. Without it every row meets in one task,
    so apply it only to small inputs such as one row per day.
    """
    w = Window.orderBy(order_by)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(order_by)
    w = w.rowsBetween(-(window - 1), 0)
    v = F.col(value)
    return df.withColumn(name, F.when(F.count(v).over(w) == window, F.avg(v.cast("double")).over(w)))


def complete_panel(df: DataFrame, key: str, date_col: str, value_cols: list[str]) -> DataFrame:
    """One row per key and calendar day from the key's first to its last date.

    ``df`` holds at most one row per (key, date). Present days carry their values and
    ``is_missing`` false; absent days are inserted with NULL values and ``is_missing`` true.
    Each row expands to itself plus the absent days before its successor, so the gap-free panel
    needs one shuffle by key and no join back to the calendar.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    rows = df.where(F.col(key).isNotNull() & F.col(date_col).isNotNull()).select(
        key, date_col, *value_cols, F.lead(date_col).over(w).alias("_next")
    )
    last = F.coalesce(F.date_sub("_next", 1), F.col(date_col))
    expanded = rows.select(
        "*", F.posexplode(F.sequence(F.col(date_col), last)).alias("_i", "_day")
    )
    present = F.col("_i") == 0
    return expanded.select(
        key,
        F.col("_day").alias(date_col),
        (~present).alias("is_missing"),
        *[F.when(present, F.col(c)).alias(c) for c in value_cols],
    )
