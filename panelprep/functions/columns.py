"""Column expressions that carry the semantics analysts expect from a notebook table library.

Each helper returns a ``Column`` built from Spark SQL functions, so it stays inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Text that CSV deliveries use for a missing value, compared with exact case.
NULL_TOKENS = ["", "NA", "N/A", "null", "NaN", "None"]

# Full English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

_MICROS_PER_DAY = 86_400_000_000


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column, dtype: DataType | None = None) -> Column:
    """NaN in a floating column means missing: turn it into NULL so counts and means skip it."""
    col = as_col(c)
    if dtype is None or isinstance(dtype, (DoubleType, FloatType)):
        return F.nanvl(col.cast("double"), F.lit(None).cast("double"))
    return col


def pandas_round(c: str | Column, digits: int) -> Column:
    """Round the binary double half to even after scaling, so 0.125 gives 0.12 at two digits."""
    scale = float(10**digits)
    return F.rint(as_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over the rows where both inputs are non-null.

    NULL when fewer than two such rows exist or either input is constant on them, where
    ``F.corr`` would divide by zero.
    """
    x = as_col(a).cast("double")
    y = as_col(b).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def weekday_position(date: str | Column) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(as_col(date)) + F.lit(1)).cast("int")


def latest_first(version_cols: list[str | Column]) -> Column:
    """A struct whose maximum is the latest version: compared field by field, nulls lowest."""
    return F.struct(*[as_col(c) for c in version_cols])
