"""Column expressions shared by the operators: null handling, rounding, correlation, calendar."""

from panelprep.functions.columns import (
    NULL_TOKENS,
    WEEKDAYS,
    as_col,
    latest_first,
    nan_to_null,
    pandas_round,
    pearson,
    utc_date,
    weekday_position,
)

__all__ = [
    "NULL_TOKENS",
    "WEEKDAYS",
    "as_col",
    "latest_first",
    "nan_to_null",
    "pandas_round",
    "pearson",
    "utc_date",
    "weekday_position",
]
