"""Every job that has an expected-result statement returns the same rows as DuckDB running it."""

import importlib

import pytest

from compare import assert_same_rows, duckdb_rows
from panelprep.plans.sql import expected_names

MODULES = [
    importlib.import_module(f"panelprep.{m}")
    for m in (
        "plans.checks", "plans.gaps", "plans.explore", "plans.prepare", "plans.history", "plans.trading", "plans.review", "plans.modelling",
        "streaming.daily_totals", "streaming.latest_history", "streaming.feed_load",
    )
]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and fn.__module__ == m.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", expected_names())
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, name):
    base_dir = request.getfixturevalue(which)
    df = job(name)(spark, base_dir)
    ref_cols, ref_rows = duckdb_rows(base_dir, name)
    assert_same_rows(df.columns, df.collect(), ref_cols, ref_rows)
