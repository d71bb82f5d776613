"""Correlation matrices against pandas, and the shape of their plan."""

import numpy as np
import pandas as pd
import pytest

from panelprep.operators.stats import corr_matrix

COLUMNS = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(12)
    frame = pd.DataFrame(rng.normal(size=(5000, 5)), columns=COLUMNS)
    frame["b"] = 1e9 + frame["a"] + 0.5 * frame["b"]
    frame["c"] = -3e7 - 1e-2 * frame["a"] * frame["d"]
    frame["e"] = 4.25
    frame["kind"] = np.where(np.arange(5000) % 3 == 0, "x", "y")
    return frame.mask(pd.DataFrame(rng.random(frame.shape) < 0.1, columns=frame.columns) & (frame.columns != "kind"))


def assert_equals_pandas(found, frame):
    """pandas gets centred values: on the raw ones its own error is near 1e-8."""
    expected = (frame[COLUMNS] - frame[COLUMNS].mean()).corr()
    assert len(found) == 25
    for row in found:
        wanted = expected.loc[row.col_a, row.col_b]
        assert row.corr is None if np.isnan(wanted) else row.corr == pytest.approx(wanted, abs=1e-12)


def test_large_values_with_a_small_spread(spark, values):
    rows = spark.createDataFrame(values.replace({np.nan: None}), "a double, b double, c double, d double, e double, kind string").repartition(7)
    assert_equals_pandas(corr_matrix(rows, COLUMNS).collect(), values)
    by_kind = corr_matrix(rows, COLUMNS, by=["kind"]).collect()
    for kind, part in values.groupby("kind"):
        assert_equals_pandas([row for row in by_kind if row.kind == kind], part)


def test_rows_are_not_multiplied(spark, values):
    rows = spark.createDataFrame(values[COLUMNS])
    result = corr_matrix(rows, COLUMNS)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Generate" not in plan[plan.rindex("HashAggregate"):]


def test_too_few_rows(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (None, 3.0), (4.0, None)], "a double, b double")
    found = {(r.col_a, r.col_b): r.corr for r in corr_matrix(rows, ["a", "b"]).collect()}
    assert found == {("a", "a"): 1.0, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}
