"""Range-wise positions and quantiles, and fingerprinted repeats, against pandas and plain counting."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelprep.operators.clean import fill_median
from panelprep.operators.profile import describe_numeric, duplicate_count, repeated_rows
from panelprep.operators.ranking import exact_quantiles, running_total
from panelprep.operators.stats import box_stats, effect_summary

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(21)
    frame = pd.DataFrame({"kind": rng.choice(["a", "b", None], 4000, p=[0.9, 0.08, 0.02]), "x": rng.lognormal(0, 40, 4000) * rng.choice([-1, 1], 4000), "y": rng.integers(0, 4, 4000).astype(float)})
    frame.loc[rng.random(4000) < 0.1, "x"] = np.nan
    frame.loc[frame.kind == "b", "y"] = np.nan
    return frame


def rows_of(spark, frame):
    return spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "kind string, x double, y double").repartition(9)


def test_quantiles_of_distinct_doubles(spark, values):
    found = {r.column_name: r for r in exact_quantiles(rows_of(spark, values), ["x", "y"], PROBS).collect()}
    for column in ("x", "y"):
        assert found[column]["count"] == values[column].count()
        assert found[column].quantiles == pytest.approx(values[column].quantile(PROBS).tolist(), rel=1e-12)


def test_quantiles_by_group(spark, values):
    found = {(r.kind, r.column_name): r.quantiles for r in exact_quantiles(rows_of(spark, values), ["x", "y"], PROBS, by=["kind"]).collect()}
    expected = {}
    for kind in ("a", "b", None):
        part = values[values.kind.isna() if kind is None else values.kind == kind]
        expected |= {(kind, c): part[c].quantile(PROBS).tolist() for c in ("x", "y") if part[c].count()}
    assert found.keys() == expected.keys() and ("b", "y") not in found
    assert all(found[key] == pytest.approx(expected[key], rel=1e-12) for key in found)
    assert exact_quantiles(rows_of(spark, values).limit(0), ["x"], PROBS).count() == 0


def test_running_total_over_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1009).alias("v")).repartition(8)
    found = sorted(map(tuple, running_total(rows, ["g"], [F.desc("v")], F.col("v")).collect()))
    frame = rows.toPandas().sort_values(["g", "v"], ascending=[True, False])
    frame["before"] = frame.groupby("g").v.cumsum() - frame.v
    assert found == sorted(map(tuple, frame.itertuples(index=False)))


def test_repeated_rows(spark):
    """Nulls in different columns have the same fingerprint, so these rows must be told apart in full."""
    rows = [(None, 1), (1, None), (1, None), (None, None), (2, 3), (2, 3), (2, 3), (3, 2)]
    frame = spark.createDataFrame(rows, "a int, b int")
    assert {(r.a, r.b): r.n for r in repeated_rows(frame).collect()} == {row: n for row, n in Counter(rows).items() if n > 1}
    assert duplicate_count(frame).first().duplicates == 3


def test_only_fingerprints_are_shuffled(spark):
    result = duplicate_count(spark.range(50_000).select("id", F.repeat(F.lit("long text "), 50).alias("text")))
    assert result.first().duplicates == 0
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_summaries_of_fractions(spark, values):
    """Description, effect, box plot and fill of a column of distinct doubles."""
    rows, x = rows_of(spark, values), values.x
    q1, median, q3 = x.quantile([0.25, 0.5, 0.75])
    summary = describe_numeric(rows, ["x", "y"]).where("column_name = 'x'").first()
    assert (summary["count"], summary.q25, summary.q50, summary.q75) == (x.count(), pytest.approx(q1), pytest.approx(median), pytest.approx(q3))
    by_kind = {r.kind: r.median_x for r in effect_summary(rows, ["kind"], "x").collect()}
    assert by_kind == pytest.approx(values.groupby("kind").x.median().to_dict())
    box = box_stats(rows, "x").first()
    assert (box.q1, box.n_low + box.n_high) == (pytest.approx(q1), ((x < q1 - 1.5 * (q3 - q1)) | (x > q3 + 1.5 * (q3 - q1))).sum())
    assert fill_median(rows, "x").where("isnan(x) or x is null").count() == 0
    assert box_stats(rows.limit(0), "x").first().q1 is None
