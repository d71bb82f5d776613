"""Forecast ranges on held-out days; store segments against many random starts and by their own centres."""

import numpy as np
import pytest

from panelprep.plans import modelling
from panelprep.plans.common import horizon_days, latest_store_days, store_days, store_meta


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_forecast_ranges(spark, request, which):
    base_dir = request.getfixturevalue(which)
    rows = modelling.sales_forecast_ranges(spark, base_dir).toPandas()
    assert not rows.duplicated(["dataset", "store_id", "date"]).any()
    assert (rows.dataset == "future").sum() == horizon_days(spark, base_dir).select("store_id", "date").distinct().count()
    assert ((rows.low >= 0) & (rows.low <= rows.mid) & (rows.mid <= rows.high)).all()
    assert (rows.high[rows.open == 0] == 0).all() and (rows.low[rows.open != 0] > 0).all()
    held = rows[(rows.dataset == "holdout") & (rows.open == 1) & rows.sales.notna()].astype({"sales": float})
    earlier = latest_store_days(store_days(spark, base_dir), None).where("open = 1").toPandas()
    earlier = earlier[earlier.date < rows.date[rows.dataset == "holdout"].min()]
    naive = held.store_id.map(earlier.groupby("store_id").sales.mean()).fillna(earlier.sales.mean())
    assert 0.7 <= ((held.low <= held.sales) & (held.sales <= held.high)).mean() <= 0.9
    assert (held.mid - held.sales).abs().mean() <= 0.9 * (naive - held.sales).abs().mean()


def test_forecast_without_history(spark, small_dir):
    days = modelling.planned_days(horizon_days(spark, small_dir))
    none = latest_store_days(store_days(spark, small_dir), None).where("false")
    rows = modelling.forecast_ranges(none, days, store_meta(spark, small_dir))
    assert rows.where("low = 0 AND mid = 0 AND high = 0").count() == days.count() > 0


def lowest_cost(points, k, starts=200):
    rng = np.random.default_rng(5)
    best = np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[near == i].mean(0) if (near == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(2).min(1).sum())
    return best


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_segments(spark, request, which):
    rows = modelling.store_segments(spark, request.getfixturevalue(which)).toPandas()
    points, segment = rows[modelling.PROFILE].to_numpy(), rows.segment.to_numpy()
    k = min(4, len(np.unique(points, axis=0)))
    assert sorted(set(segment)) == list(range(1, k + 1)) and rows.store_id.is_unique
    centres = np.array([points[segment == i + 1].mean(0) for i in range(k)])
    distance = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
    own = distance[np.arange(len(points)), segment - 1]
    assert np.allclose(own, rows.distance, atol=1e-9)
    assert (distance.min(1) >= own * 0.99 - 1e-12).all()
    assert (own**2).sum() <= 1.5 * lowest_cost(points, k) + 1e-12


def test_few_profiles_are_their_own_segments(spark):
    rows = [(f"store_{i}", *([1.0 + i % 3] * 8)) for i in range(7)]
    profiles = spark.createDataFrame(rows, ["store_id", *modelling.PROFILE])
    found = {r.store_id: (r.segment, r.distance) for r in modelling.segments(profiles, k=3).collect()}
    assert [found[f"store_{i}"][0] for i in range(7)] == [1, 2, 3, 1, 2, 3, 1]
    assert {distance for _, distance in found.values()} == {0.0}
    assert modelling.segments(profiles.where("false")).count() == 0
