"""Effects of promotions and school holidays against a direct least-squares fit; the tables that the review jobs write."""

import datetime as dt

import numpy as np
import pytest

from panelprep.operators.profile import row_groups
from panelprep.plans import review
from panelprep.plans.common import latest_store_days
from panelprep.session import job_path


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_effects_equal_a_direct_fit(spark, request, which):
    base_dir = request.getfixturevalue(which)
    found = {(r.store_type, r.driver): r for r in review.sales_driver_effects(spark, base_dir).collect()}
    rows = latest_store_days(review.store_days(spark, base_dir), None).where("open = 1 AND sales > 0 AND state_holiday = '0'").toPandas()
    types = review.store_meta(spark, base_dir).toPandas().groupby("store_id").store_type.min()
    rows["kind"] = rows.store_id.map(types)
    rows["cell"] = rows.store_id + rows.date.map(lambda d: str(d.weekday()))
    assert {kind for kind, _ in found} == set(rows.kind.dropna())
    for kind, part in rows.groupby("kind"):
        cells = np.unique(part.cell, return_inverse=True)[1]
        table = np.column_stack([part.promo, part.school_holiday, np.eye(cells.max() + 1)[cells]]).astype(float)
        fit = np.linalg.lstsq(table, np.log(part.sales.astype(float)), rcond=None)[0]
        for i, driver in enumerate(("promo", "school_holiday")):
            row = found[kind, driver]
            assert (row.n_days, row.n_on) == (len(part), part[driver].sum())
            assert row.coefficient is None or row.coefficient == pytest.approx(fit[i], rel=1e-6, abs=1e-9)
    assert any(row.coefficient for row in found.values())


def test_inferred_flags_are_the_only_change(spark, small_dir):
    flags = {(r.store_id, r.date, r.state_holiday): r.open for r in review.infer_horizon_open(spark, small_dir).collect()}
    before = review.horizon_days(spark, small_dir)
    after = spark.read.parquet(job_path(spark, "tables", "horizon_inferred", small_dir))
    expected = [tuple(flags[r.store_id, r.date, r.state_holiday] if c == "open" and r.open is None else r[c] for c in before.columns) for r in before.collect()]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in after.collect())


def test_repaired_history(spark, small_dir):
    review.repair_store_ids(spark, small_dir)
    repaired = spark.read.parquet(job_path(spark, "tables", "history_repaired", small_dir))
    assert row_groups(repaired, ["store_id", "date"]).where("n > 1").count() == 0
    assert isinstance(repaired.first().date, dt.date)
