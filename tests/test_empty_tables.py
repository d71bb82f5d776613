"""Every batch job runs on empty tables: zero counts or no rows, never an error."""

import importlib
import inspect

import pytest

from panelprep.sources.tables import SCHEMAS

MODULES = [importlib.import_module(f"panelprep.plans.{m}") for m in ("checks", "gaps", "explore", "prepare", "history", "forecast")]
JOBS = sorted(
    (m.__name__.rsplit(".", 1)[1], name)
    for m in MODULES
    for name, fn in vars(m).items()
    if inspect.isfunction(fn) and fn.__module__ == m.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    and all(p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:])
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("module,name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, module, name):
    fn = getattr(importlib.import_module(f"panelprep.plans.{module}"), name)
    rows = fn(spark, empty_dir).collect()
    if name in ("table_shapes",):
        assert all(r.n_rows == 0 for r in rows) and len(rows) == 4
    if name in ("gap_totals", "closed_store_violations", "store_meta_health"):
        assert len(rows) == 1 and all(v == 0 for v in rows[0])
    if name == "weekday_profile_all_days":
        assert [r.n_values for r in rows] == [0] * 7
    if name == "corr_matrix":
        assert len(rows) == 25 and all(r.corr is None for r in rows)
