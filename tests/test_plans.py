"""Physical plans: no Python in the hot path, broadcast of the small store table, top-n previews."""

import importlib

import pytest

from panelprep.plans.sql import expected_names

MODULES = [importlib.import_module(f"panelprep.plans.{m}") for m in ("checks", "gaps", "explore", "prepare", "forecast")]
BATCH_JOBS = sorted(
    {name for m in MODULES for name in dir(m)
     if name in set(expected_names()) | {"explore_sales_report", "forecast_horizon_sales", "approx_box_stats",
                                           "approx_sales_quantiles", "approx_promo_medians", "approx_distance_fill",
                                           "check_inputs_report", "store_quality_scorecard"}
     and getattr(m, name).__module__ == m.__name__}
)


def _job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and fn.__module__ == m.__name__:
            return fn
    raise LookupError(name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in BATCH_JOBS if n not in ("export_sales_meta", "export_future_meta", "sample_history_rows")])
def test_no_python_udf(spark, small_dir, name):
    plan = _plan(_job(name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_attribute_join_broadcasts_small_store_table(spark, small_dir):
    from panelprep.plans.explore import with_attributes

    df = with_attributes(spark, small_dir, ["store_type"])
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final


def test_previews_plan_as_top_n(spark, small_dir):
    from panelprep.plans.explore import preview_rows
    from panelprep.plans.gaps import gap_report

    for df in (preview_rows(spark, small_dir), gap_report(spark, small_dir)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_filters_reach_the_scan(spark, small_dir):
    from panelprep.plans.checks import horizon_open_missing
    from panelprep.plans.explore import recent_store_history

    assert "PushedFilters: [IsNull(open)]" in _plan(horizon_open_missing(spark, small_dir))
    plan = _plan(recent_store_history(spark, small_dir))
    assert "EqualTo(store_id,store_1)" in plan
