"""Laws that tie the jobs together, on the sf0.01 tables."""

from pyspark.sql import functions as F
from panelprep.plans import checks, explore, gaps, history
from panelprep.plans.common import store_days, store_meta


def test_duplicates_and_key_agreement(spark, medium_dir):
    rows = {r.table_name: r.duplicate_rows for r in checks.duplicate_rows(spark, medium_dir).collect()}
    keys = {r.table_name: r.duplicate_keys for r in checks.duplicate_keys(spark, medium_dir).collect()}
    for t in keys:
        assert rows[t] <= keys[t]
    diff = checks.key_set_difference(spark, medium_dir).groupBy("table_a", "table_b").count().collect()
    counts = {(r.table_a, r.table_b): r["count"] for r in diff}
    for r in checks.key_sets_equal(spark, medium_dir).collect():
        if (r.table_a, r.table_b) in counts:
            assert counts[(r.table_a, r.table_b)] == r.only_a
        assert r.equal == (r.only_a == 0 and r.only_b == 0)


def test_violations_gaps_and_versions_agree(spark, medium_dir):
    v = checks.closed_store_violations(spark, medium_dir).first()
    rows = checks.closed_violation_rows(spark, medium_dir)
    assert rows.where("sales_bad").count() == v.sales_violations
    assert rows.where("customers_bad").count() == v.customers_violations
    cont = gaps.date_continuity(spark, medium_dir)
    panel = gaps.complete_daily_panel(spark, medium_dir).groupBy("store_id").count()
    assert panel.join(cont, "store_id").where(F.col("count") != F.col("expected_days")).count() == 0
    assert gaps.missing_dates(spark, medium_dir).count() == cont.agg(F.sum("missing_days")).first()[0]
    latest = history.latest_history(spark, medium_dir)
    assert latest.agg(F.sum("n_versions")).first()[0] == store_days(spark, medium_dir).count()
    totals = explore.daily_totals(spark, medium_dir).agg(F.sum("n_rows"), F.sum("total_sales")).first()
    sd = store_days(spark, medium_dir).agg(F.count(F.lit(1)), F.sum("sales")).first()
    assert tuple(totals) == tuple(sd)


def test_merging_the_same_deliveries_again_changes_nothing(spark, small_dir, tmp_path):
    from panelprep.plans.common import feed_lines

    root = str(tmp_path / "history")
    first = history.merge_deliveries(spark, root, feed_lines(spark, small_dir), initial=store_days(spark, small_dir))
    expected = history.upsert_history(spark, small_dir)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    second = history.merge_deliveries(spark, root, feed_lines(spark, small_dir))
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    assert history.current_history(spark, root)[0] == 1
