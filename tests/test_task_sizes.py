"""How much of a large table meets in one task."""

from pyspark.sql import functions as F

from panelprep.operators.versions import latest_version
from panelprep.plans import modelling


def test_latest_version_sorts_only_after_rows_are_dealt_out(spark, capsys):
    days = spark.range(100).selectExpr("id % 7 AS store", "struct(id) AS loaded", "string(id) AS note")
    latest_version(days, ["store"], ["loaded"]).explain()
    plan = capsys.readouterr().out
    # the plan is printed from its last step to its first
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange hashpartitioning"):]


def test_feature_table_makes_more_tasks_for_more_history(spark, small_dir, monkeypatch):
    monkeypatch.setattr(modelling, "TASK_ROWS", 500)
    table = modelling.model_feature_table(spark, small_dir)
    sizes = [row["count"] for row in table.groupBy(F.input_file_name()).count().collect()]
    largest_store = table.groupBy("store_id").count().agg(F.max("count")).first()[0]
    assert len(sizes) > 4 and max(sizes) <= 4 * max(500, largest_store)


def test_known_features_sort_the_rows_twice(spark, small_dir, capsys):
    days = spark.read.parquet(f"{small_dir}/store_days.parquet").dropDuplicates(["store_id", "date"])
    modelling.with_known_features(days.repartition(3, "store_id")).sortWithinPartitions("store_id", "date").explain()
    plan = capsys.readouterr().out
    assert plan[: plan.index("Exchange")].count("Sort [") == 2
