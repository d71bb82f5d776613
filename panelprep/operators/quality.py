"""Validation: business rules, key agreement between tables and expected schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelprep.operators.profile import union_all


def rule_broken(rule: Column) -> Column:
    """A rule that evaluates to NULL is broken: a missing value is "not equal to 0"."""
    return ~F.coalesce(rule, F.lit(False))


def rule_violations(df: DataFrame, when: Column, rules: dict[str, Column], count_name: str = "n_rows") -> DataFrame:
    """Among rows meeting ``when``, count them and the rows breaking each rule. One row."""
    return df.where(when).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.count_if(rule_broken(r)).cast("bigint").alias(name) for name, r in rules.items()],
    )


def violating_rows(df: DataFrame, when: Column, rules: dict[str, Column]) -> DataFrame:
    """The rows meeting ``when`` that break at least one rule, with one boolean flag per rule."""
    flagged = df.where(when).select("*", *[rule_broken(r).alias(name) for name, r in rules.items()])
    any_broken = F.lit(False)
    for name in rules:
        any_broken = any_broken | F.col(name)
    return flagged.where(any_broken)


def key_presence(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per distinct non-null key over all tables, with a boolean ``in_<table>`` each.

    The keys of every table are tagged, unioned and grouped once; distinct keys collapse on the
    map side, so the shuffle carries at most one row per key and table from each task.
    """
    tagged = union_all(
        [df.select(F.col(key).alias("key"), F.lit(name).alias("table_name")).where(F.col("key").isNotNull())
         for name, df in tables.items()]
    )
    return tagged.groupBy("key").agg(
        *[F.max(F.col("table_name") == name).alias(f"in_{name}") for name in tables]
    )


def key_sets_equal(tables: dict[str, DataFrame], key: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(table_a, table_b, only_a, only_b, equal)`` for each pair of tables."""
    presence = key_presence(tables, key)
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ia, ib = F.col(f"in_{a}"), F.col(f"in_{b}")
        aggs += [F.count_if(ia & ~ib).alias(f"a{i}"), F.count_if(ib & ~ia).alias(f"b{i}")]
    counts = presence.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("table_a"),
            F.lit(b).alias("table_b"),
            F.col(f"a{i}").cast("bigint").alias("only_a"),
            F.col(f"b{i}").cast("bigint").alias("only_b"),
            ((F.col(f"a{i}") == 0) & (F.col(f"b{i}") == 0)).alias("equal"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return counts.select(F.inline(F.array(*rows)))


def key_set_difference(tables: dict[str, DataFrame], key: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(table_a, table_b, <key>)``: keys of table_a that table_b lacks, for each pair."""
    presence = key_presence(tables, key)
    tags = F.array(
        *[
            F.when(F.col(f"in_{a}") & ~F.col(f"in_{b}"), F.struct(F.lit(a).alias("table_a"), F.lit(b).alias("table_b")))
            for a, b in pairs
        ]
    )
    return (
        presence.select("key", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("pair"))
        .select("pair.table_a", "pair.table_b", F.col("key").alias(key))
    )


def schema_check(spark: SparkSession, tables: dict[str, DataFrame], expected: dict[str, StructType]) -> DataFrame:
    """``(table_name, column_name, expected_type, actual_type, ok)`` over expected and actual columns.

    Schemas are metadata: this reads no data, only the tables' declared types.
    """
    rows = []
    for name in sorted(set(tables) | set(expected)):
        want = {f.name: f.dataType.simpleString() for f in expected[name].fields} if name in expected else {}
        have = {f.name: f.dataType.simpleString() for f in tables[name].schema.fields} if name in tables else {}
        for col in list(want) + [c for c in have if c not in want]:
            e, a = want.get(col), have.get(col)
            rows.append((name, col, e, a, e is not None and e == a))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, actual_type string, ok boolean"
    )
