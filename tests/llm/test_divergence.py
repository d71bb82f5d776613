"""Source divergence against the DuckDB statement of it, and shared trees against plain counting."""

import os
from collections import Counter

import duckdb
import numpy as np
import pytest

from panelprep.llm.divergence import SOURCE_DIVERGENCE_SQL, leaf_pairs, rate, shared_trees, source_divergence

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def expected(rows):
    connection = duckdb.connect()
    connection.register("documents", rows)
    return sorted(connection.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def result(frame):
    assert frame.columns == COLUMNS
    return sorted(tuple(row) for row in frame.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_statement(spark, small_dir, folder):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), folder, "documents.parquet"))
    assert result(source_divergence(docs)) == expected(docs.toArrow())


def test_odd_rows(spark):
    """Nulls, texts without terms, repeated rows, ties, one very long text and columns with clashing names."""
    texts = [("en", "a", "the cat the dog"), ("en", "a", "The CAT"), ("en", "b", "the cat"), ("en", "b", "dog dog"), ("en", None, "dog cat"), (None, None, None)]
    texts += [("en", "c", "12 ..."), ("en", "a", "the cat the dog"), ("xx", "a", "alone"), ("xx", "b", None), ("en", "d", "the é cat é " * 50_000), ("en", "b", "é"), ("en", "", "é")]
    docs = spark.createDataFrame([(*row, i, i, "x") for i, row in enumerate(texts)], "lang string, source string, text string, n long, segment long, term string")
    found = result(source_divergence(docs))
    assert found == expected(docs.toArrow())
    assert ("xx", "a", "pair", "b", 0, 1) in found


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shared_trees_meet_every_column_once():
    rng = np.random.default_rng(5)
    counts = np.where(rng.random((6, 64)) < 0.4, rng.integers(0, 4, (6, 64)), 0)
    counts[3] = counts[1]
    leaves, levels, roots = shared_trees(counts)
    assert roots[3] == roots[1] and len(levels[-1][0]) == 5
    pair, a, b, times = leaf_pairs(levels, roots[[0, 1]], roots[[2, 3]])
    for i, (one, other) in enumerate([(0, 2), (1, 3)]):
        met = {(int(leaves[x]), int(leaves[y])): int(t) for p, x, y, t in zip(pair, a, b, times) if p == i}
        assert met == Counter(zip(counts[one].tolist(), counts[other].tolist()))


def test_rates_of_huge_counts():
    counts, total = [0, 5, 7 * 10**14, 9 * 10**14], 10**15 + 37
    assert rate(np.array(counts), np.full(4, total)).tolist() == [1 + 10**9 * (count + 1) // total for count in counts]
