"""How far the sources of each language differ in their words, and by which words.

Every group (a language and a source) gives each term a rate per thousand million, smoothed by one
occurrence: ``1 + floor(10**9 * (count + 1) / (N + terms))``, with N the group's occurrences of all terms.
The divergence of rate p from rate q is ``floor((p - q)**2 / q)``; all arithmetic is on whole numbers.

The terms of a language are dealt to segments of bounded size. In a segment every group is a binary tree
over the terms, with its counts as leaves. Subtrees with equal counts are one node, whichever groups
they stand in. Two trees are walked together from the top; each pair of nodes is followed once, with the
number of places it stands for, so the divergence is worked out once for each pair of different counts.
The sums of the segments add up in Spark.
"""

from __future__ import annotations

from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelprep.llm.spans import letter_bytes, text_function, word_runs
from panelprep.llm.tables import saved

SEGMENT_TERMS = 4096
NO_TERM = -1

# DuckDB statement of the audit over a view named documents.
SOURCE_DIVERGENCE_SQL = resources.files(__package__).joinpath("source_divergence.sql").read_text()


def term_counts(texts: pa.Array) -> pa.Array:
    """Distinct terms of each text and how often each occurs."""
    owner, codes, names = word_runs(texts, letter_bytes())
    keys, counts = np.unique(owner * max(1, len(names)) + codes, return_counts=True)
    owner, codes = np.divmod(keys, max(1, len(names)))
    terms = names.take(pa.array(codes)).cast(pa.large_string()).cast(pa.string())
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([terms, pa.array(counts)], ["term", "n"]))


def rate(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / total)`` by long division, so that no product passes 64 bits."""
    whole, rest = np.divmod(count + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """One tree over the columns for each row; equal subtrees have one number.

    Returns the count of each leaf, the two children of each node by level from below, and each row's root.
    The number of columns must be a power of two.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        size = int(nodes.max()) + 1
        both = nodes[:, ::2] * size + nodes[:, 1::2]
        known, nodes = np.unique(both, return_inverse=True)
        nodes = nodes.reshape(both.shape)
        levels.append(np.divmod(known, size))
    return leaves, levels, nodes[:, 0]


def leaf_pairs(levels: list[tuple[np.ndarray, np.ndarray]], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Walk the trees with roots ``a[i]`` and ``b[i]`` together.

    Returns (i, leaf of a, leaf of b, number of columns where they meet), by ascending i.
    """
    pair, times = np.arange(len(a)), np.ones(len(a), np.int64)
    for left, right in reversed(levels):
        size = int(max(left.max(), right.max())) + 1
        a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
        pair, times = np.concatenate([pair, pair]), np.concatenate([times, times])
        key = (pair * size + a) * size + b
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        times, order = np.add.reduceat(times[order], first), order[first]
        pair, a, b = pair[order], a[order], b[order]
    return pair, a, b, times


def _compare_segment(top: int):
    """Arrow function over one segment of a language: its (term, source, n) rows and all groups (source, n_all, n_terms)."""

    def compare(rows: pa.Table, groups: pa.Table) -> pa.Table:
        names = groups["source"].combine_chunks()
        totals = groups["n_all"].to_numpy() + groups["n_terms"].to_numpy()
        spelled = rows["term"].combine_chunks().dictionary_encode()
        source = pc.index_in(rows["source"].combine_chunks(), names).to_numpy(zero_copy_only=False).astype(np.int64)
        term, n = spelled.indices.to_numpy(zero_copy_only=False).astype(np.int64), rows["n"].to_numpy()
        counts = np.zeros((len(names), len(spelled.dictionary)), np.int64)
        counts[source, term] = n
        overall = counts.sum(axis=0)
        frequent_first = np.argsort(-overall, kind="stable")
        padded = np.full((len(names), 1 << max(0, len(overall) - 1).bit_length()), NO_TERM)
        padded[:, : len(overall)] = counts[:, frequent_first]
        leaves, levels, roots = shared_trees(padded)

        found = []
        for one in range(len(names) - 1):
            others = np.arange(one + 1, len(names))
            pair, a, b, times = leaf_pairs(levels, np.full(len(others), roots[one]), roots[others])
            times = times * (leaves[a] != NO_TERM)
            p, q = rate(leaves[a], max(1, totals[one])), rate(leaves[b], np.maximum(1, totals[others[pair]]))
            p, q = np.maximum(p, 1), np.maximum(q, 1)
            first = np.flatnonzero(np.append(True, np.diff(pair) != 0))
            here = np.full(len(others), one)
            found += [(here, others, np.add.reduceat(times * divergence(p, q), first))]
            found += [(others, here, np.add.reduceat(times * divergence(q, p), first))]
        left, right, value = (np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        pairs = pa.table({"source": names.take(pa.array(left)), "part": pa.repeat("pair", len(left)), "item": names.take(pa.array(right)), "value": value})

        everything = groups["n_all"].to_numpy().sum() + groups["n_terms"].to_numpy()[0]
        p, q = rate(n, totals[source]), rate(overall[term], everything)
        above = np.flatnonzero((n > 0) & (p > q))
        marked = pa.table({"source": names.take(pa.array(source[above])), "part": pa.repeat("term", len(above)), "item": rows["term"].combine_chunks().take(pa.array(above)), "value": divergence(p, q)[above]})
        marked = marked.sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
        owner = marked["source"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        return pa.concat_tables([pairs, marked.filter(pa.array(place < top))])

    def with_language(key, rows: pa.Table, groups: pa.Table) -> pa.Table:
        found = compare(rows, groups)
        return found.add_column(0, "lang", pa.repeat(key[0].cast(pa.string()), len(found)))

    return with_language


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Compare all sources of each language by their terms: (lang, source, part, item, value, rank).

    Terms are words of letters and non-ASCII characters with A-Z in lower case; a language keeps those found in
    ``least_documents`` of its documents. Part ``pair`` holds the divergence from each other source of the
    language, part ``term`` the ``top`` terms that the source uses more than its language does, both with the
    largest value first and equal values by name.

    ``docs`` has lang, source and text; null counts as empty in each, and an empty language or source is a group
    like any other. Other columns are ignored. Repeated rows count each time. A group without terms is compared
    with zero counts; a language without terms gives 0 for all pairs. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")), "text")
    terms = docs.select("lang", "source", F.explode(text_function(term_counts, "array<struct<term: string, n: long>>")("text")).alias("found"))
    counts = terms.select("lang", "source", "found.*").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("documents"))
    same_term = Window.partitionBy("lang", "term")
    kept = counts.withColumns(
        {"documents": F.sum("documents").over(same_term), "first": F.row_number().over(same_term.orderBy("source")) == 1}
    ).where(F.col("documents") >= least_documents)
    kept = saved(kept.select("lang", "source", "term", "n", "first"), "terms")

    sizes = kept.groupBy("lang").agg(F.count_if("first").alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n_all")), ["lang", "source"], "left")
    groups = saved(groups.join(sizes, "lang", "left").na.fill(0), "groups")
    segments = F.greatest(F.lit(1), groups.select(F.ceil(F.max("n_terms") / SEGMENT_TERMS)).scalar()).cast("int")
    dealt = kept.select("lang", F.pmod(F.xxhash64("term"), segments).cast("int").alias("segment"), "source", "term", "n")
    everywhere = groups.withColumn("segment", F.explode(F.sequence(F.lit(0), segments - 1)))
    compared = (
        dealt.groupBy("lang", "segment").cogroup(everywhere.groupBy("lang", "segment"))
        .applyInArrow(_compare_segment(top), "lang string, source string, part string, item string, value long")
    )
    compared = saved(compared, "compared")
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).union(compared.where("part = 'term'").withColumn("rank", ranked).where(F.col("rank") <= top))
