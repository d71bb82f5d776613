"""Toxicity by nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all terms of the labelled examples: whole
words and word beginnings, so that inflected forms meet. A term weighs more the closer labels follow it.
The examples lie in an inverted index cut into blocks; the largest weights of each block bound what it
can add, and blocks that cannot reach the best ``k`` are skipped, which leaves the result exact.
Examples vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.spans import letter_bytes, ragged, text_function, word_runs
from panelprep.llm.tables import labelled_sample, saved

STEMS = (4, 5, 6)
BLOCK = 64
COMMON = 16
GROUP = 256
STEP = 8
MARGIN = 1e-5


def spellings(names: pa.Array) -> list[pa.Array]:
    """The terms of each distinct word: the word itself and its beginnings."""
    words = pc.utf8_lower(names.cast(pa.large_string()))
    length = pc.utf8_length(words)
    stems = [
        pc.if_else(pc.greater(length, size), pc.utf8_slice_codeunits(words, 0, size), pa.scalar(None, words.type))
        for size in STEMS
    ]
    return [words, *stems]


def _terms(texts: pa.Array) -> pa.Array:
    """Distinct terms of every text in order."""
    owner, codes, names = word_runs(texts, letter_bytes())
    found, count = [], max(1, len(names))
    seen = np.unique(owner * count + codes)
    owner, codes = seen // count, seen % count
    for terms in spellings(names):
        found.append(pa.table({"text": owner, "term": terms.take(pa.array(codes))}))
    table = pa.concat_tables(found).filter(pc.field("term").is_valid()).group_by(["text", "term"]).aggregate([])
    table = table.sort_by([("text", "ascending"), ("term", "ascending")])
    sizes = np.bincount(table["text"].to_numpy(), minlength=len(texts))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    values = table["term"].combine_chunks()
    return pa.ListArray.from_arrays(offsets, values.cast(pa.string()))


class Lists:
    """One list of (number, weight) for each key, in the order of the numbers."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray, weights: np.ndarray, size: int):
        order = np.lexsort((numbers, keys))
        self.numbers, self.weights = numbers[order].astype(np.int32), weights[order].astype(np.float32)
        self.starts = np.searchsorted(keys[order], np.arange(size + 1))

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers and weights in the lists of these keys, list after list, and the length of each list."""
        sizes = self.starts[keys + 1] - self.starts[keys]
        at = ragged(self.starts[keys], sizes)
        return self.numbers[at], self.weights[at], sizes


class Index:
    """TF-IDF vectors of labelled examples in blocks, with the largest weight of each common term in a block.

    Postings of rare terms are short and are added up whole. Terms that more than one in ``COMMON``
    examples hold are kept by example and read only in blocks that can reach the best ``k``: up to ``GROUP``
    texts are searched together, and ``STEP`` blocks at a time are multiplied with the texts that need them.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, toxic: np.ndarray, keys: np.ndarray, size: int):
        self.toxic, self.keys = toxic, keys
        self.blocks = -(-max(1, len(toxic)) // BLOCK)
        common = np.bincount(terms, minlength=size) * COMMON > len(toxic)
        self.place = np.where(common, np.cumsum(common) - 1, -1)
        self.width = int(common.sum())
        full = common[terms]
        self.common = Lists(rows[full], self.place[terms[full]], weights[full], self.blocks * BLOCK)
        self.rare = Lists(terms[~full], rows[~full], weights[~full], size)
        self.most = np.stack([self._table(np.array([block])).max(0) for block in range(self.blocks)])

    def _table(self, blocks: np.ndarray) -> np.ndarray:
        """Weights of the common terms in these blocks, one row for each example."""
        rows = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        numbers, held, sizes = self.common.of(rows)
        table = np.zeros(len(rows) * self.width, np.float32)
        table[np.repeat(np.arange(len(rows)) * self.width, sizes) + numbers] = held
        return table.reshape(len(rows), self.width)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the largest positive cosine, ties to the earlier example, and their cosines."""
        return next(self.nearest_to_each(np.array([0, len(terms)]), terms, weights, k))

    def nearest_to_each(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for many texts in order; a text's terms lie between its start and the next one."""
        for first in range(0, len(starts) - 1, GROUP):
            cuts = starts[first : first + GROUP + 1]
            own = slice(cuts[0], cuts[-1])
            yield from self._search(cuts - cuts[0], terms[own], weights[own], k)

    def _search(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        texts = len(starts) - 1
        sums = np.zeros((texts, self.blocks, BLOCK))
        for text in range(texts):
            own = slice(starts[text], starts[text + 1])
            rows, held, sizes = self.rare.of(terms[own])
            sums[text] = np.bincount(rows, held * np.repeat(weights[own], sizes), self.blocks * BLOCK).reshape(-1, BLOCK)
        place = self.place[terms]
        known = place >= 0
        full = np.zeros((texts, self.width), np.float32)
        full[np.repeat(np.arange(texts), np.diff(starts))[known], place[known]] = weights[known]

        # The k-th largest of what single blocks are known to hold can't exceed the k-th largest cosine.
        best = sums.max(2)
        bound = (best + full @ self.most.T) * (1 + MARGIN)
        scores = np.zeros(sums.shape, np.float32)
        least = 0.0
        order = np.argsort(-bound.sum(0), kind="stable")
        for first in range(0, self.blocks, STEP):
            blocks = order[first : first + STEP]
            if self.blocks >= k:
                least = np.partition(best, self.blocks - k, axis=1)[:, [self.blocks - k]]
            chosen = np.flatnonzero(((bound[:, blocks] > 0) & (bound[:, blocks] >= least)).any(1))
            if len(chosen):
                cells = np.ix_(chosen, blocks)
                products = full[chosen] @ self._table(blocks).T
                scores[cells] = sums[cells] + products.reshape(len(chosen), len(blocks), BLOCK)
                best[cells] = scores[cells].max(2)

        # Products of whole blocks round differently with the texts at hand, so the best are added up again one by one.
        for own, score, total in zip(full, scores.reshape(texts, -1), sums.reshape(texts, -1)):
            last = np.partition(score, -k)[-k] if k < len(score) else 0
            rows = np.flatnonzero((score > 0) & (score >= last * (1 - MARGIN)))
            numbers, held, sizes = self.common.of(rows)
            exact = total[rows] + np.bincount(np.repeat(np.arange(len(rows)), sizes), held * own[numbers], len(rows))
            order = np.lexsort((rows, -exact))[:k]
            yield rows[order], exact[order]


@dataclass
class Examples:
    """What scoring needs: all terms with their weights, the index, and the toxic share without any term."""

    terms: pa.Array
    strength: np.ndarray
    index: Index | None
    base: float


def _vectors(texts: pa.Array, terms: pa.Array, strength: np.ndarray):
    """Unit TF-IDF vectors as parallel arrays (text, term, weight), by text; texts without a term have no row."""
    owner, codes, names = word_runs(texts, letter_bytes())
    size = max(1, len(terms))
    found = []
    known = pc.index_in(pa.concat_arrays(spellings(names)), terms, skip_nulls=True).fill_null(-1).to_numpy(zero_copy_only=False)
    for spelled in known.reshape(1 + len(STEMS), len(names)):
        term = spelled[codes].astype(np.int64)
        found.append(owner[term >= 0] * size + term[term >= 0])
    cells, counts = np.unique(np.concatenate(found), return_counts=True)
    text, term = cells // size, cells % size
    weight = (1 + np.log(counts)) * strength[term] if len(cells) else np.zeros(0)
    norm = np.sqrt(np.bincount(text, weight**2, len(texts)))
    return text, term, weight / norm[text]


def _tie(part: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """One side of the log-likelihood ratio: n log(n / expected), 0 for n = 0."""
    return part * np.log(np.maximum(part, 1) / expected)


def learn_examples(docs: DataFrame, labels: DataFrame, key: str, text_col: str = "text", label_col: str = "toxic", rows: int = 6000) -> Examples:
    """Index at most ``rows`` labelled texts with all their terms; rows without text or label are left out.

    A term weighs its IDF times one plus the log-likelihood ratio between its toxic share and that of all
    documents: everyday words alone say little about toxicity, and rare ones still count. Documents with
    the same list of terms are copies and count once, so that a repeated text does not lend weight to all its words.
    """
    taken = labelled_sample(docs, labels, key, text_col, label_col, rows)
    taken = saved(taken.select("key", "text", F.col("label").cast("long").alias("toxic")), "examples")
    total, bad = taken.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not bad or bad == total:
        return Examples(pa.array([], pa.large_string()), np.zeros(0), None, bad / total if total else 0.0)
    words = taken.select(text_function(_terms, "array<string>")("text").alias("terms"), "toxic")
    words = saved(words.withColumn("copy", F.xxhash64("terms")).dropDuplicates(["copy", "toxic"]), "words")
    total, bad = words.agg(F.count("*"), F.sum("toxic")).first()
    share = bad / total
    counts = words.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"), F.sum("toxic").alias("hit"))
    counts = counts.toArrow().sort_by("term")
    terms = counts["term"].cast(pa.large_string()).combine_chunks()
    df, hit = counts["df"].to_numpy(), counts["hit"].to_numpy()
    strength = np.log(1 + total / df) * (1 + 2 * (_tie(hit, df * share) + _tie(df - hit, df * (1 - share))))

    def vectors(texts: pa.Array) -> pa.Array:
        text, term, weight = _vectors(texts, terms, strength)
        offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(term.astype(np.int32)), pa.array(weight.astype(np.float32))], names=["term", "weight"])
        return pa.ListArray.from_arrays(offsets, pairs)

    held = taken.select("key", "toxic", text_function(vectors, "array<struct<term:int,weight:float>>")("text").alias("v")).toArrow()
    sizes = pc.list_value_length(held["v"]).to_numpy()
    without = held["toxic"].to_numpy()[sizes == 0]
    base = (without.sum() + share) / (len(without) + 1)
    held, sizes = held.filter(pa.array(sizes > 0)), sizes[sizes > 0]
    if not len(sizes):
        return Examples(terms, strength, None, base)
    pairs = pc.list_flatten(held["v"]).combine_chunks()
    term, weight = (pairs.field(name).to_numpy() for name in ("term", "weight"))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first = term[np.lexsort((term, weight, owner))[np.cumsum(sizes) - 1]]
    keys, toxic = held["key"].to_numpy(), held["toxic"].to_numpy()
    # Examples with the same strongest term share blocks, which keeps the bounds of other blocks low.
    order = np.lexsort((toxic, keys, first))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Examples(terms, strength, Index(place[owner], term, weight, toxic[order], keys[order], len(terms)), base)


def scorer(examples: Examples, k: int = 15):
    """Column function: text to struct(score, evidence).

    ``score`` is the similarity-weighted toxic share of the ``k`` nearest examples, with the share among
    documents free of any known term as one more vote; null and empty texts get that share alone.
    ``evidence`` holds the keys of the three nearest examples, the nearest first.
    """

    def run(texts: pa.Array) -> pa.Array:
        scores = np.full(len(texts), examples.base)
        evidence = [[] for _ in range(len(texts))]
        if examples.index is not None and len(examples.terms):
            text, term, weight = _vectors(texts, examples.terms, examples.strength)
            rows, starts = np.unique(text, return_index=True)
            for row, (near, likeness) in zip(rows, examples.index.nearest_to_each(np.append(starts, len(text)), term, weight, k)):
                votes = likeness @ examples.index.toxic[near]
                scores[row] = (votes + examples.base * 0.25) / (likeness.sum() + 0.25)
                evidence[row] = examples.index.keys[near[:3]].tolist()
        return pa.StructArray.from_arrays(
            [pa.array(np.clip(scores, 0, 1)), pa.array(evidence, pa.list_(pa.int64()))], names=["score", "evidence"]
        )

    return text_function(run, "score double, evidence array<long>")
