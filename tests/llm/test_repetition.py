"""Periodic runs against a search that tries every start and period."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelprep.llm.repetition import CommonExtensions, find_runs, run_finder


def slow_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def slow_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 9)), max_size=5), max_size=4))
def test_runs_equal_a_plain_search(texts):
    texts = [[word for part, times in text for word in part * times] for text in texts]
    codes = np.array([word for text in texts for word in text], np.int64)
    found = find_runs(codes, np.array([len(text) for text in texts], np.int64))
    assert [tuple(row) for row in found.tolist()] == [(i, *run) for i, text in enumerate(texts) for run in slow_runs(text)]


def test_common_extensions():
    rng = np.random.default_rng(4)
    words = np.append(np.tile(rng.integers(0, 2, 40), 9), 7)
    a, b = rng.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    slow = [next(k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]) for i, j in zip(a, b)]
    assert CommonExtensions(words).lengths(a, b).tolist() == slow


def test_texts(docs):
    cycle = "round and round we go "
    texts = [
        None, "", " \t\n", "one", "x " * 12, "x " * 11, "start " + cycle * 4 + "end", cycle * 4, cycle * 4,
        "é è " * 20, "\x0bno" + " no" * 30 + " yes" * 30, "glued", "glued", "word " * 30_000, "x" * 200_000,
    ]
    rows = docs(texts).select("doc_id", "text", "found", run_finder()("text").alias("result")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").replace("\x0b", " ").replace("\t", " ").replace("\n", " ").split(" ")
        words = [word for word in words if word]
        runs = [(0, len(words), 1)] if row.doc_id == 13 else slow_runs(words)
        assert row.result.n_words == len(words)
        assert [tuple(run) for run in row.result.runs] == runs
        assert row.result.collapsed == slow_collapse(words, runs)


def test_empty_table(docs):
    assert docs(["a"]).limit(0).select(run_finder()("text")).count() == 0


@pytest.mark.parametrize("words", [20_000])
def test_many_periods_in_one_long_text(words):
    codes = np.zeros(words, np.int64)
    codes[words // 2] = 1
    assert find_runs(codes, np.array([words])).tolist() == [[0, 0, words // 2, 1], [0, words // 2 + 1, words - words // 2 - 1, 1]]
