"""Sampled segmentations: exact round trips, distinct draws, and frequencies against exact probabilities."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelprep.llm.pieces import Lattice, decoder, sample, sampler, vocabulary


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_round_trip(docs, model):
    texts = ["Some words here", None, "", "  a  b \n\tc ", "梦 語😀 é", "x" * 700, "a", "Some words here", "long text " * 4000]
    rows = docs(texts).select("text", sampler(model, 3)("text", "doc_id").alias("drawn"))
    rows = rows.select("text", F.size("drawn").alias("n"), F.explode("drawn").alias("one")).select("text", "n", "one.*", decoder(model)("one.ids").alias("back"))
    for row in rows.collect():
        assert row.back == (row.text or "") and 0 <= row.inclusion <= 1 and row.log_prob <= 1e-9 and (row.text or row.n == 1)


def test_sample_without_replacement(model):
    rows = sample(vocabulary(model), pa.array(["an over"] * 6000), np.arange(6000), 3)
    assert all(len({tuple(ids) for ids, _, _ in row}) == len(row) for row in rows)
    chance = {tuple(ids): np.exp(score) for row in rows for ids, score, _ in row}
    first = Counter(tuple(row[0][0]) for row in rows)
    weighted = Counter()
    for row in rows:
        for ids, score, inclusion in row:
            weighted[tuple(ids)] += np.exp(score) / inclusion / len(rows)
    for ids, _ in first.most_common(4):
        assert abs(first[ids] / len(rows) - chance[ids]) < 0.03 and abs(weighted[ids] - chance[ids]) < 0.03


def test_samples_depend_on_the_key_only(model):
    texts = pa.array(["one text to cut", "another one", "third text to cut"])
    ids = lambda rows: [[drawn[0].tolist() for drawn in row] for row in rows]
    whole = ids(sample(vocabulary(model), texts, np.array([5, 6, 7]), 2))
    assert whole[1:2] == ids(sample(vocabulary(model), texts.slice(1, 1), np.array([6]), 2))


def log_chances(vocab, text):
    """Log of the summed weights of all segmentations of a text, by a plain recursion from its end."""
    spelled = {spelling: vocab.log_prob[i] + 3.0 * len(spelling) for i, spelling in enumerate(vocab.spelling) if len(spelling) > 0 and i not in set(vocab.byte_ids)}
    data = text.encode()
    sums = [-np.inf] * len(data) + [0.0]
    for at in range(len(data) - 1, -1, -1):
        sums[at] = np.logaddexp.reduce([spelled[data[at:end]] + sums[end] for end in range(at + 1, min(len(data), at + 64) + 1) if data[at:end] in spelled])
    return spelled, sums


@pytest.mark.parametrize("text", ["internationalisation" * 40, "a" * 900, "one,two;three" * 60])
def test_long_runs_are_sampled_like_one_lattice(model, text):
    vocab = vocabulary(model)
    spelled, sums = log_chances(vocab, " " + text)
    (drawn,) = sample(vocab, pa.array([text]), np.array([3]), 3)
    assert len({tuple(ids) for ids, _, _ in drawn}) == 3
    for ids, score, _ in drawn:
        assert b"".join(vocab.spelling[i] for i in ids).decode() == " " + text
        assert score == pytest.approx(sum(spelled.get(vocab.spelling[i], np.nan) for i in ids) - sums[0], rel=1e-9)


def test_text_without_spaces(model):
    vocab = vocabulary(model)
    text = "".join(chr(0x4E00 + i * 37 % 20000) for i in range(30000)) + "日本語のテキスト" * 500
    (drawn,) = sample(vocab, pa.array([text]), np.array([8]), 2)
    assert all(b"".join(vocab.spelling[i] for i in ids).decode() == " " + text for ids, _, _ in drawn)


def test_a_lattice_moves_little_data(model):
    vocab = vocabulary(model)
    words = np.insert(np.random.default_rng(4).integers(97, 123, (20000, 8), np.uint8), 0, 32, axis=1)
    tracemalloc.start()
    try:
        lattice = Lattice(vocab, words.ravel(), np.arange(len(words) + 1) * 9)
        held, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 30 * len(lattice.piece) and most < 95 * len(lattice.piece)
