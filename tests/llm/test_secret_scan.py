"""Secrets against plain patterns, the tagger against listing all taggings. All credentials here are made up for the test."""

import itertools
import re

import numpy as np
import pytest

from panelprep.llm import secret_scan as scan

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
SENTENCES = ["The garden was quiet in the morning and the birds sat on the wall.", "Nous avons une petite maison à la mer, près de l'école.", "Der Zug kommt um 12 Uhr, sagte der Mann."]


def slow_patterns(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(scan.KINDS[kind], start, end) for start, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def field():
    return scan.train([sentence[:60] for sentence in SENTENCES] * 150, np.full(450, 4), rounds=150)


def secrets(docs, field, texts):
    rows = docs(texts).select("doc_id", scan.secret_finder(field)("text").alias("secrets")).orderBy("doc_id").collect()
    return [[tuple(secret) for secret in row.secrets] for row in rows]


def test_patterns(docs, field):
    texts = [
        None, "", "  ", 'é PassWord = "abc123/x"', "token=abc", "api_key:'a.b-c_d' APIKEY=qqqqqq", "toKen = ", "ſecret=abcdef toKen=abcdef",
        "AKIA" + "Q7" * 8, "AKIAAKIA" + "Q7" * 6, "AKIA" + "Q7" * 7, "é" * 9 + "0af" * 8 + "G", "0af" * 8 + "0", "0af" * 7, "secret=" + "0a" * 20, "secret=" + "0a" * 20,
        "token=token=abcdef", "password", "=abcdef", "x" * 300_000 + " token: 123456", "secret: AKIA" + "Z" * 16 + "b" * 30,
    ]
    for text, found in zip(texts, secrets(docs, field, texts), strict=True):
        assert [secret for secret in found if secret[0] != "tagged"] == slow_patterns(text or "")


def test_tagged_secrets(docs, field):
    rng = np.random.default_rng(77)
    texts, wanted = [], []
    for number in range(300):
        setting, start, end = scan.made_up_setting(rng, secret := number % 2 == 0)
        before = SENTENCES[number % 3] + " "
        texts.append(before + setting + " " + SENTENCES[number % 2])
        wanted.append((len(before) + start, len(before) + end) if secret else None)
    found = secrets(docs, field, texts)
    hit = [any(start < span[1] and end > span[0] for _, start, end in secret) for secret, span in zip(found, wanted) if span]
    false = [any(kind == "tagged" for kind, _, _ in secret) for secret, span in zip(found, wanted) if not span]
    assert np.mean(hit) > 0.85 and np.mean(false) < 0.1


def test_best_tags_equal_listing_all():
    rng = np.random.default_rng(3)
    for length in (1, 2, 5, 7):
        scores, steps = rng.normal(size=(length, 3)), rng.normal(size=(3, 3))
        steps[scan.OUTSIDE, scan.INSIDE] = scan.NEVER
        value = lambda tags: sum(steps[a, b] + scores[i, b] for i, (a, b) in enumerate(zip((0, *tags), tags)))
        padded = lambda tags: value(tags) + steps[tags[-1], 0]
        every = list(itertools.product(range(3), repeat=length))
        assert tuple(scan.decode(scores, steps, 3)[:length]) == max(every, key=padded)
        chances, pairs, total = scan.expected_tags(scores[None], steps)
        weights = np.exp([value(tags) for tags in every])
        assert total == pytest.approx(np.log(weights.sum()))
        assert chances[0, 0, 1] == pytest.approx(weights[[tags[0] == 1 for tags in every]].sum() / weights.sum())
        assert pairs.sum() == pytest.approx(length)


def test_blocks_agree_with_one_block():
    rng = np.random.default_rng(6)
    scores, steps = rng.normal(size=(1000, 3)), np.array([[0.5, -1, scan.NEVER], [-1, 0, 0.5], [-1, 0, 0.5]])
    assert (scan.decode(scores, steps, 16)[:1000] == scan.decode(scores, steps, 2000)[:1000]).all()


def test_learning_from_a_table(spark, docs):
    empty = docs(["a"]).limit(0)
    learned = scan.learn_secrets(docs([None, "", *SENTENCES * 3]), "doc_id")
    assert secrets(docs, learned, [SENTENCES[0]]) == [[]]
    assert empty.select(scan.secret_finder(learned)("text")).count() == 0
    assert scan.learn_secrets(empty, "doc_id").weights.any()
