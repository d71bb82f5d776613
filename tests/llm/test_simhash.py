"""SimHash fingerprints and groups against brute force."""

import numpy as np
import pytest
import xxhash

from panelprep.llm import simhash
from panelprep.llm.components import components
from panelprep.llm.simhash import close_pairs, fingerprint, gray_rank, simhash_groups


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [word for word in words.split(" ") if word]
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "a b c", "É é x a b\x0bc d", "the cat " * 50 + "sat"])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == slow_fingerprint(text)


def near_codes(rng, centres, copies):
    codes = rng.integers(0, 2**64, centres, dtype=np.uint64)
    for _ in range(3):
        codes = np.concatenate([codes, codes[:copies] ^ (np.uint64(1) << rng.integers(0, 64, copies, dtype=np.uint64))])
    return np.unique(codes)


def test_index_finds_every_close_pair():
    codes = near_codes(np.random.default_rng(1), 700, 500)
    codes = codes[np.argsort(gray_rank(codes))]
    found = {pair for i, j in close_pairs(codes, 3) for pair in zip(i.tolist(), j.tolist())}
    far = np.bitwise_count(codes[:, None] ^ codes[None])
    assert found == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(far <= 3))) if i < j}


def test_gray_rank_inverts_the_gray_code():
    ranks = np.random.default_rng(2).integers(0, 2**64, 1000, dtype=np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


def test_groups(docs):
    base = "Invented words for this test go on and on until the text is long enough to hold many runs of three words " * 8
    texts = [None, "", "  ", base, base, base + "end", "quite another text", base.upper(), "x" * 100_000]
    found = {row.doc_id: row for row in simhash_groups(docs(texts)).collect()}
    codes = [slow_fingerprint(text or "") for text in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (codes[i] ^ codes[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{code:016x}" for code in codes]


def test_empty_table(docs):
    assert simhash_groups(docs(["a"]).limit(0)).count() == 0


def test_large_lots_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(4)
    flips = np.uint64(1) << rng.integers(0, 64, (3000, 4), dtype=np.uint64)
    codes = np.unique(np.concatenate([near_codes(rng, 200, 100), np.uint64(12345) ^ np.bitwise_xor.reduce(flips, axis=1)]))
    rows = spark.createDataFrame([(int(code),) * 2 for code in codes.view(np.int64)], "node long, code long")
    groups = lambda: {r.node: r.component for r in components(simhash.linked_codes(rows)).collect()}
    plain = groups()
    monkeypatch.setattr(simhash, "LOT_ROWS", 50)
    assert groups() == plain
    near = (np.bitwise_count(codes[:, None] ^ codes[None]) <= 3).sum(1) > 1
    assert set(plain) == set(codes[near].view(np.int64).tolist())
