"""Shard files against the tokenizer itself, and the wavelet matrix against plain arrays."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelprep.llm import token_store
from panelprep.llm.token_store import KnownWords, WaveletMatrix, encode, pack, token_digest, tokenizer, unpack


def test_matrix():
    ids = np.random.default_rng(5).integers(0, 40, 1000).astype(np.uint32)
    matrix, keys, ends, before = unpack(pack(ids, np.array([3, 9]), np.array([400, 1000]), 17))
    assert before == 17
    assert (matrix.ids() == ids).all() and keys.tolist() == [3, 9] and ends.tolist() == [400, 1000]
    assert [matrix.token(i) for i in range(0, 1000, 37)] == ids[::37].tolist()
    for token in (0, 7, 39, 40, 5000):
        assert matrix.places(token) == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 100, 613) == int((ids[100:613] == token).sum())


def test_documents(docs, tokenizer_dir):
    texts = ["One text, one text.", None, "", "  two\n  spaces 　 é ü ", "tab\t x  y   z\n\n", "<|endoftext|> it's 12 34", "one <|endoftext|> two", "a  <|endoftext|><|endoftext|>  b<|endoftext|>", "word " * 9000, "梦😀 a"]
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    found = {row.doc_id: row for row in token_digest(docs(texts), path).collect()}
    start, model = 0, Tokenizer.from_file(path)
    assert 50256 in model.encode("one <|endoftext|> two", add_special_tokens=False).ids
    for number, text in enumerate(texts):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[number]) == (number, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(docs, tokenizer_dir):
    assert token_digest(docs(["a"]).limit(0), os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0


def test_null_ids_and_many_shards(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_IDS", 50)
    rows = [(None, "first " * 9)] + [(i, f"text {i} " * (i % 7)) for i in range(200)] + [(5, "text 5 " * 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = sorted(token_digest(table, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == [None, *sorted(row[0] for row in rows[1:])]
    ends = [0, *np.cumsum([row.n_tokens for row in found]).tolist()]
    assert [row.start for row in found] == ends[:-1]


def test_words_are_forgotten_and_joined(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_store, "KNOWN_WORDS", 40)
    monkeypatch.setattr(token_store, "WORDS_AT_ONCE", 7)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    known, model, random = KnownWords(tokenizer(path)), Tokenizer.from_file(path), np.random.default_rng(3)
    parts = ["it's", "'s", " ", "  ", "\n", "12", "été", "×", "语言", "<|endoftext|>", "<|endo", "ftext|>", "don't", ".", "!?", " word", " Words", "x", "\t", " 'll"]
    for _ in range(60):
        texts = ["".join(random.choice(parts, random.integers(0, 30))) + f" new{random.integers(1000)}" for _ in range(4)]
        ids, ends = encode(known, pa.array(texts), 2)
        own = [[*model.encode(text, add_special_tokens=False).ids, 2] for text in texts]
        assert ids.tolist() == sum(own, []) and ends.tolist() == np.cumsum([len(one) for one in own]).tolist()


def test_known_words_take_little_memory(tokenizer_dir):
    known = KnownWords(tokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json")))
    letters = np.random.default_rng(1).integers(97, 123, (60000, 8), np.uint8)
    texts = pa.array([" ".join(row.tobytes().decode() for row in letters)])
    tracemalloc.start()
    try:
        encode(known, texts, 2)
        held = tracemalloc.get_traced_memory()[0] + known.words.nbytes
    finally:
        tracemalloc.stop()
    assert len(known.words) > 59000 and held / len(known.words) < 80
