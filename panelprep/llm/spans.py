"""Texts as byte spans: the Arrow side of the text operators.

An Arrow string column is one byte buffer plus offsets, so a whole batch can be scanned with NumPy
without making a Python string per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and the n + 1 offsets between them (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary array without nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The spans between ascending ``bounds`` as a binary array that shares the memory of ``data``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)],
    )


def ragged(starts: np.ndarray, lengths: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """Positions of all elements of the ranges ``start .. start + length``, range after range, as numbers of this kind."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=kind) + np.repeat((starts - before).astype(kind), lengths)


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Parts of about ``limit`` bytes, so that memory follows the slice and not the batch; a longer text stands alone."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def text_function(function, schema: str):
    """A column function that applies ``function(texts) -> Arrow array`` to slices of each batch."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(texts):
                yield function(part)

    return arrow_udf(run, schema)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_runs(texts: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all texts in order, with A-Z in lower case.

    ``is_word[byte]`` tells which bytes make up words. Returns for every word the number of its text
    and the number of its spelling, and the distinct spellings.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = is_word[data]
    change = np.zeros(len(data) + 1, bool)
    change[1:-1] = inside[1:] != inside[:-1]
    change[offsets] = True
    bounds = np.flatnonzero(change)
    if len(bounds) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.large_binary())
    spelled = span_strings(data, bounds).dictionary_encode()
    word = inside[bounds[:-1]]
    codes = spelled.indices.to_numpy(zero_copy_only=False)[word]
    owner = np.searchsorted(offsets, bounds[:-1][word], "right") - 1
    return owner, codes, spelled.dictionary


def letter_bytes() -> np.ndarray:
    """Bytes of words made of letters: a-z, A-Z and every byte of a non-ASCII character."""
    table = np.zeros(256, bool)
    table[65:91] = table[97:123] = table[128:] = True
    return table
