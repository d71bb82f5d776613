"""Documents that hold benchmark passages, found by shared character q-grams.

Benchmark items are cut into overlapping windows. A region of a document within ``e`` edits of a window
of length n shares at least n + 1 - q (e + 1) of its q-grams on neighbouring diagonals (the q-gram
lemma). Shared q-grams are counted in overlapping diagonal bands, bands that reach the count are kept,
and a banded alignment settles them. Case, punctuation and white space don't count; edits are counted
in UTF-8 bytes. Items too short to allow edits are looked up as whole words, all at once, in a word automaton.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.spans import LOWER, letter_bytes, ragged, text_bytes, text_function

GRAM = 8
BAND = 8
TABLE_BITS = 22
#: Benchmark text searched in one scan of the documents; more takes further scans.
PART_BYTES = 32 << 20


def normalised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case with one space between runs, and the offsets of the texts."""
    data, offsets = text_bytes(texts)
    word = letter_bytes()
    word[48:58] = True
    clean = np.where(word, LOWER, 32).astype(np.uint8)[data]
    kept = clean != 32
    kept[1:] |= clean[:-1] != 32
    before = np.concatenate([[0], np.cumsum(kept)])
    return clean[kept], before[offsets]


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at every position as one integer."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(data) - GRAM + 1,), "<u8", np.ascontiguousarray(data), strides=(1,))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class Windows:
    """Benchmark windows, and their q-grams in ascending order with window and place."""

    items: np.ndarray
    letters: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    present: np.ndarray
    short: dict[str, list[int]]


def benchmark_windows(items: list[int], texts: list[str], length: int = 80, rate: float = 0.075, least: int = 40, shortest: int = 12) -> Windows:
    """Windows of ``length`` bytes at every half length, the last one flush with the end.

    Items of fewer than ``least`` bytes must occur exactly. Those of fewer than ``shortest`` are everyday phrases that
    any text may hold; they are not searched.
    """
    data, offsets = normalised(pa.array(texts, pa.large_string()))
    owner, start, size = [], [], []
    short: dict[str, list[int]] = {}
    for item, a, b in zip(items, offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= least:
            for at in sorted({*range(a, max(a + 1, b - length), length // 2), max(a, b - length)}):
                owner.append(item)
                start.append(at)
                size.append(min(length, b - at))
        elif b - a >= shortest:
            short.setdefault(f" {data[a:b].tobytes().decode('latin-1').strip()} ", []).append(item)
    lengths, start = np.array(size, np.int64), np.array(start, np.int64)
    letters = np.zeros((len(lengths), length), np.uint8)
    letters[np.arange(length) < lengths[:, None]] = data[ragged(start, lengths)]
    counts = lengths - GRAM + 1
    grams = _grams(data)[ragged(start, counts)] if len(lengths) else np.zeros(0, np.uint64)
    owners, places = np.repeat(np.arange(len(lengths)), counts), ragged(np.zeros_like(counts), counts)
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << TABLE_BITS, bool)
    present[_slots(grams)] = True
    return Windows(np.array(owner, np.int64), letters, lengths, (lengths * rate).astype(np.int64), grams[order], owners[order], places[order], present, short)


def _edits(windows: np.ndarray, lengths: np.ndarray, data: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
    """Least edits between each window and any region that begins within ``width`` places after ``start``, inside its text."""
    lanes = np.arange(width)
    cost = np.zeros((len(start), width), np.int32)
    best = np.where(lengths == 0, 0, 1 << 20)
    for row in range(windows.shape[1]):
        at = start[:, None] + row + lanes
        inside = (at >= low[:, None]) & (at < high[:, None])
        differs = ~inside | (data[np.clip(at, 0, len(data) - 1)] != windows[:, row, None])
        step = cost + differs
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - lanes, axis=1) + lanes
        best = np.where(lengths == row + 1, cost.min(1), best)
    return best


def matches(windows: Windows, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, item) pairs where a region of the text is within the edit budget of a window."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    data, offsets = normalised(texts)
    grams = _grams(data)
    if not len(grams) or not len(windows.grams):
        return none
    hits = np.flatnonzero(windows.present[_slots(grams)])
    first = np.searchsorted(windows.grams, grams[hits], "left")
    counts = np.searchsorted(windows.grams, grams[hits], "right") - first
    hits, first, counts = hits[counts > 0], first[counts > 0], counts[counts > 0]
    text = np.searchsorted(offsets, hits, "right") - 1
    kept = hits + GRAM <= offsets[text + 1]
    hits, first, counts = hits[kept], first[kept], counts[kept]
    found = []
    for part in np.array_split(np.arange(len(hits)), 1 + int(counts.sum()) // (1 << 23)):
        entry = ragged(first[part], counts[part])
        window = windows.owners[entry]
        band = (np.repeat(hits[part], counts[part]) - windows.places[entry] + len(windows.letters[0])) // BAND
        key = window * (len(data) // BAND + 64) + band
        found.append(np.unique(np.concatenate([key, key - 1]), return_counts=True))
    keys, back = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    shared = np.bincount(back, np.concatenate([c for _, c in found])) if len(keys) else np.zeros(0)
    span = len(data) // BAND + 64
    window, band = keys // span, keys % span
    need = windows.lengths + 1 - GRAM * (windows.budgets + 1)
    kept = shared >= np.maximum(1, need)[window]
    window, band = window[kept], band[kept]
    slack = int(windows.budgets.max())
    start = band * BAND - len(windows.letters[0])
    middle = np.clip(start + BAND + windows.lengths[window] // 2, 0, len(data) - 1)
    text = np.searchsorted(offsets, middle, "right") - 1
    pairs = []
    for lot in range(0, len(window), 4096):
        part = slice(lot, lot + 4096)
        own, where = window[part], text[part]
        edits = _edits(windows.letters[own], windows.lengths[own], data, start[part] - slack, offsets[where], offsets[where + 1], 2 * BAND + 2 * slack)
        good = edits <= windows.budgets[own]
        pairs.append(np.column_stack([where[good], windows.items[own[good]]]))
    pairs = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)
    return pairs[:, 0], pairs[:, 1]


def _short_matches(automaton: ahocorasick.Automaton, texts: pa.Array) -> list[tuple[int, int]]:
    """(text, item) pairs of short items that stand in a text as whole words."""
    data, offsets = normalised(texts)
    found = set()
    for text, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        for _, items in automaton.iter(f" {data[start:end].tobytes().decode('latin-1')} "):
            found.update((text, item) for item in items)
    return list(found)


def finder(windows: Windows):
    """Column function: text to the ascending ids of the benchmark items it holds a passage of; null counts as empty."""
    built = []

    def automaton() -> ahocorasick.Automaton:
        """Built where it is used: once for each task."""
        if not built:
            built.append(ahocorasick.Automaton())
            for words, items in windows.short.items():
                built[0].add_word(words, items)
            built[0].make_automaton()
        return built[0]

    def run(texts: pa.Array) -> pa.Array:
        text, items = matches(windows, texts)
        if windows.short and len(texts):
            pairs = np.array([*zip(text.tolist(), items.tolist()), *_short_matches(automaton(), texts)], np.int64).reshape(-1, 2)
            text, items = np.unique(pairs, axis=0).T
        return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), pa.array(items))

    return text_function(run, "array<long>")


def benchmark_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text: str = "text", **options):
    """Column expression over ``docs[text_col]`` with the benchmark items found in each text.

    ``options`` are those of :func:`benchmark_windows`, such as the edit rate and the shortest item.

    The benchmark is read in parts of bounded size; each part is one more scan of the texts. Items
    without id or text are skipped.
    """
    usable = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text).isNotNull())
    size = usable.agg(F.coalesce(F.sum(F.octet_length(item_text)), F.lit(0))).first()[0]
    parts = 1 + size // PART_BYTES
    found = []
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64(item_col, item_text), F.lit(parts)) == part).select(item_col, item_text).collect()
        rows.sort(key=tuple)
        found.append(finder(benchmark_windows([row[0] for row in rows], [row[1] for row in rows], **options))(docs[text_col]))
    return found[0] if parts == 1 else F.array_sort(F.array_distinct(F.flatten(F.array(*found))))
