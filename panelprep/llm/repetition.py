"""Periodic runs: stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal) that is
at least ``max(12, 2 * q)`` words long and can't be made longer. Every run of period ``q`` holds two
places of the grid 0, q, 2q, ... of its text, so all runs are found by extending equal words on the
grids of all periods, about n log n places in a text of n words.

How far two places agree is answered without comparing the words one by one. Only suffixes that start
at places of a difference cover are sorted: for any two places there is a shift of fewer than
``PERIOD`` words that takes both into the cover. The words up to there are compared, and the sorted
suffixes and a table of range minima tell the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelprep.llm.spans import ragged, span_strings, text_bytes, text_function

# Every number modulo 13 is the difference of two members.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
SHORTEST = 12
GRID_PLACES = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True


def _shifts() -> np.ndarray:
    """For two residues, the least shift that takes both into the cover."""
    member = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    return np.array([[np.argmax(member[a : a + PERIOD] & member[b : b + PERIOD]) for b in range(PERIOD)] for a in range(PERIOD)])


SHIFTS = _shifts()


def agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """Number of equal words from the places ``a`` and ``b`` on, at most ``most``, compared one by one."""
    length = np.zeros(len(a), np.int64)
    alive = np.flatnonzero(most > 0)
    while len(alive):
        reach = step * length[alive]
        alive = alive[words[a[alive] + reach] == words[b[alive] + reach]]
        length[alive] += 1
        alive = alive[length[alive] < most[alive]]
    return length


class CommonExtensions:
    """How many words agree from two places of a sequence on. The sequence must end in a value found nowhere else."""

    def __init__(self, words: np.ndarray):
        top = int(words.max()) + 1
        self.words = np.concatenate([words, np.arange(top, top + PERIOD)]).astype(np.int32)
        places = np.concatenate([np.arange(member, len(words), PERIOD) for member in COVER])
        blocks = self.words[places[:, None] + np.arange(PERIOD)]
        order = np.lexsort(blocks.T[::-1])
        ranks = np.zeros(len(places), np.int64)
        ranks[order[1:]] = np.cumsum((blocks[order[1:]] != blocks[order[:-1]]).any(axis=1))
        levels = [ranks]
        while ranks.max() + 1 < len(places):
            jump = 1 << (len(levels) - 1)
            after = np.zeros(len(places), np.int64)
            same_row = places[jump:] - places[:-jump] == jump * PERIOD
            after[:-jump][same_row] = ranks[jump:][same_row] + 1
            ranks = np.unique(ranks * (len(places) + 1) + after, return_inverse=True)[1]
            levels.append(ranks)
        self.rank = np.zeros(len(self.words), np.int64)
        self.rank[places] = ranks
        self.minima = self._range_minima(self._neighbours(places, levels))

    def _neighbours(self, places: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Number of equal words at the start of each sampled suffix and the next in sorted order."""
        order = np.argsort(levels[-1])
        a, b = order[:-1], order[1:]
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(levels))):
            jump = (levels[level][a] == levels[level][b]) * (1 << level)
            a, b, length = a + jump, b + jump, length + jump * PERIOD
        return length + agreeing(self.words, places[a], places[b], np.full(len(a), PERIOD))

    @staticmethod
    def _range_minima(lengths: np.ndarray) -> np.ndarray:
        """Row k holds the least of each 2 ** k lengths in a row."""
        rows = [lengths.astype(np.int32)]
        while 2 << (len(rows) - 1) <= len(lengths):
            half = 1 << (len(rows) - 1)
            row = rows[-1].copy()
            row[:-half] = np.minimum(row[:-half], row[half:])
            rows.append(row)
        return np.stack(rows)

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, the number of equal words from there on."""
        shift = SHIFTS[a % PERIOD, b % PERIOD]
        length = agreeing(self.words, a, b, shift)
        far = np.flatnonzero(length == shift)
        ranks = np.stack([self.rank[a[far] + shift[far]], self.rank[b[far] + shift[far]]])
        low, high = ranks.min(axis=0), ranks.max(axis=0)
        level = np.frexp(high - low)[1] - 1
        length[far] += np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])
        return length


def _grid_matches(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and period wherever a grid place may lie in a run.

    In a run of period q at least ``max(q, SHORTEST - q)`` words in a row equal the word q later.
    """
    least = (SHORTEST + 1) // 2
    halves = np.where(sizes >= SHORTEST, sizes // 2, 0)
    text, period = np.repeat(np.arange(len(sizes)), halves), ragged(np.ones(len(sizes), np.int64), halves)
    points = (sizes[text] - 1) // period
    lots = np.concatenate([[0], np.cumsum(points)])
    found, first = [], 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(lots, lots[first] + GRID_PLACES, "right")) - 1)
        part, counts = slice(first, last), points[first:last]
        step = np.repeat(period[part], counts)
        place = np.repeat(starts[text[part]], counts) + ragged(np.zeros(last - first, np.int64), counts) * step
        equal = np.flatnonzero(words[place] == words[place + step])
        place, step, owner = place[equal], step[equal], np.repeat(text[part], counts)[equal]
        most = np.full(len(place), least)
        near = agreeing(words, place, place + step, most) + agreeing(words, place - 1, place + step - 1, most, -1) >= least
        found.append((owner[near], place[near], step[near]))
        first = last
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows (text, start, length, period), in that order.

    ``codes`` holds the words of all texts as numbers, ``sizes`` the number of words of each text.
    """
    def fenced(codes, sizes):
        """The words with a number of its own before, between and after the texts, and where each text starts."""
        starts = np.cumsum(sizes) - sizes + np.arange(1, len(sizes) + 1)
        words = np.arange(len(codes) + len(sizes) + 1) + (codes.max() + 1 if len(codes) else 0)
        words[ragged(starts, sizes)] = codes
        return words, starts

    words, starts = fenced(codes, sizes)
    text, place, period = _grid_matches(words, starts, sizes)
    if not len(text):
        return np.zeros((0, 4), np.int64)
    chosen, near = np.unique(text, return_inverse=True)
    place = place - starts[text]
    words, starts = fenced(codes[ragged((np.cumsum(sizes) - sizes)[chosen], sizes[chosen])], sizes[chosen])
    place += starts[near]
    ahead = CommonExtensions(words).lengths(place, place + period)
    last = len(words) - 1
    behind = CommonExtensions(words[::-1]).lengths(last - place + 1, last - place - period + 1)
    length = behind + ahead + period
    run = np.flatnonzero((behind < period) & (length >= np.maximum(SHORTEST, 2 * period)))
    rows = np.stack([text, place - behind - starts[near], length, period])[:, run]
    rows = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
    smallest = np.ones(rows.shape[1], bool)
    smallest[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
    rows = rows[:, smallest]
    return rows[:, np.lexsort((rows[3], rows[1], rows[0]))].T


def _joined(data: np.ndarray, begin: np.ndarray, end: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One string per text: its words, given as byte spans, with one space between them."""
    lengths = end - begin + 1
    last = np.cumsum(sizes)[sizes > 0] - 1
    lengths[last] -= 1
    spaces = np.delete(np.cumsum(lengths), last) - 1
    joined = np.append(data, np.uint8(32))[ragged(begin, lengths)]
    joined[spaces] = 32
    bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
    return span_strings(joined, bounds).cast(pa.large_string()).cast(pa.string())


def repeats(texts: pa.Array) -> pa.StructArray:
    """Number of words, runs and text without repeats of each text."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANK[data]
    starting, ending = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]]
    starting[cuts] = ending[cuts] = True
    begin, end = np.flatnonzero(starting), np.flatnonzero(ending)
    bounds = np.searchsorted(begin, offsets)
    sizes = np.diff(bounds)
    edges = np.flatnonzero(starting | ending)
    codes = np.zeros(0, np.int64)
    if len(begin):
        spelled = span_strings(data, edges).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        codes = spelled[np.searchsorted(edges, begin)]
    runs = find_runs(codes, sizes)
    text, start, length, period = runs.T
    depth = np.zeros(len(begin) + 1, np.int64)
    np.add.at(depth, bounds[text] + start + period, 1)
    np.add.at(depth, bounds[text] + start + length, -1)
    kept = np.cumsum(depth)[:-1] == 0
    left = np.add.reduceat(np.append(kept, False), bounds[:-1]) * (sizes > 0) if len(sizes) else sizes
    spans = pa.StructArray.from_arrays([pa.array(column) for column in (start, length, period)], ["start", "length", "period"])
    offset = np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.ListArray.from_arrays(offset, spans), _joined(data, begin[kept], end[kept], left)],
        ["n_words", "runs", "collapsed"],
    )


def run_finder():
    """Column function: text to struct(n_words, runs array of (start, length, period), collapsed).

    Words are parted by ASCII white space and numbered from 0. ``runs`` come by start, then period.
    ``collapsed`` is the text without the words that a run repeats after its first period, joined by one
    space. Null and blank texts have no words, no runs and an empty ``collapsed``. Every row is handled on its
    own, so repeated rows give repeated results, and an empty table gives an empty one. A text of any length is
    searched whole.
    """
    return text_function(repeats, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
