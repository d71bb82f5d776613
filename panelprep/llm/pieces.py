"""Sampled SentencePiece segmentations without replacement, and decoding.

All ways to cut a text into vocabulary pieces form a lattice. Drawing the ``k`` segmentations with the
largest Gumbel-perturbed log-probabilities gives a sample without replacement. They are found best
first: every drawn path splits what is left of its region at each of its pieces, each part gets the
largest perturbed value inside it as its bound, and the part with the highest bound is opened next.
No piece of the vocabulary crosses from a word to the following space, so the lattice of a text is a
chain of word lattices and each distinct word is prepared once. Text without spaces, such as Chinese, is
cut in the same way at every place that no piece reaches over; what has no such place stays one lattice, however long.

All random numbers are hashes of the row key, the draw and the place in the text: a row gives the same
segmentations in any batch, partition or retry.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from panelprep.llm.spans import ragged, slices, span_strings, text_bytes, text_bytes_of

#: Runs without spaces above this many bytes are also cut wherever no piece of the vocabulary could reach over the cut.
LONG_RUN = 96
#: A byte that UTF-8 never uses, put after every word.
STOP = 0xFF
#: Bytes of text sampled, and ids decoded, at a time.
SAMPLE_BYTES = 1 << 19
DECODE_LOT = 1 << 18
SAMPLE = "ids:array<int>,log_prob:double,inclusion:double"


class Vocabulary:
    """Pieces as a byte trie. A piece's log-probability falls with the logarithm of its rank.

    ``sharpness`` above 1 favours frequent pieces more. Spaces stand for the model's word-start mark.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.spelling = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for number in range(size):
            if model.is_control(number) or model.is_unknown(number):
                continue
            if model.is_byte(number):
                value = int(model.id_to_piece(number)[3:5], 16)
                self.byte_ids[value], self.spelling[number] = number, bytes([value])
                continue
            spelling = model.id_to_piece(number).replace("▁", " ").encode()
            if b" " in spelling.lstrip(b" "):
                raise ValueError(f"piece {number} reaches over a word start")
            self.spelling[number] = spelling
            node = 0
            for byte in spelling:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        self.log_prob = -sharpness * np.log(np.arange(size) + 10.0)
        self.ends = np.array(ends, np.int32)
        inner = np.array([bool(below) for below in children])
        self.row = np.where(inner, np.cumsum(inner), 0).astype(np.int32)
        self.next = np.zeros((int(inner.sum()) + 1, 256), np.int32)
        for node, below in enumerate(children):
            if below:
                self.next[self.row[node], list(below)] = list(below.values())
        self.lengths = np.array([len(spelling) for spelling in self.spelling])
        self.weight = np.exp(self.log_prob + 3.0 * self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(self.spelling), np.uint8)

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pieces in the text as (first bytes, pieces), for every length from 1 on.

        None reaches over a byte 0xFF, which no piece contains and which must stand at the end.
        """
        place = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        row = np.full(len(place), self.row[0])
        depth = 0
        while len(place):
            node = self.next[row, data[place + depth]]
            ends = self.ends[node]
            hit = np.flatnonzero(ends >= 0)
            yield place[hit], ends[hit]
            row = self.row[node]
            alive = np.flatnonzero((row > 0) & (node > 0))
            place, row, depth = place[alive], row[alive], depth + 1

    def joints(self, data: np.ndarray) -> np.ndarray:
        """Places between two characters of the text that no piece reaches over."""
        reach = np.arange(len(data))
        for size, (first, _) in enumerate(self.matches(np.append(data, np.uint8(STOP))), 1):
            reach[first] = first + size
        reach = np.maximum.accumulate(reach)
        spots = np.arange(1, len(data))
        return spots[(reach[:-1] <= spots) & ((data[1:] & 0xC0) != 0x80)]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


class Lattice:
    """Edges of the lattices of many words laid end to end, with a place more after each word.

    Edges of one place stand together, from ``begin[place]`` to ``past[place]``, and places near the end of their word come first.
    ``chance`` is an edge's probability among all paths from its place to the end of the word.
    """

    def __init__(self, vocab: Vocabulary, data: np.ndarray, bounds: np.ndarray):
        data = np.insert(data, bounds[1:], STOP)
        stops = bounds[1:] + np.arange(len(bounds) - 1)
        self.starts = bounds[:-1] + np.arange(len(bounds) - 1)
        whole = (data & 0xC0) != 0x80
        whole[stops] = True
        heads = np.flatnonzero(whole)
        width = np.zeros(len(data), np.int32)
        width[heads] = np.diff(heads, append=len(data))
        found = list(vocab.matches(data))
        known = np.zeros(len(data), bool)
        known[stops] = True
        count = np.zeros(len(data), np.int32)
        for size, (first, _) in enumerate(found, 1):
            count[first] += 1
            if size <= 4:
                known[first[width[first] == size]] = True
        # characters without a piece of their own are also spelled byte by byte
        spare = np.flatnonzero(~np.repeat(known[heads], width[heads]))
        count[spare] += 1

        left = np.repeat(stops, stops - self.starts + 1) - np.arange(len(data))
        longest = int(left.max(initial=0))
        order = np.argsort(left.astype(np.min_scalar_type(longest)), kind="stable")
        order = order[count[order] > 0]
        sizes = count[order]
        ends = np.cumsum(sizes)
        self.begin, self.past = np.zeros(len(data), np.int32), np.zeros(len(data), np.int32)
        self.begin[order], self.past[order] = ends - sizes, ends
        self.first = np.repeat(order.astype(np.int32), sizes)
        self.piece, self.end = np.empty(len(self.first), np.int32), np.empty(len(self.first), np.int32)
        free = self.begin.copy()
        for size, (first, piece) in [*enumerate(found, 1), (1, (spare, vocab.byte_ids[data[spare]]))]:
            edge = free[first]
            self.piece[edge], self.end[edge] = piece, first + size
            free[first] += 1

        weight = vocab.weight[self.piece]
        total = np.zeros(len(data))
        total[stops] = 1
        self.chance = np.empty(len(weight))
        logs = None
        cuts = np.searchsorted(left[order], np.arange(1, longest + 2))
        for step, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if a == b:
                continue
            places = order[a:b]
            low, high = ends[a] - sizes[a], ends[b - 1]
            begin = self.begin[places] - low
            if step < LONG_RUN:
                value = weight[low:high] * total[self.end[low:high]]
                sums = np.add.reduceat(value, begin)
                total[places] = sums
            else:
                # the sums of a long run would leave the range of doubles, so they are carried on as logarithms
                if logs is None:
                    with np.errstate(divide="ignore"):
                        logs = np.log(total)
                value = np.log(weight[low:high]) + logs[self.end[low:high]]
                most = np.maximum.reduceat(value, begin)
                value = np.exp(value - np.repeat(most, sizes[a:b]))
                sums = np.add.reduceat(value, begin)
                logs[places] = most + np.log(sums)
            self.chance[low:high] = value / np.repeat(sums, sizes[a:b])
        ended = np.zeros(len(data), bool)
        ended[stops] = True
        self.at_end = ended[self.end]

    def draw(self, place: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge of every place, by its probability, from uniform numbers; the longest pieces, mostly the likeliest, come first."""
        edge, last = self.past[place] - 1, self.begin[place]
        chance = chance - self.chance[edge]
        open_ = np.flatnonzero((chance > 0) & (edge > last))
        while len(open_):
            edge[open_] -= 1
            now = edge[open_]
            chance[open_] -= self.chance[now]
            open_ = open_[(chance[open_] > 0) & (now > last[open_])]
        return edge

    def walk(self, place: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from every place to the end of its word: edges in order, and how many each has."""
        active = np.arange(len(place))
        steps, edges = [], []
        count = np.zeros(len(place), np.int64)
        step = 0
        while len(active):
            edge = self.draw(place, uniform(seeds[active] + np.uint64(step)))
            steps.append(active)
            edges.append(edge)
            count[active] += 1
            more = ~self.at_end[edge]
            active, place, step = active[more], self.end[edge[more]], step + 1
        if not steps:
            return np.zeros(0, np.int64), count
        begin = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.int64)
        for step, (who, edge) in enumerate(zip(steps, edges)):
            out[begin[who] + step] = edge
        return out, count


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers (the SplitMix64 finaliser)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mixed(seeds) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _below(mass: np.ndarray, limit: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Largest perturbed value in a region of log-probability ``mass``, given that it is at most ``limit``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(np.isneginf(mass), -np.inf, mass - np.log(np.exp(np.minimum(mass - limit, 700)) - np.log(chance)))


def _words(vocab: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, each with the spaces before it: text, spelling number, and the distinct spellings end to end."""
    data, offsets = text_bytes(texts)
    filled = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[filled], 32)
    starts = offsets[filled] + np.arange(len(filled))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    cut[starts] = cut[-1:] = True
    bounds = np.flatnonzero(cut)
    for run in np.flatnonzero(np.diff(bounds) > LONG_RUN):
        cut[bounds[run] + vocab.joints(data[bounds[run] : bounds[run + 1]])] = True
    bounds = np.flatnonzero(cut)
    if len(bounds) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), data, np.zeros(1, np.int64)
    spelled = span_strings(data, bounds).dictionary_encode()
    owner = filled[np.searchsorted(starts, bounds[:-1], "right") - 1]
    distinct, ends = text_bytes_of(spelled.dictionary)
    return owner, spelled.indices.to_numpy(zero_copy_only=False), distinct, ends


def sample(vocab: Vocabulary, texts: pa.Array, keys: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """The ``k`` segmentations of every text as (ids, log-probability, inclusion probability), best first."""
    owner, codes, data, bounds = _words(vocab, texts)
    lattice = Lattice(vocab, data, bounds)
    place = lattice.starts[codes] if len(codes) else codes
    first_word = np.searchsorted(owner, np.arange(len(texts) + 1))
    ordinal = np.arange(len(owner)) - first_word[owner] if len(owner) else owner
    seeds = mixed(keys.astype(np.int64).view(np.uint64))
    spot = mixed(seeds[owner] + (ordinal.astype(np.uint64) << np.uint64(20))) if len(owner) else seeds[:0]
    path, count = lattice.walk(place, spot)
    word = np.repeat(np.arange(len(owner)), count)
    cuts = np.searchsorted(owner[word], np.arange(len(texts) + 1)) if len(word) else np.zeros(len(texts) + 1, np.int64)
    seeds = seeds ^ np.uint64(0x5851F42D4C957F2D)
    tops = -np.log(-np.log(uniform(seeds)))
    # of each text: the next path, its words, how many of its edges are fixed, the edges barred after those, its perturbed value
    paths = {text: (path[a:b], word[a:b], 0, frozenset(), tops[text]) for text, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))}
    drawn, agendas = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
    while paths:
        tails = []
        for text, (edges, words, fixed, barred, top) in paths.items():
            rng, agenda = seeds[text], agendas[text]
            chance = lattice.chance[edges]
            steps = np.log(chance)
            before = np.cumsum(steps) - steps
            drawn[text].append((edges, float(steps.sum()), top))
            if len(edges):
                others = chance[fixed:] < 1 - 1e-12
                mass = np.full(len(others), -np.inf)
                mass[others] = before[fixed:][others] + np.log1p(-chance[fixed:][others])
                if barred:
                    left = 1 - sum(lattice.chance[edge] for edge in barred) - lattice.chance[edges[fixed]]
                    start = lattice.first[edges[fixed]]
                    spare = lattice.past[start] - lattice.begin[start] - len(barred) - 1
                    mass[0] = before[fixed] + np.log(max(left, 1e-300)) if spare > 0 else -np.inf
                turn = rng + (np.uint64(len(drawn[text])) << np.uint64(40))
                bounds_of = _below(mass, top, uniform(turn + np.arange(len(mass), dtype=np.uint64)))
                best = np.argpartition(-bounds_of, k)[: k + 1] if len(mass) > k + 1 else np.arange(len(mass))
                for at in best[np.isfinite(bounds_of[best])].tolist():
                    shut = barred if at == 0 else frozenset()
                    agenda.append((float(bounds_of[at]), edges, words, fixed + at, shut | {int(edges[fixed + at])}))
                agenda.sort(key=lambda region: -region[0])
            if len(drawn[text]) == k or not agenda:
                continue
            top, edges, words, fixed, barred = agenda.pop(0)
            start = int(lattice.first[edges[fixed]])
            open_edges = np.array([e for e in range(lattice.begin[start], lattice.past[start]) if e not in barred])
            weights = np.cumsum(lattice.chance[open_edges])
            turn = mixed(np.array([rng + np.uint64(len(drawn[text]))]))
            edge = int(open_edges[min(np.searchsorted(weights, uniform(turn)[0] * weights[-1], "right"), len(open_edges) - 1)])
            later = np.arange(words[fixed] + 1, first_word[text + 1])
            again = place[later]
            if not lattice.at_end[edge]:
                later, again = np.append(words[fixed], later), np.append(lattice.end[edge], again)
            tails.append((text, (edges, words, fixed, barred, top), edge, later, again, spot[later] + turn))
        paths = {}
        if tails:
            # the rest of every text's next path is drawn at once
            tail, sizes = lattice.walk(np.concatenate([t[4] for t in tails]), mixed(np.concatenate([t[5] for t in tails])))
            owners = np.repeat(np.concatenate([t[3] for t in tails]), sizes)
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *(len(t[3]) for t in tails)])]
            for (text, (edges, words, fixed, barred, top), edge, *_), a, b in zip(tails, ends[:-1], ends[1:]):
                paths[text] = np.concatenate([edges[:fixed], [edge], tail[a:b]]), np.concatenate([words[: fixed + 1], owners[a:b]]), fixed, barred, top
    result = []
    for rows, agenda in zip(drawn, agendas):
        limit = agenda[0][0] if agenda else -np.inf
        result.append([(lattice.piece[edges], score, float(-np.expm1(-np.exp(min(score - limit, 700))))) for edges, score, _ in rows])
    return result


def _as_lists(rows: list[list[tuple[np.ndarray, float, float]]]) -> pa.Array:
    """Segmentations of every text as an Arrow list of structs."""
    flat = [drawn for row in rows for drawn in row]
    ends = lambda sizes: np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(ends([len(ids) for ids, _, _ in flat]), np.concatenate([ids for ids, _, _ in flat]).astype(np.int32))
    scores = [pa.array([drawn[i] for drawn in flat], pa.float64()) for i in (1, 2)]
    return pa.ListArray.from_arrays(ends([len(row) for row in rows]), pa.StructArray.from_arrays([ids, *scores], names=["ids", "log_prob", "inclusion"]))


def sampler(model_file: str, k: int = 2):
    """Column function of (text, integer key): array of ``k`` distinct segmentations, best perturbed score first.

    Each has its piece ids, its log-probability among all segmentations and the probability that a
    sample of this size includes it. A text with fewer segmentations gives all of them; a null or
    empty text has one, without pieces. A null key counts as 0; equal rows get equal samples.
    """

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocab = vocabulary(model_file)
        for texts, keys in batches:
            at = 0
            for part in slices(texts, SAMPLE_BYTES):
                own = keys.slice(at, len(part)).fill_null(0).to_numpy(zero_copy_only=False)
                at += len(part)
                yield _as_lists(sample(vocab, part, own, k))

    return arrow_udf(run, f"array<struct<{SAMPLE}>>")


def decoder(model_file: str):
    """Column function: piece ids to text; the space put before each text on encoding is taken off. Null stays null."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocabulary(model_file)
        for lists in batches:
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(lists):
                end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + DECODE_LOT, "right")))
                yield _decoded(vocab, lists.slice(start, end - start))
                start = end

    return arrow_udf(run, "string")


def _decoded(vocab: Vocabulary, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    lengths = vocab.lengths[ids]
    raw = vocab.letters[ragged(vocab.starts[ids], lengths)].tobytes()
    ends = np.concatenate([[0], np.cumsum(lengths)])[sizes]
    texts = [raw[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
    return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
