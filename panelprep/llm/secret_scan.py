"""Secrets in texts: fixed patterns, and a conditional random field for what the patterns miss.

The patterns know assignments to a few key names, access key ids and long hexadecimal numbers. The field tags every token
of a text as outside, begin or inside of a secret, from the token's shape, the words near it and the make-up
of the whole text. It learns from snippets of the corpus, most of them with a made-up setting put in, secret or not.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.spans import LOWER, ragged, span_strings, text_bytes, text_function

KINDS = ["assign", "access", "hex", "tagged"]
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
OUTSIDE, BEGIN, INSIDE = range(3)
NEVER = -1e6


def _byte_table(**members: str) -> np.ndarray:
    """Number of the group, from 1, that each byte belongs to; 0 for all others."""
    table = np.zeros(256, np.uint8)
    for number, characters in enumerate(members.values(), 1):
        table[list(characters.encode())] = number
    return table


SMALL, LARGE, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
HEX = _byte_table(hex=DIGITS + SMALL[:6]) > 0
# What makes up a token: runs of one of these, parted by white space.
TOKEN = _byte_table(word=SMALL + LARGE + DIGITS + "_+/.-", quote="\"'`", assign="=:", other="!#$%&()*,;<>?@[\\]^{|}~")
TOKEN[128:] = 1
SHAPE = 1 << _byte_table(large=LARGE, digit=DIGITS, mark="_+/.-\"'`=:!#$%&()*,;<>?@[\\]^{|}~", far="").astype(np.int64)
SHAPE[128:] = 16
LENGTHS = np.array([2, 4, 6, 8, 12, 16, 24, 40, 80])

# Features of a token, each with a range of its own among the weights: shape and length, changes between kinds of
# characters, the words at these distances, the kind of text, and whether white space stands before the token.
NEAR, WORDS, CHANGES, TEXTS = (-3, -2, -1, 1, 2), 1024, 16, 16
SHAPES = 32 * (len(LENGTHS) + 1)
RANGES = np.cumsum([0, SHAPES, CHANGES, *[WORDS] * len(NEAR), TEXTS, 2])
UNKNOWN_WORD, NO_WORD = 0, 1


def fenced_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with a zero byte before each, and where each text starts, plus the end; no span crosses a zero."""
    data, offsets = text_bytes(texts)
    return np.insert(data, offsets[:-1], 0), offsets + np.arange(len(offsets)) + 1


def pattern_spans(data: np.ndarray) -> np.ndarray:
    """Spans found by the fixed patterns in fenced bytes, as rows (start, kind, end) in that order."""
    plain, lower = data.tobytes(), LOWER[data].tobytes()
    found = [(match.start(), 0, match.end()) for match in ASSIGN.finditer(lower) if match.end(1) - match.start(1) >= 6]
    found += [(match.start(), 1, match.end()) for match in ACCESS.finditer(plain) if match.end() - match.start() >= 20]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], HEX[data], [False]])))
    start, end = edges[::2], edges[1::2]
    long = end - start >= 24
    found += [(s, 2, e) for s, e in zip(start[long].tolist(), end[long].tolist())]
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def text_kinds(texts: pa.Array) -> np.ndarray:
    """Kind of each whole text, 0 to 15: by its share of digits and marks, and by the length of its lines."""
    data, starts = fenced_bytes(texts)
    places = starts[:-1] - 1
    if not len(places):
        return places
    sizes = np.diff(starts)
    marks = np.add.reduceat((SHAPE[data] & 12) > 0, places, dtype=np.int64) / sizes
    lines = np.add.reduceat(data == 10, places, dtype=np.int64) + 1
    return 4 * np.searchsorted([0.03, 0.08, 0.2], marks) + np.searchsorted([80, 400, 2000], sizes / lines)


def _spelling_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape, changes and word number of each spelling; none may be empty."""
    data, offsets = text_bytes(spellings)
    first, sizes = offsets[:-1], np.diff(offsets)
    kinds = SHAPE[data]
    shape = np.bitwise_or.reduceat(kinds, first) * (len(LENGTHS) + 1) + np.searchsorted(LENGTHS, sizes, "right")
    changed = np.append(False, kinds[1:] != kinds[:-1])
    changed[first] = False
    place = ragged(np.ones(len(sizes), np.int64), sizes)
    mixed = LOWER[data].astype(np.int64) * (place * 40503 % 65521)
    word = np.add.reduceat(mixed, first) % 1048573 % (WORDS - 2) + 2
    return shape, np.minimum(np.add.reduceat(changed, first, dtype=np.int64), CHANGES - 1), word


def tokens(data: np.ndarray, starts: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of all tokens in fenced bytes, and their features, one row per feature.

    The zero byte before each text is a token too; it parts the texts and always stands outside.
    """
    classes = TOKEN[data]
    classes[starts[:-1] - 1] = 9
    edges = np.flatnonzero(np.diff(classes, prepend=0, append=0))
    real = classes[edges[:-1]] > 0
    begin, end = edges[:-1][real], edges[1:][real]
    spelled = span_strings(data, edges).dictionary_encode()
    code = spelled.indices.to_numpy(zero_copy_only=False)[real]
    shape, changes, words = _spelling_features(spelled.dictionary.cast(pa.large_binary()).view(pa.large_string()))
    owner = np.searchsorted(starts, begin + 1, "right") - 1
    word = words[code]
    word[classes[begin] == 9] = NO_WORD
    columns = [shape[code], changes[code]]
    for distance in NEAR:
        near = np.full(len(word), NO_WORD)
        here, there = (slice(-distance, None), slice(None, distance)) if distance < 0 else (slice(None, -distance), slice(distance, None))
        same = owner[here] == owner[there]
        near[here][same] = word[there][same]
        columns.append(near)
    apart = np.append(True, begin[1:] > end[:-1])
    return begin, end, np.stack([*columns, kinds[owner], apart]) + RANGES[:-1, None]


@dataclass
class Field:
    """Weights of every feature and of every step from one tag to the next."""

    weights: np.ndarray
    steps: np.ndarray

    def scores(self, columns: np.ndarray) -> np.ndarray:
        """Score of each tag for each token."""
        total = self.weights[columns[0]]
        for column in columns[1:]:
            total = total + self.weights[column]
        return total


def decode(scores: np.ndarray, steps: np.ndarray, width: int = 256) -> np.ndarray:
    """Best tags of one long sequence between two outside tokens (Viterbi), in blocks of ``width`` tokens.

    All blocks advance together, first from each possible tag before them, then from the true scores there.
    """
    count = len(scores) // width + 1
    padded = np.full((count * width, 3), NEVER)
    padded[:, OUTSIDE] = 0
    padded[: len(scores)] = scores
    scores = padded.reshape(count, width, 3).transpose(1, 2, 0)
    best = lambda before, tag: np.maximum(np.maximum(before[0] + steps[0, tag], before[1] + steps[1, tag]), before[2] + steps[2, tag])

    across = np.where(np.eye(3, dtype=bool), 0, NEVER)[:, :, None].repeat(count, 2)
    for here in scores:
        across = np.stack([best(across, tag) + here[tag] for tag in range(3)])
    entering = np.full((count, 3), NEVER)
    entering[0, OUTSIDE] = 0
    for block in range(1, count):
        reached = (entering[block - 1] + across[:, :, block - 1]).max(axis=1)
        entering[block] = reached - reached.max()

    score, back = entering.T, np.empty((width, 3, count), np.int8)
    for place, here in enumerate(scores):
        options = score[:, None] + steps[:, :, None]
        back[place] = np.where(options[0] >= np.maximum(options[1], options[2]), 0, np.where(options[1] >= options[2], 1, 2))
        score = options.max(axis=0) + here
    path, tag = np.empty((width, 3, count), np.int8), np.arange(3)[:, None].repeat(count, 1)
    for place in reversed(range(width)):
        path[place] = tag
        tag = np.take_along_axis(back[place], tag, 0)
    tags, last = np.empty((count, width), np.int8), int(score[:, -1].argmax())
    for block in reversed(range(count)):
        tags[block] = path[:, last, block]
        last = int(tag[last, block])
    return tags.ravel()


def expected_tags(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Chance of every tag and expected number of every step over sequences (n, length, 3), and the log of all weight."""
    n, length, _ = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    before = np.full((n, 3), NEVER)
    before[:, OUTSIDE] = 0
    fold = lambda table, axis: (top := table.max(axis=axis)) + np.log(np.exp(table - np.expand_dims(top, axis)).sum(axis=axis))
    for place in range(length):
        before = ahead[:, place] = fold(before[:, :, None] + steps, 1) + scores[:, place]
    for place in range(length - 1, 0, -1):
        behind[:, place - 1] = fold(steps + (scores[:, place] + behind[:, place])[:, None], 2)
    total = fold(before, 1)
    tags = np.exp(ahead + behind - total[:, None, None])
    pairs = np.exp(ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None] - total[:, None, None, None]).sum(axis=(0, 1))
    pairs[OUTSIDE] += tags[:, 0].sum(axis=0)
    return tags, pairs, float(total.sum())


def fit(columns: np.ndarray, tags: np.ndarray, rounds: int = 250, batch: int = 128, seed: int = 5) -> Field:
    """Learn from tagged sequences: ``columns`` is (features, n, length). Each round takes ``batch`` of them and hides
    some near words, so that the field also learns to do without them."""
    weights, steps = np.zeros((RANGES[-1], 3)), np.zeros((3, 3))
    field = Field(weights, steps)
    steps[OUTSIDE, INSIDE] = NEVER
    rng = np.random.default_rng(seed)
    moments = [np.zeros((2, *weights.shape)), np.zeros((2, 3, 3))]
    near = slice(2, 2 + len(NEAR))
    for step in range(1, rounds + 1):
        chosen = rng.choice(len(tags), min(batch, len(tags)), replace=False)
        shown, truth = columns[:, chosen], tags[chosen]
        hidden = rng.random(shown[near].shape) < 0.2
        shown[near] = np.where(hidden, RANGES[near, None, None] + UNKNOWN_WORD, shown[near])
        found, pairs, _ = expected_tags(field.scores(shown), steps)
        np.add.at(pairs, (np.insert(truth[:, :-1], 0, OUTSIDE, axis=1), truth), -1)
        error = (found - np.eye(3)[truth]).reshape(-1, 3)
        slope = np.stack([np.bincount(shown.reshape(len(shown), -1).ravel(), np.tile(error[:, tag], len(shown)), RANGES[-1]) for tag in range(3)], axis=1)
        for table, change, moment in ((weights, slope + 0.02 * weights, moments[0]), (steps, pairs, moments[1])):
            moment[0] += 0.1 * (change - moment[0])
            moment[1] += 0.01 * (change**2 - moment[1])
            table -= 0.1 * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-6)
        steps[OUTSIDE, INSIDE] = NEVER
    return field


SECRET_NAMES = (
    "password passwd pwd pass passphrase secret client_secret token auth_token access_token bearer authorization credential "
    "credentials api_key apikey api-key private_key access_key secret_key signing_key encryption_key db_password"
).split()
PLAIN_NAMES = "name title color size width page id user email date version url host path count total price phone lang type status order key code ref commit".split()
FORMS = ['{} = "{}"', "{}={}", "{}: {}", '"{}": "{}"', "{}: '{}'", "{} is {}", "{} {}"]


def made_up_setting(rng: np.random.Generator, secret: bool) -> tuple[str, int, int]:
    """A name with a random value, for training only, and where the value starts and ends."""
    def some(characters: str, least: int, most: int) -> str:
        return "".join(rng.choice(list(characters), rng.integers(least, most)))

    if secret:
        value = some((DIGITS + SMALL[:6], SMALL + LARGE + DIGITS, LARGE + DIGITS, SMALL + LARGE + DIGITS + "+/", SMALL + LARGE + DIGITS + "!#$%&*?@")[rng.integers(5)], 10, 56)
    else:
        word = some(SMALL, 3, 12)
        value = (word, some(DIGITS, 1, 17), f"{word}.{some(SMALL, 2, 9)}@{some(SMALL, 4, 9)}.com", f"https://{word}.org/{some(SMALL, 3, 9)}", f"20{some(DIGITS, 2, 3)}-0{some(DIGITS, 1, 2)}-1{some(DIGITS, 1, 2)}",
                 f"{some(DIGITS, 1, 2)}.{some(DIGITS, 1, 3)}.{some(DIGITS, 1, 2)}", f"{word}-{some(SMALL, 3, 8)}_{some(DIGITS, 1, 4)}", f"({some(DIGITS, 3, 4)}) {some(DIGITS, 3, 4)}-{some(DIGITS, 4, 5)}", word.title())[rng.integers(9)]
    name = str(rng.choice(SECRET_NAMES if secret else PLAIN_NAMES if rng.random() < 0.8 else SECRET_NAMES))
    name = (name, name.upper(), name.title())[rng.integers(3)]
    form = FORMS[rng.integers(len(FORMS))]
    text = form.format(name, value)
    start = text.rindex(value)
    return text, start, start + len(value)


def train(snippets: list[str], kinds: np.ndarray, seed: int = 9, **options) -> Field:
    """Learn from snippets of texts and the kinds of the whole texts; what the patterns find counts as secret."""
    rng = np.random.default_rng(seed)
    texts, spans = [], []
    for snippet in snippets:
        setting, start, end = made_up_setting(rng, secret := rng.random() < 0.5)
        blanks = [i for i, character in enumerate(snippet) if character in " \n"] or [len(snippet)]
        at = int(rng.choice(blanks))
        before = (snippet[:at] + " ").encode()
        texts.append(before.decode() + setting + snippet[at:])
        spans.append((len(before) + start, len(before) + end) if secret else (0, 0))
    data, starts = fenced_bytes(pa.array(texts, pa.large_string()))
    begin, end, columns = tokens(data, starts, kinds)
    known = [(starts[i] + a, starts[i] + b) for i, (a, b) in enumerate(spans) if b]
    for start, kind, stop in pattern_spans(data).tolist():
        if kind == 0:
            start = ASSIGN.match(LOWER[data[start:stop]].tobytes()).start(1) + start
        known.append((start, stop))
    tags = np.zeros(len(begin), np.int64)
    for start, stop in sorted(known, key=lambda span: span[0] - span[1]):
        first, last = np.searchsorted(begin, start), np.searchsorted(begin, stop)
        if not tags[first:last].any():
            tags[first:last] = INSIDE
            tags[first : first + 1] = BEGIN
    owner = np.searchsorted(starts, begin + 1, "right") - 1
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    shape = len(texts), int(place.max()) + 1
    padded, truth = np.broadcast_to(RANGES[:-1, None, None], (len(columns), *shape)).copy(), np.zeros(shape, np.int64)
    padded[:, owner, place], truth[owner, place] = columns, tags
    return fit(padded, truth, **options)


def learn_secrets(docs: DataFrame, key: str, text_col: str = "text", rows: int = 1500) -> Field:
    """Fit on one snippet of about 200 bytes from each of about ``rows`` texts, chosen by a hash of their key.

    At most twice as many snippets reach the driver. Null texts count as empty. Without any text the field learns
    from made-up settings alone.
    """
    def snippet(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        middle = (offsets[:-1] + offsets[1:]) // 2
        parts = [data[max(a, m - 100) : min(b, m + 100)].tobytes().decode("utf-8", "ignore") for a, b, m in zip(offsets[:-1], offsets[1:], middle)]
        return pa.StructArray.from_arrays([pa.array(parts, pa.string()), pa.array(text_kinds(texts))], ["part", "kind"])

    mark = F.xxhash64(F.lit(23), F.col(key))
    chosen = docs.where(F.pmod(mark, F.lit(max(1, docs.count() // rows))) == 0)
    taken = chosen.select(mark.alias("mark"), text_function(snippet, "part string, kind long")(text_col).alias("found"))
    taken = taken.select("mark", "found.*").orderBy("mark", "part", "kind").limit(2 * rows).toArrow()
    parts, kinds = taken["part"].to_pylist(), taken["kind"].to_numpy()
    missing = max(0, 200 - len(parts))
    return train(parts + [""] * missing, np.append(kinds, np.zeros(missing, np.int64)))


def secret_finder(field: Field, caution: float = 3.0):
    """Column function: text to an array of secrets (kind, start, end), by start and then kind.

    A tagged secret holds no white space. It must score ``caution`` more than the same text without it; the training snippets hold far more
    secrets than ordinary texts do.

    ``assign``, ``access`` and ``hex`` are found by patterns, each kind on its own, so they may overlap; ``tagged`` ones are
    found by the field where no pattern matched. Places are characters from 0, ``end`` is the first after the secret.
    Null and empty texts have none. Each row is searched whole and on its own, so repeated rows give repeated results.
    """
    def run(texts: pa.Array) -> pa.Array:
        data, starts = fenced_bytes(texts)
        spans = pattern_spans(data)
        begin, end, columns = tokens(data, starts, text_kinds(texts))
        scores = field.scores(columns)
        scores[:, BEGIN] -= caution
        scores[columns[-1] == RANGES[-1] - 1, INSIDE] = NEVER
        scores[data[begin] == 0] = 0, NEVER, NEVER
        tags = decode(scores, field.steps)[: len(begin)]
        first = np.flatnonzero(tags == BEGIN)
        outside = np.append(np.flatnonzero(tags != INSIDE), len(tags))
        last = outside[np.searchsorted(outside, first, "right")] - 1
        tagged = np.stack([begin[first], np.full(len(first), 3), end[last]], axis=1)
        if len(spans) and len(tagged):
            reach = np.maximum.accumulate(spans[:, 2])
            earlier = np.searchsorted(spans[:, 0], tagged[:, 2])
            tagged = tagged[(earlier == 0) | (reach[earlier - 1] <= tagged[:, 0])]
        spans = np.concatenate([spans, tagged])
        spans = spans[np.lexsort((spans[:, 2], spans[:, 1], spans[:, 0]))]
        owner = np.searchsorted(starts, spans[:, 0], "right") - 1
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        place = lambda column: pa.array(characters[spans[:, column]] - characters[starts[owner]])
        kinds = pa.array(KINDS).take(pa.array(spans[:, 1]))
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([kinds, place(0), place(2)], ["kind", "start", "end"]))

    return text_function(run, "array<struct<kind: string, start: long, end: long>>")
