"""Language identification with a small bidirectional recurrent network over bytes.

Texts are read in windows of ``WINDOW`` bytes. Gated recurrent units run over each window from both
ends, every byte gets a probability per language, and a document's probabilities are the means over
its letters. The network is trained in NumPy by backpropagation through time on a bounded sample of
labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.spans import letter_bytes, ragged, text_bytes, text_function
from panelprep.llm.tables import bounded_sample

WINDOW = 96
LANES = 1024
UNDETERMINED = "und"


@dataclass
class Network:
    """Weights by direction: ``inputs`` (2, 256, 3h), ``state`` (2, h, 3h), ``output`` (2, h, languages)."""

    languages: list[str]
    inputs: np.ndarray
    state: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _run(net: Network, codes: np.ndarray, keep: bool = False):
    """States (time, 2, lanes, h) of both directions over ``codes`` (time, lanes); gates as well if kept."""
    steps, lanes = codes.shape
    size = net.state.shape[1]
    states = np.zeros((steps + 1, 2, lanes, size), np.float32)
    gates = []
    both = np.stack([codes, codes[::-1]], 1)
    forward, backward = net.inputs
    for t in range(steps):
        before = states[t]
        given = np.stack([forward[both[t, 0]], backward[both[t, 1]]])
        carried = before @ net.state
        switch = given[..., : 2 * size] + carried[..., : 2 * size]
        switch *= 0.5
        np.tanh(switch, out=switch)
        switch *= 0.5
        switch += 0.5
        update, reset = switch[..., :size], switch[..., size:]
        new = reset * carried[..., 2 * size :]
        new += given[..., 2 * size :]
        np.tanh(new, out=new)
        if keep:
            gates.append((update, reset, new, carried[..., 2 * size :]))
        after = states[t + 1]
        np.subtract(before, new, out=after)
        after *= update
        after += new
    return states, gates


def position_probabilities(net: Network, codes: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
    """Probability of every language at every position of ``codes`` (time, lanes)."""
    states = _run(net, codes)[0] if states is None else states
    scores = states[1:, 0] @ net.output[0]
    scores += states[:0:-1, 1] @ net.output[1]
    scores += net.bias
    np.exp(scores, out=scores)
    scores /= scores.sum(-1, keepdims=True)
    return scores


def _gradients(net: Network, codes: np.ndarray, target: np.ndarray, valid: np.ndarray):
    """Gradients of the mean cross-entropy over valid positions, by backpropagation through time."""
    states, gates = _run(net, codes, keep=True)
    error = position_probabilities(net, codes, states)
    np.subtract.at(error, (slice(None), np.arange(codes.shape[1]), target), 1)
    error *= (valid / valid.sum())[..., None]
    size = net.state.shape[1]
    ahead, back = states[1:, 0], states[:0:-1, 1]
    output = np.stack([np.tensordot(ahead, error, ((0, 1), (0, 1))), np.tensordot(back, error, ((0, 1), (0, 1)))])
    into = np.stack([error @ net.output[0].T, (error @ net.output[1].T)[::-1]], 1)
    d_state, d_given = np.zeros_like(net.state), np.empty((len(codes), *states.shape[1:3], 3 * size), np.float32)
    flow = np.zeros_like(states[0])
    for t in range(len(codes) - 1, -1, -1):
        update, reset, new, carried = gates[t]
        flow = flow + into[t]
        d_new = flow * (1 - update) * (1 - new * new)
        d_update = flow * (states[t] - new) * update * (1 - update)
        d_reset = d_new * carried * reset * (1 - reset)
        d_given[t] = np.concatenate([d_update, d_reset, d_new], -1)
        through = np.concatenate([d_update, d_reset, d_new * reset], -1)
        d_state += states[t].transpose(0, 2, 1) @ through
        flow = flow * update + through @ net.state.transpose(0, 2, 1)
    inputs = np.zeros_like(net.inputs)
    symbols = np.arange(256)[:, None]
    for way, order in enumerate((codes, codes[::-1])):
        inputs[way] = (symbols == order.reshape(-1)).astype(np.float32) @ d_given[:, way].reshape(-1, 3 * size)
    return inputs, d_state, output, error.sum((0, 1))


def train(texts: list[bytes], labels: list[str], size: int = 10, steps: int = 240, seed: int = 5) -> Network:
    """Fit the network on labelled snippets with Adam; each step draws every language equally often."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(
        languages, draw(2, 256, 3 * size), draw(2, size, 3 * size), draw(2, size, len(languages)),
        np.zeros(len(languages), np.float32),
    )
    if not texts:
        return net
    target = np.searchsorted(languages, labels)
    own = [np.flatnonzero(target == k) for k in range(len(languages))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.inputs, net.state, net.output, net.bias)]
    lanes = 160
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(own[k % len(languages)]) for k in range(lanes)])
        codes, valid = np.zeros((WINDOW, lanes), np.uint8), np.zeros((WINDOW, lanes), np.float32)
        for lane, row in enumerate(chosen):
            start = rng.integers(max(1, len(texts[row]) - WINDOW + 1))
            part = np.frombuffer(texts[row][start : start + WINDOW], np.uint8)
            codes[: len(part), lane], valid[: len(part), lane] = part, 1
        rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
        for weights, slope, (mean, square) in zip(
            (net.inputs, net.state, net.output, net.bias), _gradients(net, codes, target[chosen], valid), moments
        ):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return net


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of the windows that cover every byte of every text once."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = offsets[:-1][owner] + (ragged(np.zeros_like(counts), counts)) * WINDOW
    return starts, np.minimum(starts + WINDOW, offsets[1:][owner]) - starts, owner


def predictor(net: Network):
    """Column function: text to struct(lang_pred, score, share).

    ``score`` is the pooled probability of the predicted language, ``share`` the part of the letters
    labelled with it. A text that is null or has no letter gives ``und``, 0 and 0; equal
    probabilities give the first language in alphabetical order.
    """
    letters = letter_bytes()
    names = np.array([*net.languages, UNDETERMINED], object)

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        pooled = np.zeros((len(texts), len(net.languages) + 1))
        votes = np.zeros_like(pooled)
        starts, lengths, owner = _windows(offsets)
        padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        steps = np.arange(WINDOW)[:, None]
        for lot in range(0, len(starts) if net.languages else 0, LANES):
            part = slice(lot, lot + LANES)
            inside = steps < lengths[part]
            codes = padded[starts[part] + steps] * inside
            found = position_probabilities(net, codes)
            counted = letters[codes].astype(np.float32)
            sums = np.einsum("tbk,tb->bk", found, counted)
            best = found.argmax(-1)
            np.add.at(pooled, owner[part], np.column_stack([sums, counted.sum(0)]))
            for k in range(len(net.languages)):
                np.add.at(votes[:, k], owner[part], ((best == k) * counted).sum(0))
        total = pooled[:, -1]
        raw = data.tobytes()
        plain = np.append(0, np.cumsum(letters[data] & (data < 128)))[offsets]
        for row in np.flatnonzero((total > 0) & (plain[1:] == plain[:-1])):
            if not any(map(str.isalpha, raw[offsets[row] : offsets[row + 1]].decode("utf-8", "ignore"))):
                total[row] = 0
        known = (total > 0) & bool(net.languages)
        best = np.where(known, pooled[:, :-1].argmax(1) if net.languages else 0, len(names) - 1)
        rows = np.arange(len(best))
        score = np.where(known, pooled[rows, best] / np.maximum(total, 1), 0)
        share = np.where(known, votes[rows, best] / np.maximum(total, 1), 0)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(np.clip(share, 0, 1))],
            names=["lang_pred", "score", "share"],
        )

    return text_function(run, "lang_pred string, score double, share double")


def learn_languages(
    labelled: DataFrame, key: str, text_col: str = "text", lang_col: str = "lang", rows: int = 6000, snippet: int = 400, least: int = 20
) -> Network:
    """Train on at most ``rows`` labelled texts, one snippet of ``snippet`` characters at a drawn place of each.

    Texts of fewer than ``least`` characters say too little about their language to learn from.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & (F.length(text_col) >= least))
    chosen = bounded_sample(usable.select(F.col(key).alias("key")), "key", rows)
    place = F.pmod(F.xxhash64(key), F.greatest(F.length(text_col) - (snippet - 1), F.lit(1))).cast("int") + 1
    taken = usable.join(chosen, usable[key] == chosen.key, "left_semi").select(
        F.col(key).alias("key"), F.col(lang_col).alias("lang"), F.substring(F.col(text_col), place, F.lit(snippet)).alias("part")
    )
    found = sorted(taken.collect(), key=lambda row: (row.key, row.part))
    return train([row.part.encode() for row in found], [row.lang for row in found])
