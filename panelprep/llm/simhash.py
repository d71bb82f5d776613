"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the XXH64 values of a text's word shingles; documents whose
fingerprints differ in at most ``distance`` bits are linked, and a group is whatever links connect.

Search: two fingerprints within three bits agree on at least two of five bit blocks. For every pair of
blocks the fingerprints are dealt out by those blocks, and each lot is searched with an index in Gray
order: sorted by Gray rank, neighbours share most bits; every node of the index keeps the bits all
its members share, and two nodes are dropped together once the differences of their shared bits,
added up from the root, exceed the distance. A lot with very many fingerprints is dealt out once more, by pairs
of blocks of its other bits, before any task gathers it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.llm.components import components, local_stars
from panelprep.llm.spans import text_bytes, text_function
from panelprep.llm.tables import saved

BLOCKS = 5
FANOUT = 8
CHUNK = 1 << 20
#: Lots with more fingerprints than this are dealt out further. Within three bits, what a lot can then hold is 2^23.
LOT_ROWS = 1 << 20


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of one UTF-8 text: white space separates words, A-Z count as a-z, no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    total = len(words) - shingle + 1
    for start in range(0, total, CHUNK):
        lot = words[start : min(start + CHUNK, total) + shingle - 1]
        runs = zip(*(lot[i:] for i in range(shingle)))
        hashes = np.array([digest(b" ".join(run), seed) for run in runs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = 3, seed: int = 42):
    """Column function: text to fingerprint as a signed 64-bit number (null and blank texts: 0)."""

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        found = [fingerprint(raw[a:b], shingle, seed) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return text_function(run, "long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Rank of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index levels from the root down: for each node the mask of bits its members share, and their values."""
    ones, zeros = codes, ~codes
    levels = []
    while True:
        levels.append((ones | zeros, ones))
        if len(ones) == 1:
            return levels[::-1]
        starts = np.arange(0, len(ones), FANOUT)
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)


def close_pairs(codes: np.ndarray, distance: int):
    """Yield index arrays (i, j), i < j, of all codes within ``distance`` bits; ``codes`` in Gray order.

    The stack holds lots of node pairs of one level; a lot is halved before it grows past memory.
    """
    levels = _levels(codes)
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.uint8), np.zeros(1, np.uint64))]
    while stack:
        depth, left, right, found, seen = stack.pop()
        mask, value = levels[depth]
        shared = mask[left] & mask[right]
        found = found + np.bitwise_count((value[left] ^ value[right]) & shared & ~seen)
        keep = found <= distance
        if depth + 1 == len(levels):
            keep &= left < right
            if keep.any():
                yield left[keep], right[keep]
            continue
        left, right, found, shared = left[keep], right[keep], found[keep], shared[keep]
        for start in range(0, len(left), CHUNK // FANOUT**2):
            part = slice(start, start + CHUNK // FANOUT**2)
            child = np.arange(FANOUT)
            a = (left[part, None, None] * FANOUT + child[None, :, None] + np.zeros_like(child)).reshape(-1)
            b = (right[part, None, None] * FANOUT + child[None, None, :] + np.zeros_like(child)[:, None]).reshape(-1)
            fits = (a <= b) & (b < len(levels[depth + 1][0]))
            spread = np.repeat(np.arange(len(left[part])), FANOUT**2)[fits]
            stack.append((depth + 1, a[fits], b[fits], found[part][spread], shared[part][spread]))


def _block_masks(distance: int, taken: int = 0) -> list[int]:
    """Bit masks of which at least one covers only equal bits for any two codes within ``distance``.

    With ``taken``, the masks divide the other bits, for codes that are known to agree on those.
    """
    blocks = max(BLOCKS, distance + 1)
    free = [1 << bit for bit in range(64) if not taken >> bit & 1]
    cuts = [len(free) * i // blocks for i in range(blocks + 1)]
    whole = [sum(free[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [taken | sum(chosen) for chosen in combinations(whole, blocks - distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_codes(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of ``codes(node, code)`` within the distance.

    Codes must be distinct. Each lot returns a spanning star instead of its pairs, so a large group of
    near copies gives one link per member and lot.
    """
    masks = _block_masks(distance)
    column = lambda values: F.array(*[F.lit(_signed(mask)) for mask in values])
    bits = F.col("code").bitwiseAND(F.col("mask")).alias("bits")
    dealt = codes.select("node", "code", F.posexplode(column(masks)).alias("lot", "mask")).select("node", "code", "lot", bits)
    large = saved(dealt.groupBy("lot", "bits").agg(F.count("*").alias("n")).where(F.col("n") > LOT_ROWS).drop("n"), "large-lots")
    if not large.isEmpty():
        finer = F.array(*[column(_block_masks(distance, mask)) for mask in masks])
        again = dealt.join(large, ["lot", "bits"], "left_semi").select("node", "code", "lot", F.posexplode(finer[F.col("lot")]).alias("part", "mask"))
        again = again.select("node", "code", ((F.col("lot") + 1) * 1000 + F.col("part")).alias("lot"), bits)
        dealt = dealt.join(large, ["lot", "bits"], "left_anti").select("node", "code", "lot", "bits").union(again)
    dealt = dealt.repartition(F.col("lot"), F.col("bits")).sortWithinPartitions("lot", "bits")

    def search(batches):
        held = None
        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "code", "lot", "bits")]
            rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            if not len(rows[0]):
                continue
            last = (rows[2] != rows[2][-1]) | (rows[3] != rows[3][-1])
            cut = len(last) if not last.any() else int(np.flatnonzero(last)[-1]) + 1
            if not last.any():
                held = rows
                continue
            held = [column[cut:] for column in rows]
            yield from _search_lots(*(column[:cut] for column in rows), distance)
        if held is not None:
            yield from _search_lots(*held, distance)

    return dealt.mapInArrow(search, "a long, b long")


def _search_lots(node, code, lot, bits, distance):
    """Links within each run of equal (lot, bits)."""
    code = code.view(np.uint64)
    change = np.flatnonzero((lot[1:] != lot[:-1]) | (bits[1:] != bits[:-1])) + 1
    starts = np.concatenate([[0], change])
    sizes = np.diff(np.concatenate([starts, [len(code)]]))
    left, right = [], []
    small = sizes <= 2 * FANOUT
    offset = 1
    ends = np.repeat(starts + sizes, sizes)
    inside = np.flatnonzero(np.repeat(small, sizes))
    while len(inside):
        inside = inside[inside + offset < ends[inside]]
        near = np.bitwise_count(code[inside] ^ code[inside + offset]) <= distance
        left.append(node[inside[near]])
        right.append(node[inside[near] + offset])
        offset += 1
    for start, size in zip(starts[~small], sizes[~small]):
        own = slice(start, start + size)
        order = np.argsort(gray_rank(code[own]))
        names, sorted_codes = node[own][order], code[own][order]
        for i, j in close_pairs(sorted_codes, distance):
            a, b = local_stars(names[i], names[j])
            left.append(a)
            right.append(b)
    a, b = local_stars(np.concatenate(left), np.concatenate(right)) if left else (node[:0], node[:0])
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Return (id, fingerprint, component_id, group_code) for every row; component_id is the smallest id reachable.

    ``group_code`` tells groups apart even where one id stands on rows with unlike texts.
    Null and blank texts have fingerprint 0 and link like any other. Repeated rows stay repeated. An
    empty table gives an empty result; other columns of ``docs`` are not looked at.
    """
    marked = saved(
        docs.select(F.col(id_col).alias("id"), fingerprints(shingle)(F.col(text_col)).alias("code")), "fingerprints"
    )
    codes = saved(marked.groupBy("code").agg(F.min("id").alias("least")).withColumn("node", F.col("code")), "codes")
    groups = components(linked_codes(codes.select("code", "node"), distance))
    codes = codes.join(groups, "node", "left").select("code", "least", F.coalesce("component", "node").alias("group_code"))
    least = codes.groupBy("group_code").agg(F.min("least").alias("component_id"))
    return marked.join(codes.join(least, "group_code").drop("least"), "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id", "group_code"
    )
