"""Token ids of a corpus in shard files that can be searched without unpacking them.

A shard is a wavelet matrix: one plane of bits per binary digit of the ids, each plane ordered by the
digits before it, with counts of ones that make rank and select quick. One file answers which token
stands at a place, how often a token occurs in a range, and where. Planes are compressed one by one.
"""

from __future__ import annotations

import json
import os
import posixpath
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelprep.llm.spans import ragged, slices, span_strings, text_bytes, text_bytes_of
from panelprep.llm.tables import saved
from panelprep.session import shared_path

MAGIC = b"WAVELET1"
#: Ids of a shard, but for its last document; texts are encoded in slices of so many bytes.
SHARD_IDS = 1 << 20
TEXT_BYTES = 4 << 20
#: Stands for a null key in the files.
NO_KEY = np.iinfo(np.int64).min
KNOWN_WORDS = 1 << 19
WORDS_AT_ONCE = 4096
WORD_BITS = 64


class WaveletMatrix:
    """Ids as bit planes, the highest digit first; ``zeros[level]`` places of a plane hold a 0."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.counts = [np.concatenate([[0], np.cumsum(np.bitwise_count(plane), dtype=np.int64)]) for plane in planes]
        self.zeros = [size - int(count[-1]) for count in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16) if digits <= 16 else ids
        planes = []
        for digit in range(digits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << digit)) != 0
            packed = np.packbits(ones, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view("<u8"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def _ones(self, level: int, place: int) -> int:
        """Ones among the first ``place`` bits of a plane."""
        word, rest = divmod(place, WORD_BITS)
        part = int(self.planes[level][word]) & ((1 << rest) - 1) if rest else 0
        return int(self.counts[level][word]) + part.bit_count()

    def token(self, place: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place // WORD_BITS]) >> place % WORD_BITS & 1
            ones = self._ones(level, place)
            value, place = value << 1 | bit, self.zeros[level] + ones if bit else place - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token among the places ``start <= place < end``."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def places(self, token: int) -> list[int]:
        """All places of a token in ascending order."""
        return [self._select(token, place) for place in range(*self._range(token, 0, self.size))]

    def _select(self, token: int, place: int) -> int:
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            rank = place - self.zeros[level] if one else place
            counts = self.counts[level] if one else np.arange(len(self.counts[level])) * WORD_BITS - self.counts[level]
            word = int(np.searchsorted(counts, rank, "right")) - 1
            bits = int(self.planes[level][word]) if one else ~int(self.planes[level][word])
            for _ in range(rank - int(counts[word])):
                bits &= bits - 1
            place = word * WORD_BITS + (bits & -bits).bit_length() - 1
        return place

    def ids(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").astype(bool)
            below, values = values, np.empty_like(values)
            values[~ones] = below[: self.zeros[level]]
            values[ones] = below[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
        return values


def pack(ids: np.ndarray, keys: np.ndarray, ends: np.ndarray, before: int = 0) -> bytes:
    """A shard file: header with the number of ids ``before`` it in its part, document keys, their end places, and the planes."""
    matrix = WaveletMatrix.build(ids)
    press = zstandard.ZstdCompressor(level=1)
    parts = [press.compress(np.ascontiguousarray(part).tobytes()) for part in (keys.astype("<i8"), ends.astype("<i8"), *matrix.planes)]
    header = json.dumps({"size": matrix.size, "before": before, "parts": [len(part) for part in parts]}).encode()
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *parts])


def unpack(content: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray, int]:
    """The wavelet matrix of a shard file, the keys of its documents, their end places, and the ids before it in its part."""
    if content[:8] != MAGIC:
        raise ValueError("not a token shard")
    at = 12 + int.from_bytes(content[8:12], "little")
    header = json.loads(content[12:at])
    parts = []
    for size in header["parts"]:
        parts.append(zstandard.ZstdDecompressor().decompress(content[at : at + size]))
        at += size
    keys, ends = np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<i8")
    return WaveletMatrix(header["size"], [np.frombuffer(part, "<u8") for part in parts[2:]]), keys, ends, header["before"]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file. It works in the thread that calls it, since Spark has a task on every core already."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


class KnownWords:
    """Words tokenized before with their ids, kept in a few flat arrays: Python objects would take several times the memory."""

    def __init__(self, model: Tokenizer):
        self.model = model
        spelled = model.get_vocab()
        self.token_bytes = np.ones(max(spelled.values()) + 1, np.int64)
        self.token_bytes[list(spelled.values())] = list(map(len, spelled))
        for number, token in model.get_added_tokens_decoder().items():
            self.token_bytes[number] = len(token.content.encode())
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, words: pa.Array) -> np.ndarray:
        """Number of every word, all different; ``ids[ends[number] : ends[number + 1]]`` are its ids.

        New words are tokenized and added. Before they would grow too many, all earlier ones are forgotten.
        """
        numbers = pc.index_in(words, value_set=self.words)
        if len(self.words) + numbers.null_count > KNOWN_WORDS:
            self.forget()
            numbers = pa.nulls(len(words), pa.int32())
        fresh = numbers.is_null().to_numpy(zero_copy_only=False)
        numbers = numbers.fill_null(0).to_numpy(zero_copy_only=False).copy()
        numbers[fresh] = len(self.words) + np.arange(np.count_nonzero(fresh))
        if fresh.any():
            new = words.filter(pa.array(fresh))
            ids, ends = self._tokenized(*text_bytes_of(new))
            self.words = pa.concat_arrays([self.words, new])
            self.ends = np.concatenate([self.ends, ends + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        return numbers

    def _tokenized(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words between ``bounds``, and the end place of each word's ids.

        Neighbours between which pre-tokenization cuts anyway are tokenized as one text, which saves the cost of a call for each.
        """
        apart = np.ones(len(data) + 1, bool)
        apart[_splits(data)] = False
        apart = apart[bounds]
        apart[::WORDS_AT_ONCE] = apart[-1] = True
        edges, raw = bounds[apart].tolist(), data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(edges[:-1], edges[1:])]
        ids = [np.zeros(0, np.uint32)]
        for start in range(0, len(texts), WORDS_AT_ONCE):
            ids += [np.array(code.ids, np.uint32) for code in self.model.encode_batch_fast(texts[start : start + WORDS_AT_ONCE], add_special_tokens=False)]
        ids = np.concatenate(ids)
        return ids, np.searchsorted(np.cumsum(self.token_bytes[ids]), bounds[1:]) + 1


@lru_cache(maxsize=2)
def known_words(path: str) -> KnownWords:
    """Words met before; kept for as long as the Python worker lives, over all its tasks."""
    return KnownWords(tokenizer(path))


def _character_kinds() -> np.ndarray:
    """Kind of each ASCII byte: letter, digit or mark; 0 for white space, for parts of characters and for bytes next to which nothing is cut."""
    table = np.zeros(256, np.uint8)
    table[33:127] = 3
    table[48:58], table[65:91], table[97:123] = 2, 1, 1
    # an apostrophe may start a contraction, and the others stand inside the names of special tokens
    table[list(b"'|_<>[]")] = 0
    return table


KINDS = _character_kinds()


def _splits(data: np.ndarray) -> np.ndarray:
    """Places before which byte-level pre-tokenization always cuts: a space after a visible character, and a change between
    letters, digits and marks.

    Only ASCII characters and Latin letters with marks (two bytes from 0xC3 on, but for the signs for times and divided by) are
    looked at; a missed cut does no harm.
    """
    kinds = KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = 1
    visible = (kinds > 0) | (data > 32) & (data < 127)
    change = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    return np.flatnonzero(change | (data[1:] == 32) & visible[:-1]) + 1


def encode(known: KnownWords, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, ``end_id`` after each, and the end place of each text. Every distinct word is tokenized once."""
    data, offsets = text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[_splits(data)] = True
    bounds = np.flatnonzero(cut)
    ids, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    if len(bounds) > 1:
        words = span_strings(data, bounds).dictionary_encode()
        numbers = known.find(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
        counts = np.diff(known.ends)[numbers]
        ids = known.ids[ragged(known.ends[numbers], counts, np.int32)]
    ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(bounds, offsets[1:])]
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(texts) + 1)


def _store(path: str):
    """File system and path of a folder or file given as a path or address."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _gathered(batches):
    """The batches joined to larger ones of up to ``TEXT_BYTES``, so that a word is looked up once for more text."""
    held = []
    for batch in batches:
        if held and sum(own.nbytes for own in held) + batch.nbytes > TEXT_BYTES:
            yield pa.concat_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> DataFrame:
    """Write the texts in ascending id order as shard files below ``folder``; return (part, path).

    A null text counts as empty; null ids come first. Repeated rows are all written. Every task writes one part in shards of
    about ``SHARD_IDS`` ids; a repeated task writes the same files again under the same names.
    """
    ordered = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")

    def write(batches):
        part = TaskContext.get().partitionId()
        known = known_words(tokenizer_file)
        store, root = _store(folder)
        store.create_dir(root)
        waiting, shard, before = [], 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal shard, before
            keys, ids, sizes = (np.concatenate(column) for column in zip(*waiting))
            name = posixpath.join(root, f"{part:06d}-{shard:06d}.tokens")
            fresh = f"{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(fresh) as file:
                file.write(pack(ids, keys, np.cumsum(sizes), before))
            store.move(fresh, name)
            waiting.clear()
            shard, before = shard + 1, before + len(ids)
            return pa.RecordBatch.from_pydict({"part": [part], "path": [name]})

        for batch in _gathered(batches):
            at = 0
            for texts in slices(batch.column("text"), TEXT_BYTES):
                keys = batch.column("key").slice(at, len(texts)).cast(pa.int64()).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
                at += len(texts)
                ids, ends = encode(known, texts, end_id)
                waiting.append((keys, ids, np.diff(ends, prepend=0)))
                if sum(len(ids) for _, ids, _ in waiting) >= SHARD_IDS:
                    yield flush()
        if waiting:
            yield flush()

    return saved(ordered.mapInArrow(write, "part long, path string"), "shards")


def read_shards(shards: DataFrame, folder: str, files_per_task: int = 4) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32) of every document from the shard files, ``start`` counted over all shards."""

    def read(batches):
        store, _ = _store(folder)
        for batch in batches:
            for part, path in zip(*(batch.column(c).to_pylist() for c in ("part", "path"))):
                with store.open_input_stream(path) as file:
                    matrix, keys, ends, before = unpack(file.read())
                raw = memoryview(matrix.ids().astype("<u4").tobytes())
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(keys), part), "doc_id": pa.array(keys, mask=keys == NO_KEY),
                    "place": before + starts, "n_tokens": ends - starts, "ids_crc32": np.array(sums, np.int64),
                })

    files = shards.repartition(1 + shards.count() // files_per_task, F.col("path"))
    found = saved(files.mapInArrow(read, "part long, doc_id long, place long, n_tokens long, ids_crc32 long"), "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = saved(parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")), "parts")
    return found.join(parts, "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_digest(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shard files below the shared folder and return what :func:`read_shards` finds in them."""
    folder = shared_path(docs.sparkSession, "llm", f"tokens-{uuid.uuid4().hex}")
    return read_shards(write_shards(docs, folder, tokenizer_file, id_col, text_col), folder)
