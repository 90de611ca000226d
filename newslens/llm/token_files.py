"""Token-id files: one id array per file with Elias-Fano document boundaries.

Documents are sorted by doc_id over all files. A file holds, after a header,
two Elias-Fano sequences (the document ids and the places where documents
start) and the ids of all its documents in one array of two- or four-byte
integers. Elias-Fano keeps each number's low bits packed and its high bits in
unary, about two bits above the minimum, and finds the i-th number by
selecting the i-th set bit from a sparse directory.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newslens.llm.chunk_encoding import BatchEncoder, MergeModel, WordMemoryEncoder, byte_letters
from newslens.llm.tables import frugal, prepare_text_work, stored
from newslens.operators.joins import broadcast_if_small

# Big-endian: magic, task, file of the task, ids, documents, documents without id, bytes an id.
HEADER = struct.Struct(">8sQQQQQQ")
MAGIC = b"TOKFILE1"
_DIRECTORY = 256
_READ_DOCS = 4096  # documents read from a file at a time
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


class EliasFano:
    """A sequence of integers that never falls, with random access."""

    _HEAD = struct.Struct("<qQBQ")

    def __init__(self, base: int, count: int, width: int, low: np.ndarray, high: np.ndarray, directory: np.ndarray):
        self.base, self.count, self.width = base, count, width
        self.low, self.high, self.directory = low, high, directory

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        if not len(values):
            return cls(0, 0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        gaps = values.astype(np.uint64) - values[:1].astype(np.uint64)
        width = max(0, (int(gaps[-1]) // len(gaps)).bit_length() - 1)
        bits = np.unpackbits(gaps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width]
        places = (gaps >> np.uint64(width)).astype(np.int64) + np.arange(len(gaps))
        unary = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
        unary[places] = 1
        return cls(int(values[0]), len(values), width, np.packbits(bits.ravel(), bitorder="little"),
                   np.packbits(unary, bitorder="little"), places[::_DIRECTORY].astype(np.uint32))

    def _join(self, place: int, index: int) -> int:
        first = index * self.width
        chunk = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little")
        low = chunk >> first % 8 & (1 << self.width) - 1
        value = self.base + (place - index << self.width | low)
        return value

    def select(self, index: int) -> int:
        """The number at ``index``: its high bits are where the unary part has its
        set bit of that index, found by counting bits from the nearest directory entry."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        place, left = int(self.directory[index // _DIRECTORY]), index % _DIRECTORY
        byte = place // 8
        left += int(_ONES[self.high[byte] & (1 << place % 8) - 1])
        while left >= _ONES[self.high[byte]]:
            left -= int(_ONES[self.high[byte]])
            byte += 1
        inside = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left]
        return self._join(byte * 8 + int(inside), index)

    def between(self, first: int, end: int) -> np.ndarray:
        """The numbers at ``first`` up to ``end``, without it: selected together, from the
        nearest directory entries on."""
        end = min(end, self.count)
        if first >= end:
            return np.zeros(0, dtype=np.int64)
        start, after = int(self.directory[first // _DIRECTORY]), -(-end // _DIRECTORY)
        stop = int(self.directory[after]) // 8 + 1 if after < len(self.directory) else len(self.high)
        places = np.flatnonzero(np.unpackbits(self.high[start // 8:stop], bitorder="little")) + start // 8 * 8
        places = places[np.searchsorted(places, start) + first % _DIRECTORY:][:end - first]
        gaps = (places - np.arange(first, end)).astype(np.uint64) << np.uint64(self.width)
        if self.width:
            bit = first * self.width
            bits = np.unpackbits(self.low[bit // 8:(end * self.width + 7) // 8], bitorder="little")[bit % 8:]
            full = np.zeros((end - first, 64), dtype=np.uint8)
            full[:, :self.width] = bits[:(end - first) * self.width].reshape(end - first, -1)
            gaps |= np.packbits(full, axis=1, bitorder="little").view("<u8").ravel()
        return (gaps + np.int64(self.base).astype(np.uint64)).astype(np.int64)

    def to_bytes(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.directory.astype("<u4").tobytes()]
        return self._HEAD.pack(self.base, self.count, self.width, len(parts[1])) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """Read a sequence and return what follows it."""
        base, count, width, high = cls._HEAD.unpack_from(data)
        sizes = [(count * width + 7) // 8, high, -(-count // _DIRECTORY) * 4]
        parts, data = [], data[cls._HEAD.size:]
        for size, kind in zip(sizes, (np.uint8, np.uint8, np.dtype("<u4"))):
            parts.append(np.frombuffer(data[:size], dtype=kind))
            data = data[size:]
        return cls(base, count, width, *parts), data


def token_file(doc_ids: list[int | None], tokens: list[bytes], task: int, number: int) -> bytes:
    """One file of documents sorted by id, those without an id first."""
    ids = np.frombuffer(b"".join(tokens), dtype="<u4")
    size = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    known = [d for d in doc_ids if d is not None]
    starts = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.cumsum([len(t) // 4 for t in tokens], out=starts[1:])
    head = HEADER.pack(MAGIC, task, number, len(ids), len(doc_ids), len(doc_ids) - len(known), size)
    return b"".join([head, EliasFano.of(np.array(known, dtype=np.int64)).to_bytes(),
                     EliasFano.of(starts).to_bytes(), ids.astype(f"<u{size}").tobytes()])


def open_token_file(content: bytes) -> tuple[int, EliasFano, EliasFano, np.ndarray]:
    """How many documents without id come first, the ids of the others, the starts of
    all documents (with the end), and the token ids."""
    _, _, _, total, documents, unnamed, size = HEADER.unpack_from(content)
    known, rest = EliasFano.from_bytes(memoryview(content)[HEADER.size:])
    starts, rest = EliasFano.from_bytes(rest)
    return unnamed, known, starts, np.frombuffer(rest[:total * size], dtype=f"<u{size}")


def write_token_files(docs: DataFrame, path: str, encoder: Callable[[], BatchEncoder], end_id: int,
                      ids_per_file: int = 4_000_000) -> None:
    """Encode every whole text, append ``end_id`` and write token-id files to ``path``.

    ``encoder`` gives the executors' encoder. A null text counts as empty; rows
    without doc_id come first; rows that share a doc_id follow each other by text.
    A document is never split over files, so a very long one makes a larger file.
    Files go through Spark's own writer, which commits each task once however
    often it runs, to any file system Spark knows."""
    prepare_text_work(docs.sparkSession)
    end_id_bytes = end_id.to_bytes(4, "little")

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        tokens: list[bytes] = []
        for batch in batches:
            for start, end, ends, ids in encoder().batches(batch.column(1), limit=4 << 20):
                names += batch.column(0).slice(start, end - start).to_pylist()
                tokens += [part.tobytes() + end_id_bytes for part in np.split(ids, ends[:-1])]
                held += len(ids) + len(ends)
                if held >= ids_per_file:
                    yield pa.RecordBatch.from_pydict({"file": [token_file(names, tokens, task, number)]})
                    names, tokens, number, held = [], [], number + 1, 0
        if names:
            yield pa.RecordBatch.from_pydict({"file": [token_file(names, tokens, task, number)]})

    files = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(run, "file binary"))
    # The text writer puts a string's bytes out unchanged, one row per file here.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token-id files: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before it over all files; ``ids``
    holds little-endian unsigned 32-bit integers."""
    prepare_text_work(spark)
    content = spark.read.format("binaryFile").load(path).select("content")

    def number(field: int):
        return F.conv(F.hex(F.substring("content", 9 + 8 * field, 8)), 16, 10).cast("long")

    # One row per file, so a single ordered sum over them stays small.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    totals = content.select(number(0).alias("task"), number(1).alias("number"), number(2).alias("total"))
    bases = stored(totals.select("task", "number", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")),
                   "token-file-bases")
    files = content.select(number(0).alias("task"), number(1).alias("number"), "content").join(
        broadcast_if_small(bases), ["task", "number"])

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, file in zip(batch.column(0).to_pylist(), batch.column(1)):
                unnamed, known, starts, ids = open_token_file(file.as_py())
                for first in range(0, starts.count - 1, _READ_DOCS):
                    places = starts.between(first, first + _READ_DOCS + 1)
                    end = first + len(places) - 1
                    names = [None] * (min(end, unnamed) - first) + known.between(
                        max(first - unnamed, 0), max(end - unnamed, 0)).tolist()
                    ends = pa.array((places - places[0]) * 4, pa.int64()).buffers()[1]
                    wide = pa.py_buffer(ids[places[0]:places[-1]].astype("<u4").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int64()), pa.array(places[:-1] + base), pa.array(np.diff(places)),
                         pa.Array.from_buffers(pa.large_binary(), len(names), [None, ends, wide]).cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return files.select("base", "content").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


class LowerCaseWordEncoder(WordMemoryEncoder):
    """A tokenizer that drops white space and letter case, through its library's own parts.

    Plain words and the punctuation behind them go apart, in lower case, straight to the
    merging model; all else goes through the whole tokenizer, chunk by chunk. Words stay in
    memory for a worker's next tasks."""

    _LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
    _MARKS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c not in "'<")
    _PLAIN = re.compile(f"[{_LETTERS}]+|[{re.escape(_MARKS)}]+")

    def __init__(self, path: str):
        super().__init__(pc.ascii_split_whitespace, self._new_parts, memory=80 << 20)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge, self._letters = MergeModel(self._tokenizer.model), byte_letters()

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        marks = pc.utf8_ltrim(chunks, characters=self._LETTERS)
        plain = pc.equal(pc.ascii_rtrim(marks, characters=self._MARKS), "")
        words = pc.utf8_lower(pc.ascii_rtrim(chunks, characters=self._MARKS))
        parts = pa.concat_arrays([pc.if_else(plain, words, chunks), pc.if_else(plain, marks, "")]).dictionary_encode()
        ids = super()._ids_of(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[:len(chunks)], ids[len(chunks):], pa.scalar(b"", ids.type))

    def _new_parts(self, parts: list[str]) -> list[bytes]:
        table = self._letters
        plain = [part for part in parts if self._PLAIN.fullmatch(part)]
        coded = [part if part.isascii() else "".join([table[b] for b in part.encode()]) for part in plain]
        ids = dict(zip(plain, self._merge.merge(coded))) | {"": b""}
        return [ids[part] if part in ids else np.array(
            self._tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes() for part in parts]


@lru_cache(maxsize=2)
def lower_case_words(path: str) -> LowerCaseWordEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return LowerCaseWordEncoder(path)
