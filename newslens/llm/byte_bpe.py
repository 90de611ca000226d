"""Byte-level BPE encoding by forced boundaries, and decoding.

A pair of bytes that stands inside no vocabulary token can never end up in one
token, so every such pair marks a certain cut. The fragments between cuts are
merged independently, those of many texts in one call.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.chunk_encoding import (BYTE_LEVEL_WORDS, BatchEncoder, ByteLevelVocabulary, gathered,
                                         library_tokenizer)
from newslens.llm.tables import frugal, prepare_text_work

WORDS = regex.compile(BYTE_LEVEL_WORDS)
_LONG = 100_000
# Parts of a long text, cut before white space, where no word goes on.
PARTS = regex.compile(rf"(?s).{{0,{_LONG}}}\S(?=\s)|.+?\S(?=\s)|.+")


class ForcedBoundaryBpe(BatchEncoder):
    """Encode and decode as the tokenizer file does, without special tokens added.

    The file's ids must follow its merge order."""

    def __init__(self, path: str):
        self._path, self._vocabulary = path, ByteLevelVocabulary(path)
        self._merge = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x00]+",
                                        mergeable_ranks=self._vocabulary.tokens,
                                        special_tokens=self._vocabulary.special)
        self._joined = np.zeros((256, 256), dtype=bool)
        for token in self._vocabulary.tokens:
            self._joined[list(token[:-1]), list(token[1:])] = True
        pieces = {i: token for token, i in self._vocabulary.tokens.items()}
        pieces |= {i: text.encode() for text, i in self._vocabulary.special.items()}
        table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self._sizes = np.array([len(piece) for piece in table])
        self._bytes = np.frombuffer(b"".join(table), dtype=np.uint8)

    def fragments(self, words: list[str]) -> str:
        """Words, with a NUL between two and wherever neighbouring characters share no token."""
        data = np.frombuffer("\0".join(words).encode(), dtype=np.uint8)
        before, after = data[:-1], data[1:]
        # Cuts inside of a character, before a byte 10xxxxxx, are left out, so that fragments stay text.
        cut = ~self._joined[before, after] & (before != 0) & (after != 0) & (after >> 6 != 2)
        return np.insert(data, np.flatnonzero(cut) + 1, 0).tobytes().decode()

    def _merged(self, words: list[str]) -> np.ndarray:
        return self._merge.encode_to_numpy(self.fragments(words), disallowed_special=())

    def _ids_of(self, texts: list[str]) -> Iterator[np.ndarray]:
        words: list[str] = []
        for text in texts:
            for place, segment in enumerate(self._vocabulary.segments(text)):
                if place % 2 or "\0" in segment:  # a special token, or a text that holds the mark of cuts
                    yield self._merged(words)
                    words = []
                    yield np.array(library_tokenizer(self._path).encode(segment, add_special_tokens=False).ids, "<u4")
                    continue
                for part in PARTS.findall(segment) if len(segment) > _LONG else [segment]:
                    words += WORDS.findall(part)
                    if len(words) > _LONG:
                        yield self._merged(words)
                        words = []
        yield self._merged(words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.fill_null(texts, "")
        ids = np.concatenate([*self._ids_of(texts.to_pylist())])
        # Tokens keep every byte, so a text's last token ends where the text does.
        stops = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        return np.searchsorted(np.cumsum(self._sizes[ids]), stops, side="right"), ids

    def decode(self, ends: np.ndarray, ids: np.ndarray) -> list[str]:
        """The texts of ids, given the end of each text's; bytes that form no character become U+FFFD."""
        data, stops = gathered(self._bytes, self._sizes, ids)
        data, bounds = data.tobytes(), [0, *np.append(0, stops)[ends].tolist()]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def _codec(path: str) -> ForcedBoundaryBpe:
    return ForcedBoundaryBpe(path)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each document's whole text and decode the ids again.

    Returns (doc_id, ids binary, decoded string), one row per input row; ids are
    little-endian unsigned 32-bit integers. A null text counts as empty and gives
    no ids. Other columns of ``docs`` are ignored."""
    prepare_text_work(docs.sparkSession)

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_file)
        for batch in batches:
            for start, end, ends, ids in codec.batches(batch.column(1)):
                parts = np.split(ids, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array([p.tobytes() for p in parts], pa.binary()),
                     pa.array(codec.decode(ends, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary, decoded string")
