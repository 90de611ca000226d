"""Tokenise batches of whole texts, at once or through a bounded memory of their words.

Sub-word tokenisers never merge across the start of white space, so a text can
be cut there. For the slower ones, each batch is cut into chunks and
dictionary-encoded in native code; only chunks not seen before go through the
tokeniser, and the batch's ids are gathered from the chunks' ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

# Each task has a core of its own; the tokenizers library starts no threads beside it.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Unicode's White_Space characters, the class that tokenisers' patterns call \s.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
_RUNS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# How byte-level BPE splits text into words before merging; merges stay inside a word.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer runs without a cut, such as a million blanks, overflow the stack of the ranked encoder's patterns.
_OVERLONG = 50_000
# What a worker remembers of a task's words, in bytes with Python's own share of each entry.
_MEMORY = 16 << 20
_ENTRY = 200
_LONGEST = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Encodes arrays of texts."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The end of each text's ids, and all ids in order. Null texts count as empty."""
        raise NotImplementedError

    def forget(self) -> None:
        """Give back what the encoder remembers of texts, as a worker may go on to other work."""

    def batches(self, texts: pa.Array, limit: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Encode slices of about ``limit`` bytes: (first text, text after the last, ends, ids)."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield start, end, *self.encode(texts.slice(start, end - start))
            start = end


class WordMemoryEncoder(BatchEncoder):
    """Encodes through a memory of words; ``cut`` gives texts' chunks, ``encode`` the ids of new chunks."""

    def __init__(self, cut: Callable[[pa.Array], pa.Array], encode: Callable[[list[str]], list[bytes]],
                 memory: int = _MEMORY):
        # Two generations of words, each up to half the memory: words in use pass on to the next one.
        self._cut, self._encode, self._entries = cut, encode, memory // _ENTRY // 2
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """The ids of distinct chunks as binary values, from memory where it has them."""
        recent, older = self._recent, self._older
        names = chunks.to_numpy(zero_copy_only=False).tolist()
        found = list(map(recent.get, names))
        missing = [at for at, ids in enumerate(found) if ids is None]
        for at in missing:
            found[at] = older.get(names[at])
        new = [at for at in missing if found[at] is None]
        for at, ids in zip(new, self._encode([names[at] for at in new])):
            found[at] = ids
        if len(recent) + len(missing) > self._entries:
            self._recent, self._older = {}, recent
        short = ((names[at], found[at]) for at in missing if len(names[at]) <= _LONGEST)
        self._recent.update(islice(short, self._entries))
        return pa.array(found, pa.large_binary())

    def forget(self) -> None:
        self._recent, self._older = {}, {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = self._cut(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        last = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
        if not len(ids):
            return np.zeros(len(last), dtype=np.int64), np.zeros(0, dtype="<u4")
        _, bounds, data = ids.buffers()
        ends = np.frombuffer(bounds, dtype=np.int64, count=len(ids) + 1) // 4
        return ends[last], np.frombuffer(data or b"", dtype="<u4", count=ends[-1])


def gathered(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variable-length entries put together in ``order``, and the end of each."""
    taken = sizes[order]
    ends = np.cumsum(taken)
    starts = (np.cumsum(sizes) - sizes)[order]
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + taken, taken)
    return values[places], ends


class MergeModel:
    """A tokenizer's BPE model applied to many ready-made words at once."""

    def __init__(self, model: models.BPE):
        self._tokenizer = Tokenizer(model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
        suffix = model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        # Where a vocabulary marks the ends of words, the ids alone tell them.
        self._marked = bool(vocabulary) and all(letter + suffix in vocabulary for letter in byte_letters())
        if self._marked:
            self._last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self._last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def merge(self, words: list[str]) -> list[bytes]:
        """Each word's ids; words are in byte letters, and none may be empty."""
        merged = []
        for start in range(0, len(words), 2000):
            part = words[start:start + 2000]
            if self._marked:
                found, = self._tokenizer.encode_batch_fast(["\n".join(part)], add_special_tokens=False)
                ids = np.array(found.ids, dtype="<u4")
                ends = np.append(0, np.flatnonzero(self._last[ids]) + 1) * 4
            else:
                found = self._tokenizer.encode("\n".join(part), add_special_tokens=False)
                ids = np.array(found.ids, dtype="<u4")
                ends = np.searchsorted(np.array(found.word_ids), np.arange(len(part) + 1)) * 4
            ids, ends = ids.tobytes(), ends.tolist()
            merged += [ids[a:b] for a, b in zip(ends, ends[1:])]
        return merged


class ByteLevelVocabulary:
    """The byte strings, special tokens and ids of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        of_letter = {letter: value for value, letter in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {bytes(of_letter[c] for c in token): i
                       for token, i in content["model"]["vocab"].items() if token not in self.special}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def segments(self, text: str) -> list[str]:
        """Ordinary text at even places, special tokens between."""
        if self._special is None or not any(s in text for s in self.special):
            return [text]
        return self._special.split(text)


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class RankedEncoder(BatchEncoder):
    """A byte-level BPE file whose ids follow its merge order, encoded through ranks.

    Merging this way is cheaper than looking words up, so whole texts are encoded at once."""

    def __init__(self, path: str):
        self._path = path
        vocabulary = ByteLevelVocabulary(path)
        self._ranks = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_WORDS,
                                        mergeable_ranks=vocabulary.tokens, special_tokens=vocabulary.special)

    def _ids_of(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for run in _RUNS.finditer(text) if len(text) > _OVERLONG else ():
            if run.end() - run.start() > _OVERLONG:
                parts += [self._ranks.encode_to_numpy(text[start:run.start()], allowed_special="all"),
                          library_tokenizer(self._path).encode(run.group(), add_special_tokens=False).ids]
                start = run.end()
        rest = self._ranks.encode_to_numpy(text[start:], allowed_special="all")
        return np.concatenate([*parts, rest]).astype("<u4") if parts else rest

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids_of(text or "") for text in texts.to_pylist()]
        return np.cumsum([len(part) for part in ids], dtype=np.int64), np.concatenate([np.zeros(0, "<u4"), *ids])


@lru_cache(maxsize=1)
def library_tokenizer(path: str) -> Tokenizer:
    """A tokenizer file as its own library runs it, for whole texts."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def ranked_encoder(path: str) -> RankedEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return RankedEncoder(path)
