"""Token files, byte-level BPE and packing against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newslens.llm import byte_bpe, packing, tables, token_files
from newslens.llm.chunk_encoding import RankedEncoder, ranked_encoder, tokenizer_path

# Made-up texts with piled white space, special tokens, control characters and rare letters.
TEXTS = ["", None, "a", "Plain words, twice. Plain words!", " a\n\n b \t\n c\x1c d  ", "x\0y  z\n\n\n",
         "a <|endoftext|>\n\n<|endoftext|>  b", "İstanbul ǅ ﬁ Σς I'm we'LL", "日本語 テスト   123 4567abc", "é å ño",
         "word " * 5000, "no blanks" * 3000]


def _docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def _ids(name: str, text: str | None) -> np.ndarray:
    return np.array(Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids, "<u4")


def test_token_files_give_back_all_ids_in_order(spark, scratch):
    path, name = os.path.join(scratch, "tokens"), "word_bpe_49k.json"
    encoder = partial(token_files.lower_case_words, tokenizer_path(name))
    token_files.write_token_files(_docs(spark), path, encoder, end_id=2, ids_per_file=5000)
    start = 0
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    wanted = [(None, "no id"), *sorted([*enumerate(TEXTS), (3, TEXTS[3])], key=lambda r: r[0])]
    assert len(rows) == len(wanted)
    for row, (doc_id, text) in zip(rows, wanted):
        ids = np.append(_ids(name, text), 2).astype("<u4")
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


def test_known_words_are_merged_once_whatever_their_case_and_punctuation(monkeypatch):
    path, merged = tokenizer_path("word_bpe_49k.json"), []
    encoder = token_files.LowerCaseWordEncoder(path)
    encoder.encode(pa.array(["the élan"]))
    merge = encoder._merge.merge
    monkeypatch.setattr(encoder._merge, "merge", lambda words: merged.extend(words) or merge(words))
    text = "The, ÉLAN. (the) Élan"
    assert encoder.encode(pa.array([text]))[1].tolist() == _ids("word_bpe_49k.json", text).tolist()
    assert sorted(merged) == [",", "."]


def test_spare_memory_goes_back_after_each_batch(monkeypatch):
    released, seen = [], []
    monkeypatch.setattr(tables.pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    for _ in tables.frugal(iter)([1, 2, 3]):
        seen.append(len(released))
    assert seen == [0, 1, 2]


@pytest.mark.parametrize("values", [[], [0], [-5, -5, 7], [0, 0, 0], list(range(0, 10**6, 997)), [-2**62, 2**62]])
def test_elias_fano_finds_every_number(values):
    coded, rest = token_files.EliasFano.from_bytes(memoryview(token_files.EliasFano.of(np.array(values)).to_bytes()))
    assert coded.between(0, len(values)).tolist() == values and not len(rest)
    for first in range(0, len(values), 1 + len(values) // 7):
        for end in (first, first + 1, first + 300, len(values) + 1):
            assert coded.between(first, end).tolist() == values[first:end]
    assert [coded.select(i) for i in range(len(values))] == values
    with pytest.raises(IndexError):
        coded.select(len(values))


def test_byte_bpe_encodes_and_decodes_as_the_library(spark):
    rows = byte_bpe.encode_and_decode(_docs(spark), tokenizer_path("byte_bpe_50k.json")).collect()
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert bytes(row.ids) == _ids("byte_bpe_50k.json", texts[row.doc_id]).tobytes()
        assert row.decoded == (texts[row.doc_id] or "")


def test_fragments_of_many_texts_are_merged_in_one_call(monkeypatch):
    codec, calls = byte_bpe.ForcedBoundaryBpe(tokenizer_path("byte_bpe_50k.json")), []
    merge = codec._merge.encode_to_numpy
    monkeypatch.setattr(codec._merge, "encode_to_numpy", lambda text, **options: calls.append(text) or merge(text, **options))
    texts = [f"new{number}word isn't  İǅ\n" for number in range(500)] + ["", None]
    ends, ids = codec.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, ends)[:-1]] == [_ids("byte_bpe_50k.json", text).tolist() for text in texts]
    assert codec.decode(ends, ids) == [text or "" for text in texts]
    assert len(calls) == 1


@pytest.mark.parametrize("text", ["", "a  \0 b\0\0", "  <|endoftext|> \0\n x", "ab c  " * 60_000, " " * 250_000 + "b", "x" * 250_000 + " y"])
def test_long_texts_and_marks_inside_them_are_encoded_as_the_library_does(text):
    codec = byte_bpe.ForcedBoundaryBpe(tokenizer_path("byte_bpe_50k.json"))
    ends, ids = codec.encode(pa.array([text, "a"]))
    assert ids.tolist() == [*_ids("byte_bpe_50k.json", text), *_ids("byte_bpe_50k.json", "a")]
    assert codec.decode(ends, ids) == [text, "a"]


def test_packing_places_every_token_once(spark):
    encoder = partial(ranked_encoder, tokenizer_path("byte_bpe_50k.json"))
    rows = packing.pack(_docs(spark).where("doc_id != 3"), encoder, end_id=1, capacity=256).collect()
    for doc_id, text in enumerate(TEXTS):
        if doc_id != 3:
            pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
            ids = np.append(_ids("byte_bpe_50k.json", text), 1).astype("<u4").tobytes()
            assert b"".join(bytes(r.ids) for r in pieces) == ids
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 256


def test_a_text_of_new_words_is_encoded_at_once(monkeypatch):
    encoder, calls = RankedEncoder(tokenizer_path("byte_bpe_50k.json")), []
    for name in ("encode", "encode_ordinary", "encode_to_numpy"):
        def counted(text, run=getattr(encoder._ranks, name), **options):
            calls.append(text)
            return run(text, **options)

        monkeypatch.setattr(encoder._ranks, name, counted)
    text = " ".join(f"new{number}word" for number in range(1000))
    assert encoder.encode(pa.array([text]))[1].tolist() == _ids("byte_bpe_50k.json", text).tolist()
    assert calls == [text]


def test_long_runs_keep_their_place_among_a_text_s_words():
    text = "a b " * 20_000 + "c" * 60_000 + "  d<|endoftext|>" + " " * 60_000 + "e\n"
    ends, ids = RankedEncoder(tokenizer_path("byte_bpe_50k.json")).encode(pa.array(["", text, None, "a"]))
    first, last = _ids("byte_bpe_50k.json", text), _ids("byte_bpe_50k.json", "a")
    assert ids.tolist() == [*first, *last]
    assert ends.tolist() == [0, len(first), len(first), len(first) + len(last)]


def test_a_very_long_run_of_blanks_is_packed_as_the_library_encodes_it(spark):
    encoder = partial(ranked_encoder, tokenizer_path("byte_bpe_50k.json"))
    text = "a" + " " * 5_000_000 + "b"
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), encoder, end_id=1).collect()
    ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start))
    assert ids == np.append(_ids("byte_bpe_50k.json", text), 1).astype("<u4").tobytes()


@pytest.mark.parametrize("histogram", [{}, {8: 3}, {1: 1000}, {7: 5, 1: 3}, {5: 9, 4: 2, 3: 11, 1: 1}])
def test_shortest_pack_first_fills_packs_without_overlap(histogram):
    taken: dict[int, list[tuple[int, int]]] = {}
    for length, first, last, copies, sequence, offset in packing.shortest_pack_first(histogram, 8):
        for rank in range(last - first + 1):
            at = offset + rank % copies * length
            taken.setdefault(sequence + rank // copies, []).append((at, at + length))
    assert sum(map(len, taken.values())) == sum(histogram.values())
    for spans in taken.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 8
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_empty_tables(spark, scratch):
    none = _docs(spark).where("false")
    encoder = partial(ranked_encoder, tokenizer_path("byte_bpe_50k.json"))
    assert packing.pack(none, encoder, end_id=1).count() == 0
    assert byte_bpe.encode_and_decode(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    token_files.write_token_files(none, os.path.join(scratch, "none"), encoder, end_id=1)
    assert token_files.read_token_files(spark, os.path.join(scratch, "none")).count() == 0
