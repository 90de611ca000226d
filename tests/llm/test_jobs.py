"""The ready jobs over whole tables, column by column against plain statements of their rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from urllib.parse import urlsplit

import numpy as np
import pytest
from tokenizers import Tokenizer

from newslens.llm import jobs
from newslens.llm.chunk_encoding import tokenizer_path

WORD = re.compile("[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Invented texts: prose, copies, junk, marks, other scripts, blanks and nothing."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 8))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.choice([30, 120, 400, 3000]))) + "." for _ in range(24)]
    odd = [None, "", " \n ", "日本語 テスト\n" * 40, "LOUD WORDS HERE " * 60, "price | $5 & more " * 30, "Buy now " * 80, "É è  x"]
    return prose + odd + [prose[0], prose[3] + " end", prose[0], ""]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(12)
    texts = {7 * at + 1: text for at, text in enumerate(_texts())}
    docs = [(doc_id, text, rng.choice(["en", "de", None]), rng.choice(["one", "two"]), 0) for doc_id, text in texts.items()]
    labels = [(doc_id, int("LOUD" not in (text or "") and "Buy" not in (text or "")), int(doc_id % 5 == 0))
              for doc_id, text in texts.items() if doc_id % 3]
    urls = ["http://a.net/x", "HTTPS://Sub.Example.NET/en/1?q=/de/#f", "http://example.net/EN/", "http://example.com/de/a",
            "http://example.com/fr/", "http://x.org/fr/", "ftp://x.org/de/", "http://x.org?/fr/", "net/", None, "", "http://net",
            "http://notexample.com/de/", "x://a.net/://b.com/"]
    vectors = [(i, [rng.gauss(0, 1) for _ in range(6)], rng.randrange(3)) for i in range(260)]
    vectors += [(1000, None, 1), (1050, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1100, [float("nan")] * 6, 1),
                (1150, [float("inf")] * 6, 1), (1200, [0.5] * 6, None)]
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("pages", list(enumerate(urls)), "page_id long, url string"),
                               ("embeddings", vectors, "vec_id long, embedding array<float>, label int")):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, texts, docs, labels, urls


def _ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def _bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_token_file_boundaries(spark, tables):
    start, wanted = 0, {}
    for doc_id, text in sorted(tables[1].items()):
        ids = [*_ids("word_bpe_49k.json", text), 2]
        wanted[doc_id] = (start, len(ids), zlib.crc32(_bytes(ids)))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.token_file_boundaries(spark, tables[0]).collect()} == wanted


def test_packed_sequences(spark, tables):
    rows = sorted(jobs.packed_sequences(spark, tables[0]).collect(), key=lambda r: (r.doc_id, r.start))
    for doc_id, text in tables[1].items():
        ids, pieces = [*_ids("byte_bpe_50k.json", text), 1], [r for r in rows if r.doc_id == doc_id]
        assert sum(r.length for r in pieces) == len(ids) and {r.doc_tokens for r in pieces} == {len(ids)}
        for at, r in enumerate(pieces):
            assert r.start == sum(p.length for p in pieces[:at])
            assert r.ids_crc32 == zlib.crc32(_bytes(ids[r.start:r.start + r.length]))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    # One sequence more than the tokens need at least.
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(ends.values()) // 2048) + 1


def test_byte_bpe_round_trip(spark, tables):
    wanted = {}
    for doc_id, text in tables[1].items():
        ids = _ids("byte_bpe_50k.json", text)
        wanted[doc_id] = (len(ids), hashlib.sha256(_bytes(ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256)
            for r in jobs.byte_bpe_round_trip(spark, tables[0]).collect()} == wanted


def test_page_url_verdicts(spark, tables):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    rows = {r.page_id: r for r in jobs.page_url_verdicts(spark, tables[0]).collect()}
    assert len(rows) == len(tables[4])
    for page_id, url in enumerate(tables[4]):
        host = path = ""
        if url and "://" in url:
            parts = urlsplit("http://" + url.split("://", 1)[1])
            host, path = parts.netloc.lower(), parts.path
        fits = [(len(h + p), h + p, verdict) for (h, p), verdict in rules.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (rows[page_id].host, rows[page_id].path, rows[page_id].rule, rows[page_id].verdict) == (host, path, rule, verdict)


def _whole_vectors(spark, folder) -> list[tuple[int, int | None, np.ndarray]]:
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return [(r.vec_id, r.label, np.floor(256 * np.array(r.embedding, dtype=float)).astype(int)) for r in rows
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]


def test_nearest_vectors(spark, tables):
    vectors = _whole_vectors(spark, tables[0])
    wanted = {(q, rank, i, score) for q, _, v in vectors if q % 50 == 0 for rank, (score, i) in enumerate(
        [(-minus, i) for minus, i in sorted((-int(v @ w), i) for i, _, w in vectors if i != q)[:5]], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in jobs.nearest_vectors(spark, tables[0]).collect()} == wanted


def test_hard_negatives_of_anchors(spark, tables):
    vectors = [(i, (label + 1) % 10 if i % 7 == 0 else label, v) for i, label, v in _whole_vectors(spark, tables[0])
               if label is not None]
    wanted = set()
    for anchor, label, v in vectors:
        if anchor % 100 == 0:
            ranked = sorted((-int(v @ w), i, other) for i, other, w in vectors if i != anchor)
            for minus, positive, _ in [row for row in ranked if row[2] == label][:5]:
                hard = [(-m, i) for m, i, other in ranked if other != label and 80 * -minus <= 100 * -m <= 100 * -minus][:5]
                wanted |= {(anchor, positive, rank, i, -minus, score) for rank, (score, i) in enumerate(hard, 1)}
    got = jobs.hard_negatives_of_anchors(spark, tables[0]).collect()
    assert wanted and {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score)
                       for r in got} == wanted


def test_edited_text_fingerprints(spark, tables):
    texts = {doc_id: text or "" for doc_id, text in tables[1].items()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    rows = {r.doc_id: r for r in jobs.edited_text_fingerprints(spark, tables[0]).collect()}
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        row, third = rows[doc_id], len(text) // 3
        edited = text[:len(text) - third] + texts[following[doc_id]][:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert edited != text or (row.near_edited == 1 and row.fingerprint == row.edited_fingerprint)
    assert len({(texts[i], r.fingerprint) for i, r in rows.items()}) == len(set(texts.values()))


def test_shingle_classes(spark, tables):
    sets = {}
    for doc_id, text in tables[1].items():
        words = [w.lower() if w.isascii() else w for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    least = {doc_id: min([other for other in sets if sets[doc_id] and 100 * len(sets[doc_id] & sets[other])
                          >= 90 * len(sets[doc_id] | sets[other])], default=doc_id) for doc_id in sets}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.shingle_classes(spark, tables[0]).collect()} == {
        doc_id: (len(sets[doc_id]), least[doc_id]) for doc_id in sets}


def test_quality_scores(spark, tables):
    rows = {r.doc_id: r for r in jobs.quality_scores(spark, tables[0]).collect()}
    assert set(rows) == set(tables[1])
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)


def test_filter_interactions_start_with_each_filters_own_failures(spark, tables):
    first: dict[str, int] = {}
    for doc_id, text in sorted(tables[1].items()):
        first.setdefault(text or "", doc_id)
    wanted: dict[tuple[str, str], int] = {}
    for doc_id, text, lang, *_ in tables[2]:
        text = text or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < doc_id}
        for name, fails in failed.items():
            wanted[lang or "", name] = wanted.get((lang or "", name), 0) + fails
    rows = jobs.filter_interactions(spark, tables[0]).where("step = 1").collect()
    assert {(r.part, r.filter_order[0], r.removed) for r in rows} == {(*key, count) for key, count in wanted.items()}


def test_outlying_documents(spark, tables):
    rows = {r.doc_id: r for r in jobs.outlying_documents(spark, tables[0]).collect()}
    assert set(rows) == set(tables[1])
    for doc_id, text in tables[1].items():
        row = rows[doc_id]
        assert row.n_words == len(WORD.findall(text or ""))
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_passage_free_documents(spark, tables):
    rows = {r.doc_id: r for r in jobs.passage_free_documents(spark, tables[0]).collect()}
    first: dict[str, int] = {}
    for doc_id, text in sorted(tables[1].items()):
        again = first.setdefault(text or "", doc_id) != doc_id and len((text or "").split()) >= 50
        assert rows[doc_id].text == ("" if again else text)
