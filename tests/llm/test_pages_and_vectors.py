"""URL rules, archive derivatives and vector search on small invented rows."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm.url_rules import judge_urls
from newslens.llm.vector_search import top_k
from newslens.llm.warc_derivatives import derive, derived_records, digest, headers, plain_text, warc_record

RULES = """SELECT * FROM VALUES ('block', 'net', '/'), ('allow', 'a.net', '/en/'), ('block', 'a.net', '/en/x'),
           ('block', 'b.org', ''), ('allow', 'b.org', ''), ('block', NULL, '/') AS rules(verdict, host, path)"""


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://a.net/en/1?q#f", "a.net/en/", "allow"), ("HTTP://WWW.A.NET/en/xyz", "a.net/en/x", "block"),
    ("http://a.net/EN/", "net/", "block"), ("http://a.net", None, "allow"), ("http://xnet/", None, "allow"),
    ("http://b.org?x", "b.org", "block"), ("b.org/none", None, "allow"), (None, None, "allow"), ("", None, "allow"),
])
def test_the_longest_fitting_rule_decides(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x")], "page_id long, url string, verdict string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, spark.sql(RULES)).collect()] == [(rule, verdict)] * 2


def test_a_response_gives_linked_records(spark):
    # An invented page.
    page = b"<title>T</title><script>no</script><p>One &amp; <b>two</b><br>three <a href='/x'>link</a>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + page
    record = warc_record("response", [("WARC-Record-ID", "<urn:x:1>"), ("WARC-Target-URI", "http://a/"),
                                      ("WARC-Payload-Digest", digest(page))], "application/http", block)
    about, text = derive(record)
    assert about["refers_to"] == text["refers_to"] == "<urn:x:1>" and text["target_uri"] == "http://a/"
    first, fields, body = headers(text["record"])
    assert first == "WARC/1.1" and body == b"T\nOne & two\nthree link\r\n\r\n"
    assert dict(fields)["Content-Length"] == str(len(body) - 4)
    assert digest(page) in about["record"].decode() and "outlink: /x" in about["record"].decode()
    assert text["record_id"] in about["record"].decode()
    rows = [(record,), (None,), (b"",), (b"junk",), (record.replace(b"response", b"request"),)]
    assert derived_records(spark.createDataFrame(rows, "record binary")).count() == 2
    assert plain_text("a < b &lt;c") == "a < b <c"


def test_a_long_page_of_unclosed_tags_takes_linear_time():
    # Made-up broken pages of about a megabyte.
    for tag in ("<a ", "<p ", "<b x='1' "):
        page = ("<p>start" + tag * (1_000_000 // len(tag))).encode()
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
        record = warc_record("response", [("WARC-Record-ID", "<urn:x:1>")], "application/http", block)
        start = time.perf_counter()
        assert len(derive(record)) == 2
        assert time.perf_counter() - start < 5


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 5))
    rows = [(i // 2 * 2 if i < 20 else i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [1, None, 2, 3, 4]), (None, [1] * 5)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>")
    got: dict[int, list] = {}
    for r in top_k(frame, F.col("vec_id") % 10 == 0, 4, shard_rows=16, query_rows=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    want: dict[int, list] = {}
    for at, (query, vector) in enumerate(rows):
        if query % 10 == 0:
            found = sorted((-int(np.dot(vector, v)), i) for other, (i, v) in enumerate(rows) if other != at)[:4]
            want.setdefault(query, []).extend((rank, *hit) for rank, hit in enumerate(found, 1))
    assert {q: sorted(hits) for q, hits in got.items()} == {q: sorted(hits) for q, hits in want.items()}
    assert top_k(frame.where("false"), F.lit(True), 4).count() == 0
    big = spark.createDataFrame([(1, [2**30, 1]), (2, [2**30, 1])], "vec_id long, embedding array<long>")
    assert top_k(big, F.lit(True), 1).first().score == 2**60 + 1


def test_a_vector_of_another_length_affects_only_itself(spark):
    rows = [(i, [i, 1]) for i in range(40)] + [(100, [1, 2, 3]), (200, []), (300, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    got = {r.query_id: (r.vec_id, r.score) for r in top_k(frame, F.lit(True), 1, shard_rows=8, query_rows=9).collect()}
    assert got == {i: (39, 39 * i + 1) for i in range(1, 39)} | {0: (1, 1), 39: (38, 39 * 38 + 1),
                                                                 200: (300, 0), 300: (200, 0)}
