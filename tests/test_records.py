"""Decoding landed lines and topic messages into article records."""

from __future__ import annotations

import pandas as pd
import pytest

from brute import parse_record
from newslens.operators.batches import read_batch_records
from newslens.plans import landed as L
from newslens.sources.records import decode_records

# Invented lines covering the decoding rules.
LINES = [
    '{"Unnamed: 0": 1, "ID": "a", "Content": NaN, "Summary": "NaN", "Dataset": null}',
    '{"Unnamed: 0": NaN, "ID": "\\"NaN\\"", "Content": "x: NaN, y", "Summary": "s"}',
    '{"Unnamed: 0": 2, "ID": "b", "Content": "c", "Summary": "s", "Dataset": "d", "Extra": [1, 2]}',
    '[{"Unnamed: 0": 3}]',
    '"just a string"',
    "123",
    '{"Unnamed: 0": 4, "ID": "b"} trailing',
    '{"Unnamed: 0": 6, "ID": "trunc',
    "{}",
    "   ",
    "",
    "null",
    '{"Unnamed: 0": 10, "Summary": "caf\\u00e9 \\ud83d\\ude00"}',
]


def test_decoding_rules(spark):
    lines = spark.createDataFrame([("news_data_3.json", i + 1, t) for i, t in enumerate(LINES)],
                                  "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in read_batch_records(lines).collect()}
    assert set(got) == {i + 1 for i, t in enumerate(LINES) if t.strip()}
    assert {r["batch_id"] for r in got.values()} == {3}
    first = got[1]
    assert (first["row_index"], first["id"], first["content"], first["summary"], first["dataset"]) == (1, "a", None, "NaN", None)
    second = got[2]
    assert second["row_index"] is None and second["id"] == '"NaN"' and second["content"] == "x: NaN, y"
    assert got[3]["dataset"] == "d" and not got[3]["corrupt"]
    for n in (4, 5, 6, 7, 8, 12):
        assert got[n]["corrupt"], LINES[n - 1]
        assert got[n]["summary"] is None
    assert not got[9]["corrupt"] and got[9]["row_index"] is None
    assert got[13]["summary"] == "café 😀"


def test_records_match_python_json(spark, odd):
    lines = pd.read_parquet(f"{odd}/batch_lines.parquet")
    expected = {}
    for r in lines.itertuples():
        rec = parse_record(r.line)
        if rec == "blank":
            continue
        n = int(r.file_name.split("_")[-1].split(".")[0])
        if rec is None:
            expected[(n, r.line_no)] = (None, None, None, None, True)
        else:
            expected[(n, r.line_no)] = (rec.get("ID"), rec.get("Content"), rec.get("Summary"), rec.get("Dataset"), False)
    got = {(r["batch_id"], r["line_no"]): (r["id"], r["content"], r["summary"], r["dataset"], r["corrupt"])
           for r in L.read_batch_records(spark, odd).collect()}
    assert got == expected


def test_invalid_utf8_is_replaced_like_python(spark):
    from pyspark.sql import functions as F
    from newslens.sources.records import message_text
    # Made-up byte strings: stray, truncated, surrogate and overlong sequences.
    cases = [b"ok \xff end", b"\xe2\x82 trunc", b"\xe2\x82\xac euro", b"\xc3", b"a\xed\xa0\x80b",
             b"\xf0\x9f\x98 x", b"\xc0\xaf", b"\xf4\x90\x80\x80"]
    df = spark.createDataFrame([(bytearray(c),) for c in cases], "v binary")
    got = [r[0] for r in df.select(message_text(F.col("v"))).collect()]
    assert got == [c.decode("utf-8", "replace") for c in cases]


@pytest.mark.parametrize("text, fields", [
    ('{"ID": "a"} trailing', None),
    ('{"ID": "a"} {"ID": "b"}', None),
    ('{"ID": "a"}, {"ID": "b"}', None),
    ("{'ID': 'a'}", None),
    ('{"ID": "a"}}', None),
    ('{"Unnamed: 0": Infinity, "ID": "a"}', None),
    ('{"Unnamed: 0": 5.0, "ID": "a"}', (5, "a", None, None, None)),
    ('{"Unnamed: 0": 5.5, "ID": "a"}', (None, "a", None, None, None)),
    ('{"ID": "\\u0022NaN\\u0022"}', (None, '"NaN"', None, None, None)),
    ('{"ID": NaN, "Summary": "say \\"NaN\\""}', (None, None, None, 'say "NaN"', None)),
])
def test_only_one_whole_json_object_is_a_record(spark, text, fields):
    row = decode_records(spark.createDataFrame([(text,)], "line string"), "line").first()
    assert row.corrupt == (fields is None)
    assert tuple(row)[1:6] == (fields or (None,) * 5)


def test_copies_a_microsecond_apart_are_not_identical(spark):
    from newslens.operators.feed import replayed
    rows = spark.sql("""SELECT 0 AS partition, 1L AS offset, timestamp_micros(t) AS timestamp
                        FROM VALUES (1000001L), (1000002L) AS v(t)""")
    assert [r.identical for r in replayed(rows).collect()] == [False]
