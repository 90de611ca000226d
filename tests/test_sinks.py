"""Writers and readers: round trips, per-batch replacement, upserts and the CSV reader."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from newslens.plans import articles as A
from newslens.plans import landed as L
from newslens.plans import scores as S
from newslens.sources.csv_articles import read_articles_csv
from newslens.sources.messages import decode_messages, encode_articles
from newslens.sources.sinks import export_csv, read_csv_export, read_jsonl, write_batches


def test_csv_export_keeps_spaces_and_tells_null_from_empty(spark, scratch):
    rows = [(" padded ", 0.5), ("", 0.0), (None, -0.25), ('say "hi"\nthen', 1.0)]
    df = spark.createDataFrame(rows, "summary string, sentiment_score double")
    path = os.path.join(scratch, "export")
    export_csv(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = read_csv_export(spark, path, "summary string, sentiment_score double").collect()
    assert Counter(map(tuple, back)) == Counter(rows)


def test_export_matches_scored_rows(spark, sf001, scratch):
    got = L.export_combined_scores(spark, sf001, scratch).collect()
    want = L.scored_batches(spark, sf001).select("summary", "sentiment_score").collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))


def test_batch_writes_replace_only_their_batches(spark, scratch):
    path = os.path.join(scratch, "batches")
    schema = "batch_id bigint, v string"
    write_batches(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], schema), path)
    write_batches(spark.createDataFrame([(2, "d")], schema), path)
    back = sorted(map(tuple, read_jsonl(spark, path, "v string, batch_id bigint").select("batch_id", "v").collect()))
    assert back == [(1, "a"), (2, "d")]


def test_cleaning_rerun_replaces_its_batches_and_reports(spark, sf001, scratch):
    first = L.run_cleaning(spark, sf001, scratch)
    n = first["cleaned"].count()
    again = L.run_cleaning(spark, sf001, scratch)
    assert again["cleaned"].count() == n
    counts = {r["batch_id"]: r for r in again["row_counts"].collect()}
    assert counts[None]["n_cleaned"] == n
    status = {r["batch_no"]: r["status"] for r in again["status"].collect()}
    assert "missing" in status.values()
    assert again["quarantine"].count() == L.quarantine_corrupt_lines(spark, sf001).count()


def test_scored_table_upsert_is_idempotent(spark, sf001, scratch):
    table = os.path.join(scratch, "scored")
    first = S.upsert_scored_table(spark, sf001, table).collect()
    second = S.upsert_scored_table(spark, sf001, table).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, second))
    assert Counter(map(tuple, first)) == Counter(map(tuple, S.rescored_rows(spark, sf001).collect()))
    rescored = {r["batch_no"] for r in first if r["rescored"]}
    kept = {r["batch_no"] for r in first if not r["rescored"]}
    assert rescored and kept and not (rescored & kept)


def test_csv_reader_keeps_quoted_fields_whole(spark, scratch):
    path = os.path.join(scratch, "articles.csv")
    # Made-up CSV rows for the test: a blank first header, a quoted field with a
    # line break and doubled quotes, and a textual null token.
    with open(path, "w", encoding="utf-8") as f:
        f.write(',ID,Content,Summary,Dataset\n')
        f.write('0,abc,"first line\nsecond ""quoted"" line",NA,wire\n')
        f.write('1,,plain,Some hope.,desk\n')
    rows = read_articles_csv(spark, path).orderBy("row_index").collect()
    assert len(rows) == 2
    assert rows[0]["content"] == 'first line\nsecond "quoted" line' and rows[0]["summary"] == "NA"
    assert rows[1]["id"] is None
    decoded = decode_messages(encode_articles(spark.createDataFrame(rows))).orderBy("row_index").collect()
    assert decoded[0]["summary"] is None and decoded[0]["content"] == rows[0]["content"]


def test_messages_round_trip_through_json(spark, sf001):
    arts = A._articles(spark, sf001)
    decoded = decode_messages(encode_articles(arts))
    null_tokens = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                   "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

    def clean(c):
        return F.when(F.col(c).isin(null_tokens), None).otherwise(F.col(c))

    want = arts.select("row_index", *[clean(c).alias(c) for c in ("id", "content", "summary", "dataset")])
    got = decoded.select("row_index", "id", "content", "summary", "dataset")
    assert decoded.where("corrupt").count() == 0
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_publish_report_counts_every_row(spark, sf001, scratch):
    report = {r["chunk"]: r["n_sent"] for r in A.publish_articles(spark, sf001, scratch).collect()}
    total = A._articles(spark, sf001).count()
    assert report[None] == total
    assert all(v <= 1000 for k, v in report.items() if k is not None)
