"""Sources over real files: landed JSON-lines batches and arriving CSV files."""

from __future__ import annotations

import json
import os

from newslens.operators.batches import read_batch_records
from newslens.plans.ingest import published_messages, watch_folder_and_publish
from newslens.sources.batch_files import read_landed_files
from newslens.sources.messages import decode_messages
from newslens.streaming.landing import land_stream


def _article(i, summary="good"):
    # A made-up article record for the test.
    return {"Unnamed: 0": i, "ID": f"id{i}", "Content": f"body {i}", "Summary": summary, "Dataset": "wire"}


def test_numbered_files_read_in_line_order(spark, scratch):
    folder = os.path.join(scratch, "input")
    os.makedirs(folder)
    lines = {1: [json.dumps(_article(i)) for i in range(1500)], 2: ["", "{oops", json.dumps(_article(9))]}
    for n, rows in lines.items():
        with open(os.path.join(folder, f"news_data_{n}.json"), "w") as f:
            f.write("\n".join(rows) + "\n")
    got = read_landed_files(spark, folder)
    rows = {(r["file_name"], r["line_no"]): r["line"] for r in got.collect()}
    assert len(rows) == 1503
    assert all(rows[("news_data_1.json", i + 1)] == lines[1][i] for i in range(1500))
    recs = {(r["batch_id"], r["line_no"]): r for r in read_batch_records(got).collect()}
    assert (2, 1) not in recs and recs[(2, 2)]["corrupt"] and recs[(2, 3)]["row_index"] == 9


def test_landed_output_reads_back_as_batches(spark, scratch):
    topic = os.path.join(scratch, "topic")
    rows = [("news_topic", 0, i, None, None, json.dumps(_article(i)).encode()) for i in range(2200)]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    spark.createDataFrame(rows, schema).write.parquet(topic)
    out = os.path.join(scratch, "landed")
    land_stream(spark.readStream.schema(schema).parquet(topic), out)
    lines = read_landed_files(spark, os.path.join(out, "batches"))
    per_file = {r["file_name"]: r["count"] for r in lines.groupBy("file_name").count().collect()}
    assert sum(per_file.values()) == 2200 and max(per_file.values()) <= 1000
    recs = read_batch_records(lines)
    assert recs.where("corrupt").count() == 0
    assert sorted(r["row_index"] for r in recs.collect()) == list(range(2200))


def test_watched_csv_files_are_published_once(spark, scratch):
    folder, out = os.path.join(scratch, "csv"), os.path.join(scratch, "published")
    os.makedirs(folder)

    def write(name, start, n):
        # Made-up CSV rows for the test, one with a quoted line break.
        with open(os.path.join(folder, name), "w") as f:
            f.write(",ID,Content,Summary,Dataset\n")
            for i in range(start, start + n):
                f.write(f'{i},id{i},"line one\nline two {i}",NA,wire\n')

    write("a.csv", 0, 30)
    assert watch_folder_and_publish(spark, folder, out, poke_seconds=0.1, timeout_seconds=1)
    assert published_messages(spark, out).count() == 30
    assert watch_folder_and_publish(spark, folder, out, poke_seconds=0.1, timeout_seconds=1)
    assert published_messages(spark, out).count() == 30
    write("b.csv", 30, 5)
    watch_folder_and_publish(spark, folder, out, poke_seconds=0.1, timeout_seconds=1)
    decoded = decode_messages(published_messages(spark, out)).collect()
    assert sorted(r["row_index"] for r in decoded) == list(range(35))
    assert all(r["summary"] is None and r["content"].startswith("line one\n") for r in decoded)
    empty = os.path.join(scratch, "nothing")
    os.makedirs(empty)
    assert not watch_folder_and_publish(spark, empty, os.path.join(scratch, "p2"), poke_seconds=0.1, timeout_seconds=0.3)
