"""Messages and commits that the shared tables do not hold: infinities, other topics, gaps between days."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from newslens.operators.batches import landed_records, usable_records
from newslens.operators.feed import consumer_lag
from newslens.plans.keywords import TRENDING_WORDS_SQL, trending_words
from newslens.sources.tables import TABLE_SCHEMAS
from newslens.streaming.aggregates import first_payloads
from newslens.streaming.sinks import drain, write_epoch
from sql_check import compare, duckdb_rows, spark_rows

NOON = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)


def message(offset: int, content: str, day: int = 0, minute: int = 0) -> tuple:
    # An invented article on the topic.
    value = json.dumps({"Unnamed: 0": offset, "ID": f"id{offset}", "Content": content, "Summary": "s", "Dataset": "d"})
    return "news_topic", 0, offset, NOON + dt.timedelta(days=day, minutes=minute), None, value.encode()


@pytest.mark.parametrize("line, corrupt", [
    (r'{"ID": Infinity, "Summary": "say \"hi\""}', True), ('{"x": {"y": Infinity}}', True), ('{"x": [1, -INF]}', True),
    ('{"ID": "Infinity", "Content": "to : Infinity, and INF"}', False), ('{"ID": NaN, "Content": "Infinity"}', False),
    (r'{"ID": "\"Infinity\""}', False)])
def test_bare_infinities_are_corrupt_at_any_depth(spark, line, corrupt):
    lines = spark.createDataFrame([("news_data_1.json", 1, line)], TABLE_SCHEMAS["batch_lines"])
    assert [r.corrupt for r in landed_records(lines).collect()] == [corrupt]


def test_every_group_is_paired_with_every_partition(spark):
    messages = spark.createDataFrame([message(i, "c") for i in range(4)], TABLE_SCHEMAS["feed_messages"])
    commits = spark.createDataFrame([("here", "news_topic", 0, 3, NOON), ("elsewhere", "other", 5, 9, NOON)],
                                    TABLE_SCHEMAS["consumer_commits"])
    assert {r.group_id: (r.partition, r.committed_offset, r.latest_offset, r.lag_messages)
            for r in consumer_lag(messages, commits).collect()} == {"here": (0, 3, 3, 1), "elsewhere": (0, None, 3, 4)}


def test_a_payload_is_put_out_once_unless_an_earlier_message_follows(spark, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    arriving = [[message(5, "a", minute=5), message(6, "b")], [message(7, "a", minute=7)], [message(8, "a", minute=5)],
                [message(4, "a", minute=1), message(9, "b", minute=9)]]
    for rows in arriving:
        spark.createDataFrame(rows, TABLE_SCHEMAS["feed_messages"]).coalesce(1).write.mode("append").parquet(topic)
        stream = first_payloads(spark.readStream.schema(TABLE_SCHEMAS["feed_messages"]).parquet(topic))
        drain(stream, os.path.join(scratch, "checkpoint"), output_mode="update",
              foreach_batch=lambda batch, epoch: write_epoch(batch, out, epoch))
    put_out = spark.read.parquet(out).orderBy("epoch").collect()
    assert [(r.content, r.first_offset) for r in put_out if r.content == "a"] == [("a", 5), ("a", 4)]
    assert [(r.content, r.first_offset) for r in put_out if r.content == "b"] == [("b", 6)]


def test_equal_places_of_two_topics_and_empty_payloads_are_put_out_once(spark, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    rows = [message(1, "a"), ("other_topic", *message(1, "a")[1:]), message(2, ""), message(3, ""), message(3, "")]
    spark.createDataFrame(rows, TABLE_SCHEMAS["feed_messages"]).write.parquet(topic)
    stream = first_payloads(spark.readStream.schema(TABLE_SCHEMAS["feed_messages"]).parquet(topic))
    drain(stream, os.path.join(scratch, "checkpoint"), output_mode="update",
          foreach_batch=lambda batch, epoch: write_epoch(batch, out, epoch))
    assert sorted(tuple(r)[:5] for r in spark.read.parquet(out).collect()) == [("", "s", "d", 0, 2), ("a", "s", "d", 0, 1)]


def test_few_columns_travel_with_each_payload_to_python(spark, scratch):
    spark.createDataFrame([message(1, "a")], TABLE_SCHEMAS["feed_messages"]).write.parquet(os.path.join(scratch, "topic"))
    stream = first_payloads(spark.readStream.schema(TABLE_SCHEMAS["feed_messages"]).parquet(os.path.join(scratch, "topic")))
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert len(re.search(r"_first_of_payload\((.*?)\)", plan).group(1).split(",")) == 3


def test_words_rise_against_the_last_day_that_has_any(spark, scratch):
    rows = [message(0, "old old shared"), message(1, "shared fresh", day=3), message(2, "?!", day=2),
            message(3, "fresh fresh old", day=4), message(3, "fresh fresh old", day=4), (*message(4, "x", day=4)[:5], b"{oops")]
    spark.createDataFrame(rows, TABLE_SCHEMAS["feed_messages"]).write.parquet(os.path.join(scratch, "feed"))
    # The tables are single files under their names.
    for name, frame in {"feed_messages": spark.read.parquet(os.path.join(scratch, "feed")),
                        "stop_words": spark.createDataFrame([("english", "the")], TABLE_SCHEMAS["stop_words"])}.items():
        frame.toPandas().to_parquet(os.path.join(scratch, f"{name}.parquet"), coerce_timestamps="us")
    got = spark_rows(trending_words(spark, scratch))
    assert compare(got, duckdb_rows(TRENDING_WORDS_SQL, scratch)) == []
    assert [(row[0].day, *row[1:4]) for row in sorted(got[1])] == [(8, 1, "fresh", 1), (8, 2, "shared", 1), (9, 1, "old", 1),
                                                                   (9, 2, "fresh", 2)]


def test_usable_records_decode_each_line_once(spark, sf001):
    manifest, lines = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("batch_manifest", "batch_lines"))
    plan = usable_records(manifest, lines).groupBy("batch_id").agg(F.count("summary"))._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert physical.count("batch_lines.parquet") == 1
