"""Streaming jobs: exactly-once landing across restarts, caps, and running counts."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from newslens.plans import articles as A
from newslens.plans import feed as FD
from newslens.plans import streams as ST
from newslens.streaming.aggregates import dataset_counts
from newslens.streaming.landing import land_stream, landed_batches, landing_report
from newslens.streaming.sinks import drain, epoch_writer, latest_per_key, read_epochs


def _messages(n, start=0):
    # Made-up topic messages for the test, one JSON article each.
    rows = []
    for i in range(start, start + n):
        value = ('{"Unnamed: 0": %d, "ID": "id%d", "Content": "body %d", "Summary": "good news", "Dataset": "d%d"}'
                 % (i, i, i, i % 3)).encode()
        rows.append(("news_topic", i % 2, i // 2, pd.Timestamp("2026-01-01", tz="UTC") + pd.Timedelta(minutes=i),
                     None, value))
    return pd.DataFrame(rows, columns=["topic", "partition", "offset", "timestamp", "key", "value"])


def _add_file(spark, folder, pdf, name):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    spark.createDataFrame(pdf, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _stream(spark, folder):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def test_landing_survives_restarts_without_loss_or_repeats(spark, scratch):
    src, out = os.path.join(scratch, "topic"), os.path.join(scratch, "landed")
    _add_file(spark, src, _messages(2500), "part1")
    land_stream(_stream(spark, src), out)
    first = landed_batches(spark, out)
    assert first.count() == 2500
    land_stream(_stream(spark, src), out)
    assert landed_batches(spark, out).count() == 2500
    more = pd.concat([_messages(10, start=2500), _messages(5, start=0)])  # five redeliveries
    _add_file(spark, src, more, "part2")
    land_stream(_stream(spark, src), out)
    landed = landed_batches(spark, out)
    assert landed.count() == 2510
    assert landed.select("partition", "offset").distinct().count() == 2510
    sizes = [r["count"] for r in landed.groupBy("batch_id").count().collect()]
    assert max(sizes) <= 1000 and all(b > 0 for b in [r["batch_id"] for r in landed.select("batch_id").distinct().collect()])
    report = {r["batch_id"]: r["n_records"] for r in landing_report(spark, out).collect()}
    assert report[None] == 2510


def test_each_cleaned_batch_is_one_file(spark, scratch):
    src, out = os.path.join(scratch, "topic"), os.path.join(scratch, "landed")
    _add_file(spark, src, _messages(2500), "part1")
    land_stream(_stream(spark, src), out, clean=True)
    files = {folder: [name for name in os.listdir(os.path.join(out, "cleaned", folder)) if name.startswith("part-")]
             for folder in os.listdir(os.path.join(out, "cleaned")) if folder.startswith("batch_id=")}
    assert {folder: len(names) for folder, names in files.items()} == {f"batch_id={n}": 1 for n in (1, 2, 3)}
    assert spark.read.json(os.path.join(out, "cleaned")).count() == 2500


def test_landed_topic_matches_decoded_messages(spark, sf001):
    landed = {(r["partition"], r["offset"]): r for r in ST.land_topic_batches(spark, sf001).collect()}
    decoded = {(r["partition"], r["offset"]): r for r in FD.decoded_messages(
        spark.read.parquet(f"{sf001}/feed_messages.parquet")).collect()}
    assert set(landed) == set(decoded)
    for key, row in decoded.items():
        assert landed[key]["summary"] == row["summary"] and landed[key]["corrupt_record"] == row["corrupt_record"]


def test_resume_starts_at_committed_offsets(spark, sf001):
    got = ST.resume_landing(spark, sf001).select("partition", "offset").collect()
    commits = pd.read_parquet(f"{sf001}/consumer_commits.parquet")
    restart = commits[commits.group_id == "news-landing"].groupby("partition").committed_offset.max().to_dict()
    msgs = pd.read_parquet(f"{sf001}/feed_messages.parquet")[["partition", "offset"]].drop_duplicates()
    expected = {(p, o) for p, o in msgs.itertuples(index=False) if o >= restart.get(p, -1)}
    assert {(r["partition"], r["offset"]) for r in got} == expected


def test_running_counts_match_a_batch_count(spark, sf001, scratch):
    out = os.path.join(scratch, "counts")
    stream = dataset_counts(spark.readStream.schema(spark.read.parquet(f"{sf001}/feed_messages.parquet").schema)
                            .option("maxFilesPerTrigger", 1).parquet(f"{sf001}/feed_messages.parque[t]"))
    drain(stream, f"{out}/_checkpoint", foreach_batch=epoch_writer(f"{out}/changes"), output_mode="update")
    got = latest_per_key(read_epochs(spark, f"{out}/changes", "dataset string, n_records bigint, n_no_summary bigint"),
                         ["dataset"], ["n_records", "n_no_summary"])
    decoded = FD.decoded_messages(spark.read.parquet(f"{sf001}/feed_messages.parquet")).where(~F.col("corrupt"))
    from newslens.functions.text import collection_key
    want = decoded.groupBy(collection_key("dataset").alias("dataset")).agg(
        F.count("*").alias("n_records"), F.count_if(F.col("summary").isNull()).alias("n_no_summary"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_streaming_word_counts_equal_batch_word_counts(spark, sf001):
    from newslens.operators.words import explode_words, word_counts
    got = {r["word"]: r["count"] for r in ST.streaming_word_counts(spark, sf001).collect()}
    decoded = FD.decoded_messages(spark.read.parquet(f"{sf001}/feed_messages.parquet"))
    records = decoded.where(~F.col("corrupt") & F.col("content").isNotNull())
    want = word_counts(explode_words(records, F.col("content"), spark.read.parquet(f"{sf001}/stop_words.parquet")))
    assert got == {r["word"]: r["count"] for r in want.collect()}


def test_hourly_counts_cover_every_message(spark, sf001):
    per_hour = ST.messages_per_hour(spark, sf001).collect()
    msgs = pd.read_parquet(f"{sf001}/feed_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    assert sum(r["n_messages"] for r in per_hour) == len(msgs)
    hourly = ST.hourly_sentiment(spark, sf001).collect()
    scored = ST.stream_score_messages(spark, sf001).collect()
    assert sum(r["n_records"] for r in hourly) == len(scored)


def test_watch_and_ingest_publishes_every_row_once(spark, sf001):
    got = sorted(r["value"] for r in __import__("newslens.plans.ingest", fromlist=["x"]).watch_and_ingest(
        spark, sf001, poke_seconds=0.1, timeout_seconds=1).collect())
    want = sorted(r["value"] for r in A.ingest_csv_to_topic(spark, sf001).collect())
    assert got == want


def test_kafka_starting_offsets_follow_commits(spark, sf001):
    import json
    from newslens.sources.messages import starting_offsets_json
    commits = spark.read.parquet(f"{sf001}/consumer_commits.parquet")
    offsets = json.loads(starting_offsets_json(commits, "news-landing", partitions=99))
    pdf = pd.read_parquet(f"{sf001}/consumer_commits.parquet")
    want = pdf[pdf.group_id == "news-landing"].groupby("partition").committed_offset.max()
    want = {"news_topic": {str(p): int(o) for p, o in want.items()}}
    listed = offsets["news_topic"]
    assert {p: o for p, o in listed.items() if o != -2} == want["news_topic"]
    assert set(listed) == {str(p) for p in range(99)}


def test_quarantine_and_clean_on_arrival(spark, sf001, scratch):
    corrupt = ST.stream_corrupt_messages(spark, sf001, os.path.join(scratch, "q"))
    records = spark.read.parquet(os.path.join(scratch, "q", "records"))
    decoded = FD.decoded_messages(spark.read.parquet(f"{sf001}/feed_messages.parquet"))
    assert corrupt.count() == decoded.where("corrupt").count()
    assert records.count() == decoded.where("not corrupt").count()
    cleaned = ST.streaming_land_and_clean(spark, sf001, os.path.join(scratch, "c"))
    landed = landed_batches(spark, os.path.join(scratch, "c"))
    complete = landed.where("content is not null and summary is not null and dataset is not null")
    want = complete.select("batch_id", "content", "summary", "dataset").distinct().count()
    assert cleaned.count() == want


def test_late_messages_count_when_the_topic_has_many_files(spark, sf001, scratch):
    """Partitions stored apart arrive out of time order; every message still counts."""
    folder = os.path.join(scratch, "split")
    feed = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    feed.repartition(12, "partition").write.parquet(f"{folder}/feed_messages.parquet")
    whole = {tuple(r) for r in ST.messages_per_hour(spark, sf001).collect()}
    assert {tuple(r) for r in ST.messages_per_hour(spark, folder).collect()} == whole
    assert sum(r[1] for r in whole) == feed.select("partition", "offset").distinct().count()


def test_resumed_landing_honours_earlier_runs(spark, sf001, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    assert ST.resume_landing(spark, sf001, first).count() > 0
    assert ST.resume_landing(spark, sf001, second, earlier_runs=[first]).count() == 0


def test_running_results_combine_across_micro_batches(spark, scratch):
    from newslens.streaming.aggregates import dataset_counts, messages_per_hour
    src = os.path.join(scratch, "topic")
    parts = [_messages(40, start=0), _messages(40, start=40), pd.concat([_messages(30, start=80), _messages(10)])]
    for i, pdf in enumerate(parts):
        _add_file(spark, src, pdf, f"part{i}")
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"

    def stream():
        return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                .option("maxFilesPerTrigger", 1).parquet(src))

    out = os.path.join(scratch, "counts")
    query = drain(dataset_counts(stream()), f"{out}/_checkpoint", foreach_batch=epoch_writer(f"{out}/changes"),
                  output_mode="update")
    assert query.lastProgress is not None
    changes = read_epochs(spark, f"{out}/changes", "dataset string, n_records bigint, n_no_summary bigint")
    assert changes.select("epoch").distinct().count() >= 3
    got = {r["dataset"]: r["n_records"] for r in latest_per_key(changes, ["dataset"], ["n_records", "n_no_summary"]).collect()}
    assert got == {"d0": 37, "d1": 37, "d2": 36}
    out2 = os.path.join(scratch, "hours")
    drain(messages_per_hour(stream()), f"{out2}/_checkpoint", foreach_batch=epoch_writer(f"{out2}/changes"),
          output_mode="update")
    hours = latest_per_key(read_epochs(spark, f"{out2}/changes", "window_start timestamp, n_messages bigint, n_corrupt bigint"),
                           ["window_start"], ["n_messages", "n_corrupt"]).collect()
    assert sum(r["n_messages"] for r in hours) == 110 and len(hours) == 2


def test_hourly_partials_fold_across_micro_batches(spark, scratch):
    from brute import compound
    src = os.path.join(scratch, "topic")
    for i in range(3):
        _add_file(spark, src, _messages(50, start=50 * i), f"part{i}")
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(src))
    # A made-up two-word lexicon for the test.
    lexicon = spark.createDataFrame([("good", 2.0, None, False), ("news", -1.0, None, False)],
                                    "word string, valence double, boost double, negates boolean")
    out = os.path.join(scratch, "hourly")
    records = ST.decoded_stream(stream).where(~F.col("corrupt"))
    drain(records, f"{out}/_checkpoint",
          foreach_batch=epoch_writer(f"{out}/partials", lambda b: ST.hourly_partials(b, lexicon)))
    parts = read_epochs(spark, f"{out}/partials", "window_start timestamp, n bigint, s double")
    assert parts.select("epoch").distinct().count() == 3
    got = {r["window_start"]: (r["n_records"], r["mean_score"]) for r in ST.hourly_means(parts).collect()}
    want_score = compound("good news", {"good": (2.0, None, False), "news": (-1.0, None, False)})
    assert sum(n for n, _ in got.values()) == 150
    assert all(abs(m - want_score) < 1e-12 for _, m in got.values())


def test_batch_numbering_fills_batches_across_partitions(spark):
    from newslens.streaming.landing import number_batches
    df = spark.range(0, 2345, numPartitions=7).persist()
    numbered, n_batches, total = number_batches(df, 11, max_records=500, with_total=True)
    sizes = Counter(r["batch_id"] for r in numbered.collect())
    assert total == 2345 and n_batches == 5
    assert sizes == {11: 500, 12: 500, 13: 500, 14: 500, 15: 345}
    empty = spark.range(0).persist()
    numbered, n_batches = number_batches(empty, 1)
    assert n_batches == 0 and numbered.count() == 0
