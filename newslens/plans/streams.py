"""Streaming jobs over the article topic, run until the input is drained.

The topic is read as a stream (here the ``feed_messages`` table's Parquet
files; in production a Kafka subscription with the same columns). Each job
writes under a fresh run folder in the checkpoint root and returns its
result read back from what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import utc_hour
from newslens.plans.feed import restart_points
from newslens.plans.landed import WS_CLASS, compound_sql
from newslens.operators.joins import broadcast_if_small
from newslens.operators.sentiment import score_sentiment
from newslens.session import run_folder
from newslens.sources.tables import read_table, stream_table
from newslens.streaming import aggregates as AG
from newslens.streaming.landing import (COMMIT_SCHEMA, LANDED_COLUMNS, decoded_stream, land_stream,
                                        landed_batches)
from newslens.streaming.landing import landing_report as landed_report
from newslens.streaming.sinks import drain, epoch_writer, latest_per_key, read_epochs, write_epoch


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_messages")


def land_topic_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the topic from its earliest offset as numbered JSON-lines batches of at most 1,000 records."""
    out = out_dir or run_folder(spark, "land_topic_batches")
    land_stream(_feed(spark, data_dir), out)
    return landed_batches(spark, out).select("partition", "offset", "batch_id", *LANDED_COLUMNS[2:])


def resume_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   earlier_runs: Sequence[str] = ()) -> DataFrame:
    """Land only messages at or after the landing group's committed offsets, committing after each batch.

    Commits are those of the ``consumer_commits`` table and of the output folders in ``earlier_runs``."""
    out = out_dir or run_folder(spark, "resume_landing")
    commits = read_table(spark, data_dir, "consumer_commits")
    for folder in earlier_runs:
        commits = commits.unionByName(resume_commits(spark, folder).select(commits.columns))
    points = restart_points(commits)
    pending = (_feed(spark, data_dir).join(broadcast_if_small(points), ["topic", "partition"], "left")
               .where(F.col("_restart").isNull() | (F.col("offset") >= F.col("_restart"))).drop("_restart"))
    land_stream(pending, out, commit_group="news-landing")
    return landed_batches(spark, out).select("partition", "offset", "batch_id", *LANDED_COLUMNS[2:])


def resume_commits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The positions committed after each landed micro-batch of a landing run."""
    return spark.read.schema(f"{COMMIT_SCHEMA}, epoch bigint").json(f"{out_dir}/commits")


def streaming_land_and_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the topic in batches and clean each batch as it lands."""
    out = out_dir or run_folder(spark, "streaming_land_and_clean")
    land_stream(_feed(spark, data_dir), out, clean=True)
    return spark.read.schema("content string, summary string, dataset string, batch_id bigint").json(
        f"{out}/cleaned").select("batch_id", "content", "summary", "dataset")


def stream_corrupt_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages that are not valid article JSON, quarantined to their own output while valid ones land."""
    out = out_dir or run_folder(spark, "stream_corrupt_messages")
    decoded = decoded_stream(_feed(spark, data_dir))

    def split(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        write_epoch(batch.where(F.col("corrupt")).select(
            "partition", "offset", "timestamp", F.col("corrupt_record").alias("raw")), f"{out}/quarantine", epoch_id)
        write_epoch(batch.where(~F.col("corrupt")).select(*LANDED_COLUMNS), f"{out}/records", epoch_id)
        batch.unpersist()

    drain(decoded, f"{out}/_checkpoint", foreach_batch=split)
    return read_epochs(spark, f"{out}/quarantine", "partition int, offset bigint, timestamp timestamp, raw string").drop("epoch")


def stream_score_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each arriving record's normalised summary and sentiment score, written once per message."""
    out = out_dir or run_folder(spark, "stream_score_messages")
    lexicon = read_table(spark, data_dir, "lexicon")
    records = decoded_stream(_feed(spark, data_dir)).where(~F.col("corrupt"))

    def score(batch: DataFrame) -> DataFrame:
        return score_sentiment(batch.select("partition", "offset", "summary"), ["partition", "offset"],
                               "summary", lexicon)

    drain(records, f"{out}/_checkpoint", foreach_batch=epoch_writer(f"{out}/scores", score))
    return read_epochs(spark, f"{out}/scores", "partition int, offset bigint, summary string, sentiment_score double"
                       ).select("partition", "offset", "summary", "sentiment_score")


def hourly_partials(batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One micro-batch's records scored and summed per UTC hour: ``window_start, n, s``."""
    scored = score_sentiment(batch.select("partition", "offset", "timestamp", "summary"),
                             ["partition", "offset"], "summary", lexicon, carry_cols=["timestamp"])
    return (scored.groupBy(utc_hour("timestamp").alias("window_start"))
            .agg(F.count("*").alias("n"), F.sum("sentiment_score").alias("s")))


def hourly_means(partials: DataFrame) -> DataFrame:
    """Hourly mean sentiment from the partial sums of all micro-batches."""
    return (partials.groupBy("window_start")
            .agg(F.sum("n").alias("n_records"), (F.sum("s") / F.sum("n")).alias("mean_score")))


def hourly_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean summary sentiment per UTC hour of message time, updated as messages arrive.

    Each micro-batch scores its new records and writes per-hour partial sums;
    the hourly mean is the sum of partials over the count, so late messages
    fold into their hour whenever they arrive."""
    out = out_dir or run_folder(spark, "hourly_sentiment")
    lexicon = read_table(spark, data_dir, "lexicon")
    records = decoded_stream(_feed(spark, data_dir)).where(~F.col("corrupt"))
    drain(records, f"{out}/_checkpoint",
          foreach_batch=epoch_writer(f"{out}/partials", lambda batch: hourly_partials(batch, lexicon)))
    return hourly_means(read_epochs(spark, f"{out}/partials", "window_start timestamp, n bigint, s double"))


def _running(spark: SparkSession, stream: DataFrame, out: str, keys: list[str], values: list[str],
             schema: str) -> DataFrame:
    drain(stream, f"{out}/_checkpoint", foreach_batch=epoch_writer(f"{out}/changes"), output_mode="update")
    return latest_per_key(read_epochs(spark, f"{out}/changes", schema), keys, values)


def messages_per_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct and corrupt messages per UTC hour of message time, late messages included."""
    out = out_dir or run_folder(spark, "messages_per_hour")
    return _running(spark, AG.messages_per_hour(_feed(spark, data_dir)), out, ["window_start"],
                    ["n_messages", "n_corrupt"], "window_start timestamp, n_messages bigint, n_corrupt bigint")


def streaming_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running occurrences of each non-stop body word over the topic."""
    out = out_dir or run_folder(spark, "streaming_word_counts")
    stops = read_table(spark, data_dir, "stop_words")
    return _running(spark, AG.word_counts(_feed(spark, data_dir), stops), out, ["word"], ["count"],
                    "word string, count bigint")


def streaming_dataset_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running records and records without a summary per collection."""
    out = out_dir or run_folder(spark, "streaming_dataset_counts")
    return _running(spark, AG.dataset_counts(_feed(spark, data_dir)), out, ["dataset"],
                    ["n_records", "n_no_summary"], "dataset string, n_records bigint, n_no_summary bigint")


def stream_dedupe_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each complete payload once, with the first message that carried it; seen payloads kept across restarts."""
    out = out_dir or run_folder(spark, "stream_dedupe_payloads")
    return _running(spark, AG.first_payloads(_feed(spark, data_dir)), out, ["content", "summary", "dataset"],
                    ["partition", "first_offset"],
                    "content string, summary string, dataset string, partition int, first_offset bigint")


def landing_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the topic and report records per landed batch and in total (``batch_id`` null)."""
    out = out_dir or run_folder(spark, "landing_report")
    land_stream(_feed(spark, data_dir), out)
    return landed_report(spark, out)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)
# A drained stream's final result equals a batch statement over the whole topic.

MESSAGE_RECORDS_SQL = f"""
WITH d AS (SELECT topic, "partition", "offset", any_value("timestamp") AS ts, any_value(value) AS value
           FROM feed_messages GROUP BY topic, "partition", "offset"),
t AS (SELECT *, decode(value) AS txt,
             regexp_replace(decode(value), '(:{WS_CLASS}*)NaN({WS_CLASS}*[,}}])', '\\1null\\2', 'g') AS fixed FROM d),
p AS (SELECT *, CASE WHEN json_valid(fixed) AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j FROM t)
SELECT topic, "partition", "offset", ts, txt,
       TRY_CAST(json_extract_string(j, '$."Unnamed: 0"') AS BIGINT) AS row_index,
       json_extract_string(j, '$."ID"') AS id, json_extract_string(j, '$."Content"') AS content,
       json_extract_string(j, '$."Summary"') AS summary, json_extract_string(j, '$."Dataset"') AS dataset,
       j IS NULL AS corrupt
FROM p
"""

STREAM_CORRUPT_MESSAGES_SQL = f"""
WITH m AS ({MESSAGE_RECORDS_SQL})
SELECT "partition", "offset", ts AS "timestamp", txt AS raw FROM m WHERE corrupt
"""

MESSAGES_PER_HOUR_SQL = f"""
WITH m AS ({MESSAGE_RECORDS_SQL})
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, count(*) AS n_messages,
       count(*) FILTER (WHERE corrupt) AS n_corrupt
FROM m GROUP BY 1
"""

STREAMING_DATASET_COUNTS_SQL = f"""
WITH m AS ({MESSAGE_RECORDS_SQL})
SELECT lower(regexp_replace(dataset, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')) AS dataset, count(*) AS n_records,
       count(*) FILTER (WHERE summary IS NULL) AS n_no_summary
FROM m WHERE NOT corrupt GROUP BY 1
"""

STREAMING_WORD_COUNTS_SQL = f"""
WITH m AS ({MESSAGE_RECORDS_SQL}),
stops AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE list_name IN ('english', 'extras')),
t AS (SELECT unnest(regexp_split_to_array(lower(regexp_replace(content, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')),
                                          '{WS_CLASS}+')) AS word
      FROM m WHERE NOT corrupt AND content IS NOT NULL)
SELECT word, count(*) AS count FROM t WHERE word <> '' AND word NOT IN (SELECT w FROM stops) GROUP BY word
"""

STREAM_SCORE_MESSAGES_SQL = f"""
WITH m AS ({MESSAGE_RECORDS_SQL}),
src AS (SELECT "partition" AS k1, "offset" AS k2,
               regexp_replace(lower(summary), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g') AS txt
        FROM m WHERE NOT corrupt),
{compound_sql("src")}
SELECT src.k1 AS "partition", src.k2 AS "offset", src.txt AS summary, scores.score AS sentiment_score
FROM src JOIN scores ON scores.k1 = src.k1 AND scores.k2 = src.k2
"""

STREAM_DEDUPE_PAYLOADS_SQL = f"""
WITH m AS ({MESSAGE_RECORDS_SQL})
SELECT content, summary, dataset, arg_min("partition", (ts, "partition", "offset")) AS "partition",
       arg_min("offset", (ts, "partition", "offset")) AS first_offset
FROM m WHERE NOT corrupt AND content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL
GROUP BY content, summary, dataset
"""
