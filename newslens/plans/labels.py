"""Label-scoring jobs: emotions and topics of articles from a zero-shot scorer.

The zero-shot jobs take the caller's ``scorer_factory``; the cue jobs score by
the keywords of the ``label_cues`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import collection_key, utc_date
from newslens.operators import batches as B
from newslens.operators.labels import (ScorerFactory, cue_factory, label_list,
                                       label_scores_long, score_labels, top_label)
from newslens.operators.joins import broadcast_if_small, spread
from newslens.operators.reports import mean_sentiment
from newslens.operators.sentiment import normalise_summary, score_sentiment
from newslens.operators.topics import cue_topics, topic_cues
from newslens.plans.landed import SCORE_SENTIMENT_SQL, VERDICT_SQL, WS_CLASS, scored_batches
from newslens.session import run_folder
from newslens.sources.sinks import read_jsonl, write_batches
from newslens.sources.tables import read_table

EMOTIONS, TOPICS = "emotions", "topics"


def _labels(spark: SparkSession, data_dir: str, set_name: str) -> list[str]:
    return label_list(read_table(spark, data_dir, "label_sets"), set_name)


def cue_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion scores of every landed record's normalised summary from the keyword scorer."""
    labels = _labels(spark, data_dir, EMOTIONS)
    factory = cue_factory(read_table(spark, data_dir, "label_cues"), labels)
    recs = B.good_records(read_table(spark, data_dir, "batch_lines")).select(
        "batch_id", "line_no", normalise_summary("summary").alias("summary"))
    return score_labels(recs, ["batch_id", "line_no"], "summary", labels, factory)


def cue_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean keyword-scorer score per batch and emotion, with the articles scored."""
    long = label_scores_long(cue_label_scores(spark, data_dir), ["batch_id"])
    return long.groupBy("batch_id", "label").agg(F.count("*").alias("n_scored"),
                                                 F.avg("score").alias("mean_score"))


def cue_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tone of the news per topic and day of its batch file, topics assigned by cue words.

    Articles without a topic form a group of their own; those whose batch has no file time are left out."""
    recs = B.good_records(spread(read_table(spark, data_dir, "batch_lines"))).select("batch_id", "line_no", "summary")
    keys = ["batch_id", "line_no"]
    scored = score_sentiment(recs, keys, "summary", read_table(spark, data_dir, "lexicon"))
    cues = topic_cues(read_table(spark, data_dir, "label_sets"), read_table(spark, data_dir, "label_cues"), TOPICS)
    topics = cue_topics(scored, keys, "summary", cues, carry_cols=["sentiment_score"])
    days = read_table(spark, data_dir, "batch_manifest").where("modified_at IS NOT NULL").select(
        F.col("batch_no").alias("batch_id"), utc_date("modified_at").alias("day"))
    return mean_sentiment(topics.join(broadcast_if_small(days), "batch_id"), ["day", "topic"]).withColumnRenamed(
        "n_rows", "n_records")


LABELLED_SCHEMA = "line_no int, summary string, scores map<string,double>, error string, batch_id bigint"


def label_articles_zero_shot(spark: SparkSession, data_dir: str, scorer_factory: ScorerFactory,
                             out_dir: str | None = None) -> DataFrame:
    """Emotion scores of each scored article's normalised summary, stored per batch.

    The label scores are written as JSON lines per batch (a rerun replaces
    only the batches it labels) and returned as written."""
    labels = _labels(spark, data_dir, EMOTIONS)
    scored = scored_batches(spark, data_dir)
    labelled = score_labels(scored, ["batch_id", "line_no"], "summary", labels, scorer_factory, carry_cols=["summary"])
    path = f"{out_dir or run_folder(spark, 'label_articles_zero_shot')}/labels"
    write_batches(labelled.select("batch_id", "line_no", "summary", "scores", "error"), path)
    return read_jsonl(spark, path, LABELLED_SCHEMA).select("batch_id", "line_no", "summary", "scores", "error")


def topic_labels_zero_shot(spark: SparkSession, data_dir: str, scorer_factory: ScorerFactory) -> DataFrame:
    """Topic scores of each landed article's summary, with its top topic."""
    labels = _labels(spark, data_dir, TOPICS)
    recs = B.good_records(read_table(spark, data_dir, "batch_lines"))
    labelled = score_labels(recs, ["batch_id", "line_no"], "summary", labels, scorer_factory)
    return labelled.select("batch_id", "line_no", "scores",
                           F.when(F.col("scores").isNotNull(), top_label()).alias("top_topic"), "error")


def _emotion_scores(spark: SparkSession, data_dir: str, scorer_factory: ScorerFactory) -> DataFrame:
    labels = _labels(spark, data_dir, EMOTIONS)
    recs = B.good_records(read_table(spark, data_dir, "batch_lines"))
    return score_labels(recs, ["batch_id", "line_no"], "summary", labels, scorer_factory)


def zero_shot_failures(spark: SparkSession, data_dir: str, scorer_factory: ScorerFactory) -> DataFrame:
    """Landed articles the model failed to score, per batch, with the error."""
    scored = _emotion_scores(spark, data_dir, scorer_factory)
    return scored.where(F.col("error").isNotNull()).select("batch_id", "line_no", "error")


def label_distribution_by_batch(spark: SparkSession, data_dir: str, scorer_factory: ScorerFactory) -> DataFrame:
    """Mean zero-shot score of each emotion per landed batch."""
    long = label_scores_long(_emotion_scores(spark, data_dir, scorer_factory), ["batch_id"])
    return long.groupBy("batch_id", "label").agg(F.count("*").alias("n_scored"),
                                                 F.avg("score").alias("mean_score"))


def dominant_emotion_by_dataset(spark: SparkSession, data_dir: str, scorer_factory: ScorerFactory) -> DataFrame:
    """Per collection of the article CSV, how many articles have each emotion as top label."""
    labels = _labels(spark, data_dir, EMOTIONS)
    rows = spread(read_table(spark, data_dir, "articles").select(
        F.monotonically_increasing_id().alias("_row"), collection_key("dataset").alias("dataset"), "summary"))
    labelled = score_labels(rows, ["_row", "dataset"], "summary", labels, scorer_factory)
    tops = labelled.select("dataset", top_label().alias("emotion")).where(F.col("emotion").isNotNull())
    return tops.groupBy("dataset", "emotion").agg(F.count("*").alias("n_articles"))


# ---------------------------------------------------------------- the same result in SQL (DuckDB)

CUE_TOPIC_SENTIMENT_SQL = f"""
WITH s AS ({SCORE_SENTIMENT_SQL}),
t AS (SELECT batch_id, line_no, unnest(regexp_split_to_array(summary, '{WS_CLASS}+')) AS word FROM s),
h AS (SELECT batch_id, line_no, label, any_value(position) AS position, count(*) AS hits
      FROM t JOIN label_cues ON cue = word JOIN label_sets USING (label) WHERE set_name = 'topics'
      GROUP BY batch_id, line_no, label),
best AS (SELECT batch_id, line_no, arg_min(label, (-hits, position)) AS topic FROM h GROUP BY batch_id, line_no),
d AS (SELECT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day, topic, sentiment_score
      FROM s LEFT JOIN best USING (batch_id, line_no) JOIN batch_manifest ON batch_no = batch_id
      WHERE modified_at IS NOT NULL),
m AS (SELECT day, topic, count(*) AS n_records, avg(sentiment_score) AS mean_score FROM d GROUP BY day, topic)
SELECT day, topic, n_records, mean_score, {VERDICT_SQL.format(m="mean_score")} AS verdict FROM m
"""
