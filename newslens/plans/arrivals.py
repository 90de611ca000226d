"""Jobs over a watched folder of article CSV files: publishing, history and the daily chain.

Every job here may run again at any time. Its streaming checkpoints record which files,
messages and batches each stage has finished, so a run takes up where the last one ended
and changes nothing when no new file has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import collection_key, utc_date
from newslens.functions.verdicts import verdict
from newslens.operators.history import new_versions, with_validity
from newslens.operators.joins import broadcast_if_small
from newslens.operators.reports import mean_sentiment, tone_subtotals
from newslens.operators.sentiment import score_sentiment
from newslens.operators.topics import cue_topics
from newslens.operators.validation import validated
from newslens.plans.ingest import MESSAGE_SCHEMA, watch_folder_and_publish
from newslens.session import path_exists
from newslens.sources.csv_articles import (ORIGIN_SCHEMA, folder_arrivals, in_reading_order, stream_articles_csv,
                                           wait_for_files, with_null_tokens)
from newslens.sources.messages import decode_messages
from newslens.sources.records import PAYLOAD_COLUMNS, RECORD_COLUMNS
from newslens.sources.sinks import CSV_OPTIONS, write_batches
from newslens.streaming.landing import LANDED_FILE_SCHEMA, land_stream
from newslens.streaming.sinks import drain, read_epochs, write_epoch

_TASK_BITS = 33  # a row number holds the task's number above this many bits of the row's own
_VERSIONS = f"id string, version bigint, digest string, {' string, '.join(PAYLOAD_COLUMNS)} string, valid_from timestamp"


def publish_csv_folder(spark: SparkSession, folder: str, out_dir: str, poke_seconds: float = 10,
                       timeout_seconds: float = 600) -> DataFrame:
    """Publish the rows of all CSV files that arrive in ``folder``, and return all published so far.

    One row per CSV record, repeats kept: its file's name and the article as its message has it."""
    watch_folder_and_publish(spark, folder, out_dir, poke_seconds, timeout_seconds)
    if not path_exists(spark, f"{out_dir}/topic"):
        return spark.createDataFrame([], f"file_name string, row_index bigint, {' string, '.join(RECORD_COLUMNS[1:])} string")
    messages = read_epochs(spark, f"{out_dir}/topic", f"{MESSAGE_SCHEMA}, {ORIGIN_SCHEMA}")
    return decode_messages(messages).select("file_name", *RECORD_COLUMNS)


class HistoryLoader:
    """``foreachBatch`` body: append the versions that one load of files begins."""

    def __init__(self, out_dir: str, arrivals: DataFrame):
        self.path, self.arrivals = f"{out_dir}/versions", arrivals

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        known = (read_epochs(spark, self.path, _VERSIONS).where(F.col("epoch") < epoch_id)
                 if path_exists(spark, self.path) else spark.createDataFrame([], _VERSIONS))
        rows = with_null_tokens(in_reading_order(batch)).join(broadcast_if_small(self.arrivals), "file_name").persist()
        try:
            begun = new_versions(rows, known.select("id", "version", "digest"), ["arrived_at", "file_name", "read_order"])
            write_epoch(begun.select("id", "version", "digest", *PAYLOAD_COLUMNS, F.col("arrived_at").alias("valid_from")),
                        self.path, epoch_id)
        finally:
            rows.unpersist()


def update_article_history(spark: SparkSession, folder: str, out_dir: str, arrivals: DataFrame | None = None,
                           poke_seconds: float = 10, timeout_seconds: float = 600) -> DataFrame:
    """Load new article files into the history kept under ``out_dir``, and return the history.

    One row per article and version with the time it was valid. ``arrivals`` (file_name,
    arrived_at) tells when files came, where their own times do not. Files that wait together are
    put in order of arrival; later runs must bring later files. The history only grows: a load
    appends the versions it begins, and the end of a version follows from the next one."""
    if wait_for_files(spark, f"{folder.rstrip('/')}/*", poke_seconds, timeout_seconds):
        known = folder_arrivals(spark, folder) if arrivals is None else arrivals.select("file_name", "arrived_at")
        drain(stream_articles_csv(spark, folder), f"{out_dir}/_checkpoint", foreach_batch=HistoryLoader(out_dir, known))
    versions = (read_epochs(spark, f"{out_dir}/versions", _VERSIONS) if path_exists(spark, f"{out_dir}/versions")
                else spark.createDataFrame([], _VERSIONS))
    return with_validity(versions.select("id", "version", *PAYLOAD_COLUMNS, "valid_from")).select(
        "id", "version", *PAYLOAD_COLUMNS, "valid_from", "valid_to")


# ---------------------------------------------------------------- validation

_CHECKED = ("file_name string, record_no bigint, arrived_at timestamp, row_index bigint, id string, content string, "
            "summary string, dataset string, digest string, reasons array<string>, first_file string, first_record bigint")


class ArticleValidator:
    """``foreachBatch`` body: part one load of files into accepted and rejected articles."""

    def __init__(self, out_dir: str, arrivals: DataFrame):
        self.out_dir, self.arrivals = out_dir, arrivals

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        numbered = with_null_tokens(in_reading_order(batch)).persist()
        try:
            # A file's rows have numbers without gaps, so its first number gives their places.
            starts = numbered.groupBy("file_name").agg(F.min("read_order").alias("_start"))
            rows = numbered.join(broadcast_if_small(starts), "file_name").join(
                broadcast_if_small(self.arrivals), "file_name").withColumn("record_no", F.col("read_order") - F.col("_start") + 1)
            known = checked_articles(spark, self.out_dir).where(F.col("epoch") < epoch_id)
            checked = validated(rows.drop("read_order", "_start"), known)
            columns = [c.split()[0] for c in _CHECKED.split(", ")]
            (checked.select(*columns, F.when(F.size("reasons") == 0, "accepted").otherwise("rejected").alias("verdict"),
                            F.lit(int(epoch_id)).alias("epoch")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "verdict").parquet(f"{self.out_dir}/articles"))
        finally:
            numbered.unpersist()


def checked_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    """All validated articles with their reasons; ``verdict`` parts the accepted from the rejected ones."""
    schema = f"{_CHECKED}, epoch bigint, verdict string"
    path = f"{out_dir}/articles"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def validate_articles(spark: SparkSession, folder: str, out_dir: str, arrivals: DataFrame | None = None,
                      poke_seconds: float = 10, timeout_seconds: float = 600) -> DataFrame:
    """Validate all new files of ``folder`` against each other and all files before, and return every rejected article.

    See :func:`update_article_history` for ``arrivals`` and the order of files."""
    if wait_for_files(spark, f"{folder.rstrip('/')}/*", poke_seconds, timeout_seconds):
        known = folder_arrivals(spark, folder) if arrivals is None else arrivals.select("file_name", "arrived_at")
        drain(stream_articles_csv(spark, folder), f"{out_dir}/_checkpoint", foreach_batch=ArticleValidator(out_dir, known))
    return checked_articles(spark, out_dir).where("verdict = 'rejected'").select(
        "file_name", "record_no", "reasons", "first_file", "first_record")


def validation_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted and rejected articles of each file: (file_name, n_accepted, n_rejected)."""
    return checked_articles(spark, out_dir).groupBy("file_name").agg(
        F.count_if(F.col("verdict") == "accepted").alias("n_accepted"),
        F.count_if(F.col("verdict") == "rejected").alias("n_rejected"))


# ---------------------------------------------------------------- the daily chain

_PUBLISHED = f"{MESSAGE_SCHEMA}, {ORIGIN_SCHEMA}, epoch bigint"
_SCORED = "partition int, offset bigint, summary string, sentiment_score double, batch_id bigint"


def _with_position(published: DataFrame) -> DataFrame:
    """Give published messages a partition and an offset, as a broker would."""
    inside = F.col("read_order").bitwiseAND(F.lit((1 << _TASK_BITS) - 1))
    return published.withColumns({"partition": F.shiftright("read_order", _TASK_BITS).cast("int"),
                                  "offset": F.shiftleft("epoch", _TASK_BITS) + inside})


class BatchScorer:
    """``foreachBatch`` body: score landed batches, one output each, and export the scores as CSV."""

    def __init__(self, out_dir: str, lexicon: DataFrame):
        self.out_dir, self.lexicon = out_dir, lexicon

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        scored = score_sentiment(batch, ["partition", "offset"], "summary", self.lexicon, carry_cols=["batch_id"]).persist()
        try:
            write_batches(scored, f"{self.out_dir}/scored")
            (scored.select("summary", "sentiment_score", F.lit(int(epoch_id)).alias("epoch")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").options(**CSV_OPTIONS)
             .csv(f"{self.out_dir}/export"))
        finally:
            scored.unpersist()


def run_daily_chain(spark: SparkSession, folder: str, out_dir: str, lexicon: DataFrame, arrivals: DataFrame | None = None,
                    poke_seconds: float = 10, timeout_seconds: float = 600) -> DataFrame:
    """Publish, land, clean, score and export all new files of ``folder``, and report each day's tone.

    Writes under ``out_dir``: ``published`` (the topic and the rows sent per chunk), ``landed``
    (JSON-lines batches of at most 1,000 records, and each batch cleaned), ``scored`` (one output
    per landed batch) and ``export`` (headed CSV of all normalised summaries and scores). Returns
    (day, n_files, n_rows, mean_score, verdict), one row per UTC day on which a file arrived; see
    :func:`update_article_history` for ``arrivals``."""
    published = f"{out_dir}/published"
    if not watch_folder_and_publish(spark, folder, published, poke_seconds, timeout_seconds):
        return spark.createDataFrame([], "day date, n_files bigint, n_rows bigint, mean_score double, verdict string")
    files = folder_arrivals(spark, folder) if arrivals is None else arrivals.select("file_name", "arrived_at")
    topic = spark.readStream.schema(_PUBLISHED).parquet(f"{published}/topic")
    land_stream(_with_position(topic).withColumn("timestamp", F.current_timestamp()), f"{out_dir}/landed", clean=True)
    landed = spark.readStream.schema(LANDED_FILE_SCHEMA).json(f"{out_dir}/landed/batches")
    drain(landed.select("partition", "offset", F.col("Summary").alias("summary"), "batch_id"), f"{out_dir}/_scoring",
          foreach_batch=BatchScorer(out_dir, lexicon))
    origin = _with_position(spark.read.schema(_PUBLISHED).parquet(f"{published}/topic")).select(
        "partition", "offset", "file_name")
    days = files.select("file_name", utc_date("arrived_at").alias("day"))
    scores = spark.read.schema(_SCORED).json(f"{out_dir}/scored").join(origin, ["partition", "offset"]).join(
        broadcast_if_small(days), "file_name")
    tone = mean_sentiment(scores, "day").drop("verdict")
    return days.groupBy("day").agg(F.count("*").alias("n_files")).join(tone, "day", "left").select(
        "day", "n_files", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "mean_score", verdict("mean_score").alias("verdict"))


def stage_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """How many rows each stage of the daily chain has written so far: (stage, n_rows)."""
    stages = {"published": spark.read.schema(_PUBLISHED).parquet(f"{out_dir}/published/topic"),
              "landed": spark.read.schema(LANDED_FILE_SCHEMA).json(f"{out_dir}/landed/batches"),
              "cleaned": spark.read.schema("dataset string, batch_id bigint").json(f"{out_dir}/landed/cleaned"),
              "scored": spark.read.schema(_SCORED).json(f"{out_dir}/scored")}
    counts = [df.agg(F.lit(name).alias("stage"), F.count("*").alias("n_rows")) for name, df in stages.items()]
    report = counts[0]
    for count in counts[1:]:
        report = report.unionByName(count)
    return report


# ---------------------------------------------------------------- the dashboard

_CUBE = ("grouped_by string, day date, dataset string, topic string, n_rows bigint, n_ids bigint, mean_score double, "
         "verdict string")


def build_tone_cube(spark: SparkSession, folder: str, out_dir: str, lexicon: DataFrame, cues: DataFrame,
                    arrivals: DataFrame | None = None, poke_seconds: float = 10, timeout_seconds: float = 600) -> DataFrame:
    """Publish all new files of ``folder``, and write the dashboard's table anew under ``out_dir/cube``.

    Number and tone of all articles published so far by UTC day of arrival, source collection and
    topic, with all subtotals; see :func:`~newslens.operators.reports.tone_subtotals` for the
    columns. Repeated articles count each time. ``cues`` (cue, label, position) give the topics;
    see :func:`update_article_history` for ``arrivals``."""
    published, path = f"{out_dir}/published", f"{out_dir}/cube"
    if not watch_folder_and_publish(spark, folder, published, poke_seconds, timeout_seconds):
        return spark.createDataFrame([], _CUBE)
    files = folder_arrivals(spark, folder) if arrivals is None else arrivals
    days = files.select("file_name", utc_date("arrived_at").alias("day"))
    articles = decode_messages(read_epochs(spark, f"{published}/topic", f"{MESSAGE_SCHEMA}, {ORIGIN_SCHEMA}"))
    place, about = ["epoch", "read_order"], ["day", "dataset", "id"]
    dated = articles.join(broadcast_if_small(days), "file_name").withColumn("dataset", collection_key("dataset"))
    scored = score_sentiment(dated, place, "summary", lexicon, carry_cols=["summary", *about])
    topics = cue_topics(scored, place, "summary", cues, carry_cols=["sentiment_score", *about])
    tone_subtotals(topics, ["day", "dataset", "topic"], "id").write.mode("overwrite").parquet(path)
    return spark.read.schema(_CUBE).parquet(path)
