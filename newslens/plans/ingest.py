"""Ingest jobs: publish article rows to the topic, from a table or from arriving files.

The topic sink is a Parquet folder of ``(topic, key, value)`` messages written
exactly once per input file through a streaming checkpoint; with Spark's
Kafka connector, :func:`newslens.sources.messages.publish` sends the same
frame to a broker instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import run_folder
from newslens.sources.csv_articles import in_reading_order, stream_articles_csv, wait_for_files
from newslens.sources.messages import articles_to_messages
from newslens.sources.tables import stream_table, table_path
from newslens.streaming.landing import number_batches
from newslens.streaming.sinks import drain, read_epochs, write_epoch

MESSAGE_SCHEMA = "topic string, key binary, value binary"
CHUNK_ROWS = 1_000


class ChunkPublisher:
    """``foreachBatch`` body: publish the epoch's rows and count them per chunk of 1,000."""

    def __init__(self, out_dir: str, chunk_rows: int = CHUNK_ROWS, carry: Sequence[str] = ()):
        self.out_dir, self.chunk_rows, self.carry = out_dir, chunk_rows, list(carry)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch = in_reading_order(batch).persist()
        try:
            numbered, _ = number_batches(batch, 1, self.chunk_rows)
            numbered = numbered.persist()
            write_epoch(articles_to_messages(numbered, carry=self.carry), f"{self.out_dir}/topic", epoch_id)
            report = numbered.groupBy(F.col("batch_id").alias("chunk")).agg(F.count("*").alias("n_sent"))
            write_epoch(report, f"{self.out_dir}/sent", epoch_id)
            numbered.unpersist()
        finally:
            batch.unpersist()


def publish_stream(articles: DataFrame, out_dir: str, carry: Sequence[str] = ()) -> None:
    """Publish a stream of article rows to the topic folder until drained, with the columns ``carry`` beside them."""
    drain(articles, f"{out_dir}/_checkpoint", foreach_batch=ChunkPublisher(out_dir, carry=carry))


def sent_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows sent per chunk of each micro-batch and in total (``chunk`` null)."""
    sent = read_epochs(spark, f"{out_dir}/sent", "chunk bigint, n_sent bigint")
    return sent.rollup("epoch", "chunk").agg(F.sum("n_sent").alias("n_sent")).where(
        F.col("chunk").isNotNull() | F.col("epoch").isNull())


def watch_folder_and_publish(spark: SparkSession, folder: str, out_dir: str, poke_seconds: float = 10,
                             timeout_seconds: float = 600) -> bool:
    """Wait for article CSV files in ``folder`` and publish each arriving file once.

    Returns False when no file arrived before the timeout. Restarting with
    the same ``out_dir`` publishes only files not read before. Each message keeps
    its file's name and its place in the reading order beside it."""
    if not wait_for_files(spark, f"{folder.rstrip('/')}/*", poke_seconds, timeout_seconds):
        return False
    publish_stream(stream_articles_csv(spark, folder), out_dir, carry=["file_name", "read_order"])
    return True


def published_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages a publishing run wrote to its topic folder."""
    return read_epochs(spark, f"{out_dir}/topic", MESSAGE_SCHEMA).drop("epoch")


def watch_and_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     poke_seconds: float = 10, timeout_seconds: float = 600) -> DataFrame:
    """Wait for article files, then publish each arriving file's rows once.

    The wait polls every ``poke_seconds`` for up to ``timeout_seconds``; the
    stream's checkpoint records which files were read, so a restart never
    reads a file twice, and the run ends when no unread file is left."""
    out = out_dir or run_folder(spark, "watch_and_ingest")
    if not wait_for_files(spark, table_path(data_dir, "articles"), poke_seconds, timeout_seconds):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    publish_stream(stream_table(spark, data_dir, "articles"), out)
    return read_epochs(spark, f"{out}/topic", MESSAGE_SCHEMA).drop("epoch")
