"""Idempotent per-epoch outputs for streaming queries.

Each micro-batch (epoch) writes its rows under ``epoch=N`` with dynamic
partition overwrite. A replayed epoch, after a failure, rewrites exactly its
own partition, so with the query checkpoint nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one epoch's rows to ``path/epoch=N`` (Parquet), replacing a previous attempt."""
    (df.withColumn("epoch", F.lit(int(epoch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def epoch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) epoch to ``path``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(transform(batch) if transform else batch, path, epoch_id)
    return handle


def drain(stream: DataFrame, checkpoint: str, foreach_batch=None, output_mode: str = "append",
          sink_path: str | None = None) -> StreamingQuery:
    """Run a streaming query until its input is drained, then stop.

    ``trigger(availableNow=True)`` processes everything available in
    bounded micro-batches and ends; the checkpoint makes the next run start
    after the last processed input. A failed batch fails the call."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All epochs written by :func:`write_epoch`, with an ``epoch`` column."""
    return spark.read.schema(f"{schema}, epoch bigint").parquet(path)


def latest_per_key(changes: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """The newest value of each key across epochs of an update-mode changelog."""
    latest = F.max_by(F.struct(*value_cols), F.col("epoch"))
    agg = changes.groupBy(*key_cols).agg(latest.alias("_v"))
    return agg.select(*key_cols, *[F.col("_v").getField(c).alias(c) for c in value_cols])
