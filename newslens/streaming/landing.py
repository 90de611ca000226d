"""Landing the article topic as numbered JSON-lines batches.

Messages are deduplicated on ``(topic, partition, offset)`` with streaming
state, decoded, and written by ``foreachBatch``: each micro-batch is cut
into batches of at most ``max_records`` rows, numbered densely after the
batches of earlier micro-batches, and written partitioned by ``batch_id``
with dynamic overwrite. A small landing log (one row per micro-batch: first
batch number and batch count) makes the numbering deterministic, so a
replayed micro-batch gets the same numbers and overwrites only its own
output. A write error fails the query; the checkpoint lets a restart resume
after the last landed micro-batch; ``availableNow`` flushes the last partial
batch and stops when the input is drained.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.cleaning import dedupe_within, drop_incomplete
from newslens.sources.messages import decode_messages
from newslens.sources.sinks import JSON_OPTIONS
from newslens.session import path_exists
from newslens.streaming.sinks import drain

MAX_RECORDS = 1_000
MESSAGE_KEY = ["topic", "partition", "offset"]
LANDED_COLUMNS = ["partition", "offset", "row_index", "id", "content", "summary", "dataset", "corrupt_record"]
# Landed lines hold the article under its own keys (so batch readers read
# them as articles) plus the message position and, for a message that was
# not an article, its raw text.
LANDED_KEYS = (("row_index", "Unnamed: 0"), ("id", "ID"), ("content", "Content"), ("summary", "Summary"),
               ("dataset", "Dataset"))
LANDED_FILE_SCHEMA = ("partition int, offset bigint, `Unnamed: 0` bigint, `ID` string, `Content` string, "
                      "`Summary` string, `Dataset` string, corrupt_record string, batch_id bigint")
LOG_SCHEMA = "first_batch bigint, n_batches bigint, n_records bigint"
COMMIT_SCHEMA = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"
_ROW_MASK = (1 << 33) - 1


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Distinct messages of a (streaming) topic frame, decoded into landing columns.

    Every message position seen stays in the streaming state, so a redelivery
    is dropped however late it comes."""
    deduped = messages.dropDuplicates(MESSAGE_KEY)
    return decode_messages(deduped).select("topic", "timestamp", *LANDED_COLUMNS, "corrupt")


def _previous_batches(spark: SparkSession, log_path: str, epoch_id: int) -> int:
    """The last batch number before a micro-batch, from the log entry of the one before it alone."""
    entry = f"{log_path}/epoch={epoch_id - 1}"
    if not path_exists(spark, entry):
        return 0
    last = spark.read.schema(LOG_SCHEMA).json(entry).first()
    return last["first_batch"] + last["n_batches"] - 1


def number_batches(batch: DataFrame, first_batch: int, max_records: int = MAX_RECORDS,
                   with_total: bool = False):
    """Cut a (persisted) frame into numbered batches of at most ``max_records`` rows.

    Rows are numbered within their Spark partition; the per-partition row
    counts (one small row per partition, a table bounded by the partition
    count) give each partition its starting row number, so batches fill up
    across partitions and no single task ever sees all rows. A batch spanning two partitions is written by two
    tasks, as two files of its folder."""
    pos = batch.select("*", F.spark_partition_id().alias("_pid"),
                       (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK))).alias("_idx"))
    counts = sorted((r["_pid"], r["n"]) for r in pos.groupBy("_pid").agg(F.count("*").alias("n")).collect())
    starts, total = {}, 0
    for pid, n in counts:
        starts[pid] = total
        total += n
    if not starts:
        empty = pos.drop("_pid", "_idx").withColumn("batch_id", F.lit(None).cast("bigint"))
        return (empty, 0, 0) if with_total else (empty, 0)
    # One row per Spark partition; a hash join finds each row's start in O(1).
    start_table = batch.sparkSession.createDataFrame(list(starts.items()), "_pid int, _start bigint")
    row = F.col("_start") + F.col("_idx")
    batch_id = F.lit(first_batch) + F.floor(row / max_records)
    numbered = (pos.join(F.broadcast(start_table), "_pid")
                .withColumn("batch_id", batch_id.cast("bigint")).drop("_pid", "_idx", "_start"))
    n_batches = -(-total // max_records)
    return (numbered, n_batches, total) if with_total else (numbered, n_batches)


class BatchLander:
    """The ``foreachBatch`` body of the landing query (picklable, no driver state)."""

    def __init__(self, out_dir: str, max_records: int = MAX_RECORDS, commit_group: str | None = None,
                 clean: bool = False):
        self.out_dir, self.max_records = out_dir, max_records
        self.commit_group, self.clean = commit_group, clean

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        log_path = f"{self.out_dir}/_landing_log"
        first = _previous_batches(spark, log_path, epoch_id) + 1
        batch = batch.persist()
        try:
            numbered, n_batches, n_records = number_batches(batch, first, self.max_records, with_total=True)
            landed = numbered.select("partition", "offset", *[F.col(c).alias(k) for c, k in LANDED_KEYS],
                                     "corrupt_record", "batch_id")
            (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("maxRecordsPerFile", self.max_records).options(**JSON_OPTIONS)
             .partitionBy("batch_id").json(f"{self.out_dir}/batches"))
            if self.clean:
                # With a batch's rows in one task, each cleaned batch is one file.
                records = numbered.where(~F.col("corrupt")).select(
                    "batch_id", "offset", "content", "summary", "dataset").repartition("batch_id")
                cleaned = dedupe_within(drop_incomplete(records, ["content", "summary", "dataset"]), "batch_id",
                                        ["content", "summary", "dataset"], order="offset")
                (cleaned.drop("offset").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .options(**JSON_OPTIONS).partitionBy("batch_id").json(f"{self.out_dir}/cleaned"))
            if self.commit_group:
                now = dt.datetime.now(dt.timezone.utc)
                commits = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
                (commits.select(F.lit(self.commit_group).alias("group_id"), "topic", "partition", "committed_offset",
                                F.lit(now).alias("committed_at"), F.lit(int(epoch_id)).alias("epoch"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
                 .json(f"{self.out_dir}/commits"))
            log = spark.createDataFrame([(first, n_batches, n_records)], LOG_SCHEMA)
            log.write.mode("overwrite").json(f"{log_path}/epoch={epoch_id}")
        finally:
            batch.unpersist()


def land_stream(messages: DataFrame, out_dir: str, max_records: int = MAX_RECORDS,
                commit_group: str | None = None, clean: bool = False):
    """Land a topic stream under ``out_dir`` until the input is drained.

    ``out_dir/batches/batch_id=N`` holds the landed JSON lines,
    ``_landing_log`` the records per micro-batch, ``commits`` (with
    ``commit_group``) the next offset per partition after each micro-batch,
    and ``cleaned`` (with ``clean``) each batch cleaned on arrival."""
    stream = decoded_stream(messages)
    return drain(stream, f"{out_dir}/_checkpoint",
                 foreach_batch=BatchLander(out_dir, max_records, commit_group, clean))


def landed_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed records with their batch numbers, in landing columns."""
    files = spark.read.schema(LANDED_FILE_SCHEMA).json(f"{out_dir}/batches")
    return files.select("partition", "offset", *[F.col(f"`{k}`").alias(c) for c, k in LANDED_KEYS],
                        "corrupt_record", "batch_id")


def landing_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records per landed batch and in total (``batch_id`` null)."""
    return landed_batches(spark, out_dir).rollup("batch_id").agg(F.count("*").alias("n_records"))
