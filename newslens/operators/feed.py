"""Topic bookkeeping: delivered messages, replays, lateness, offsets and commits.

A message is identified by ``(topic, partition, offset)``; rows repeating
that identity are redeliveries of the same message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.joins import broadcast_if_small
from newslens.sources.records import json_object, message_text

MESSAGE_KEY = ("topic", "partition", "offset")
# Offsets per block when a running maximum is computed in two levels.
OFFSET_BLOCK = 100_000


def is_corrupt_value(value: Column) -> Column:
    """A message value that is null or not one JSON object."""
    text = message_text(value)
    return value.isNull() | json_object(text).isNull()


def distinct_messages(messages: DataFrame, *cols: str) -> DataFrame:
    """One row per message, keeping the named (message-constant) columns."""
    return messages.select(*MESSAGE_KEY, *cols).dropDuplicates(list(MESSAGE_KEY))


def ingest_counts(messages: DataFrame) -> DataFrame:
    """Rows, messages, replays and corrupt messages per partition and in total."""
    per_message = (messages.select(*MESSAGE_KEY, is_corrupt_value(F.col("value")).alias("_bad"))
                   .groupBy(*MESSAGE_KEY).agg(F.count("*").alias("_rows"), F.max("_bad").alias("_bad")))
    agg = per_message.rollup("partition").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"), F.count("*").alias("n_messages"),
        F.count_if("_bad").alias("n_corrupt"))
    return agg.select("partition", "n_rows", "n_messages", (F.col("n_rows") - F.col("n_messages")).alias("n_replays"),
                      "n_corrupt")


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's full content (every column, nulls explicit, bytes as base64).

    Times count in microseconds, which JSON text would round to milliseconds."""
    values = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def replayed(messages: DataFrame) -> DataFrame:
    """Positions delivered more than once, and whether all copies are identical.

    Copies are compared through a SHA-256 digest of the whole row, so the
    shuffle carries about a hundred bytes per message instead of message
    bodies; two different rows share a digest with negligible probability."""
    digest = row_digest(messages)
    agg = (messages.select("partition", "offset", digest.alias("_d"))
           .groupBy("partition", "offset")
           .agg(F.count("*").alias("n_copies"), F.min("_d").alias("_lo"), F.max("_d").alias("_hi")))
    return agg.where(F.col("n_copies") > 1).select(
        "partition", "offset", "n_copies", (F.col("_lo") == F.col("_hi")).alias("identical"))


def late(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages older than a message at a lower offset of their partition.

    The running maximum of earlier timestamps is computed in two levels, so
    no single task sorts a whole topic partition: within blocks of offsets,
    and across the (few) blocks of a partition. One shuffle by block serves
    the redelivery dedupe, the in-block window and the block maxima."""
    blocks = (messages.select(*MESSAGE_KEY, "timestamp")
              .withColumn("_block", F.floor(F.col("offset") / block))
              .repartition("topic", "partition", "_block"))
    msgs = blocks.groupBy("topic", "partition", "_block", "offset").agg(F.first("timestamp").alias("timestamp"))
    within = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    block_max = msgs.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    across = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = block_max.select("topic", "partition", "_block", F.max("_bmax").over(across).alias("_before"))
    runs = msgs.withColumn("_in_block", F.max("timestamp").over(within))
    joined = runs.join(broadcast_if_small(earlier_blocks), ["topic", "partition", "_block"], "left")
    prev = F.greatest(F.col("_in_block"), F.col("_before"))
    lateness = (F.unix_micros(prev) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)
    return joined.where(prev > F.col("timestamp")).select(
        "partition", "offset", "timestamp", lateness.alias("lateness_seconds"))


def partition_summary(messages: DataFrame) -> DataFrame:
    """Offset range, distinct messages, missing offsets and time range per partition."""
    msgs = distinct_messages(messages, "timestamp")
    agg = msgs.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count("*").alias("n_messages"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.select("partition", "first_offset", "last_offset", "n_messages",
                      (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages")).alias("n_missing_offsets"),
                      "first_ts", "last_ts")


def start_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Where each consumer group starts in every partition: (group_id, topic, partition, start_offset, committed).

    A group goes on at its greatest committed offset, or starts at the earliest message of a
    partition that it never committed."""
    key = ["group_id", "topic", "partition"]
    committed = commits.groupBy(*key).agg(F.max("committed_offset").alias("_at"))
    # One row per partition, each with the list of all groups.
    groups = commits.agg(F.collect_set("group_id").alias("_groups"))
    partitions = messages.groupBy("topic", "partition").agg(F.min("offset").alias("_first"))
    pairs = partitions.crossJoin(F.broadcast(groups)).select(F.explode("_groups").alias("group_id"), "topic", "partition", "_first")
    return pairs.join(committed, key, "left").select(
        *key, F.coalesce("_at", "_first").alias("start_offset"), F.col("_at").isNotNull().alias("committed"))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and partition: committed offset, newest offset, unconsumed messages.

    Every group is paired with each partition that has messages, whether or
    not it ever committed there. Each message is then matched to its
    partition's commit points through a hash join on the partition, one row
    per group."""
    msgs = distinct_messages(messages)
    # One row per partition, each with the list of all groups.
    groups = commits.agg(F.collect_set("group_id").alias("_groups"))
    partitions = msgs.groupBy("topic", "partition").agg(F.max("offset").alias("latest_offset"))
    committed = commits.groupBy("group_id", "topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"))
    points = (partitions.crossJoin(F.broadcast(groups)).select("topic", "partition", "latest_offset",
                                                               F.explode("_groups").alias("group_id"))
              .join(committed, ["group_id", "topic", "partition"], "left"))
    pending = (msgs.join(broadcast_if_small(points.select("group_id", "topic", "partition", "committed_offset")),
                         ["topic", "partition"])
               .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
               .groupBy("group_id", "topic", "partition").agg(F.count("*").alias("lag_messages")))
    return (points.join(pending, ["group_id", "topic", "partition"], "left")
            .select("group_id", "partition", "committed_offset", "latest_offset",
                    F.coalesce(F.col("lag_messages"), F.lit(0)).cast("bigint").alias("lag_messages")))


def commit_history(commits: DataFrame) -> DataFrame:
    """Rows, distinct commits and backward commits per group, topic and partition.

    A commit is backward when a commit with an earlier time holds a greater
    offset; a range frame over the commit time (in microseconds) finds the
    greatest earlier offset."""
    key = ["group_id", "topic", "partition"]
    distinct = commits.groupBy(*commits.columns).agg(F.count("*").alias("_n"))
    w = (Window.partitionBy(*key).orderBy(F.unix_micros("committed_at"))
         .rangeBetween(Window.unboundedPreceding, -1))
    flagged = distinct.withColumn("_earlier_max", F.max("committed_offset").over(w))
    return flagged.groupBy(*key).agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count("*").alias("n_commits"),
        F.count_if(F.col("_earlier_max") > F.col("committed_offset")).alias("n_backward"))
