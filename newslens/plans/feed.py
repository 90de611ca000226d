"""Jobs over the article topic as delivered (``feed_messages``) and its commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import feed as FD
from newslens.sources.messages import decode_messages
from newslens.sources.tables import read_table

LANDING_GROUP = "news-landing"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_commits")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, messages, replays and corrupt messages per partition and in total."""
    return FD.ingest_counts(_messages(spark, data_dir))


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once."""
    return FD.replayed(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages older than an earlier message of their partition, and by how much."""
    return FD.late(_messages(spark, data_dir))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, gaps and times per topic partition."""
    return FD.partition_summary(_messages(spark, data_dir))


def subscription_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset at which each consumer group starts reading every topic partition."""
    return FD.start_offsets(read_table(spark, data_dir, "feed_messages"), read_table(spark, data_dir, "consumer_commits"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed and newest offsets and unconsumed messages per group and partition."""
    return FD.consumer_lag(_messages(spark, data_dir), _commits(spark, data_dir))


def commit_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and backward commits per group and partition."""
    return FD.commit_history(_commits(spark, data_dir))


def restart_points(commits: DataFrame, group: str = LANDING_GROUP) -> DataFrame:
    """The next offset to read per topic partition: the group's greatest commit."""
    return (commits.where(F.col("group_id") == group).groupBy("topic", "partition")
            .agg(F.max("committed_offset").alias("_restart")))


def uncommitted_messages(messages: DataFrame, commits: DataFrame, group: str = LANDING_GROUP) -> DataFrame:
    """Distinct messages at or after the group's restart point (all of a partition it never committed)."""
    msgs = messages.dropDuplicates(list(FD.MESSAGE_KEY))
    joined = msgs.join(restart_points(commits, group), ["topic", "partition"], "left")
    return joined.where(F.col("_restart").isNull() | (F.col("offset") >= F.col("_restart"))).drop("_restart")


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages decoded into article fields, in landing layout without a batch number."""
    msgs = messages.dropDuplicates(list(FD.MESSAGE_KEY))
    return decode_messages(msgs).select("partition", "offset", "row_index", "id", "content", "summary",
                                        "dataset", "corrupt_record", "timestamp", "corrupt")


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

_MESSAGES_SQL = 'SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_messages'

REPLAYED_MESSAGES_SQL = """
SELECT "partition", "offset", count(*) AS n_copies,
       count(DISTINCT (topic, "partition", "offset", "timestamp", key, value)) = 1 AS identical
FROM feed_messages GROUP BY "partition", "offset" HAVING count(*) > 1
"""

PARTITION_OFFSET_SUMMARY_SQL = f"""
WITH m AS ({_MESSAGES_SQL})
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_messages,
       max("offset") - min("offset") + 1 - count(*) AS n_missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM m GROUP BY "partition"
"""

LATE_MESSAGES_SQL = f"""
WITH m AS ({_MESSAGES_SQL}),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM m)
SELECT "partition", "offset", "timestamp",
       (epoch_us(prev_max) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM p WHERE prev_max > "timestamp"
"""

CONSUMER_LAG_SQL = f"""
WITH m AS ({_MESSAGES_SQL}),
parts AS (SELECT topic, "partition", max("offset") AS latest_offset FROM m GROUP BY ALL),
groups AS (SELECT DISTINCT group_id FROM consumer_commits),
c AS (SELECT group_id, topic, "partition", max(committed_offset) AS committed_offset FROM consumer_commits GROUP BY ALL),
pts AS (SELECT g.group_id, p.topic, p."partition", p.latest_offset, c.committed_offset
        FROM groups g CROSS JOIN parts p
        LEFT JOIN c ON c.group_id = g.group_id AND c.topic = p.topic AND c."partition" = p."partition")
SELECT pts.group_id, pts."partition", pts.committed_offset, pts.latest_offset,
       (SELECT count(*) FROM m WHERE m.topic = pts.topic AND m."partition" = pts."partition"
          AND (pts.committed_offset IS NULL OR m."offset" >= pts.committed_offset)) AS lag_messages
FROM pts
"""

COMMIT_HISTORY_CHECK_SQL = """
WITH d AS (SELECT group_id, topic, "partition", committed_offset, committed_at, count(*) AS n
           FROM consumer_commits GROUP BY ALL)
SELECT group_id, topic, "partition", sum(n)::BIGINT AS n_rows, count(*) AS n_commits,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d e WHERE e.group_id = d.group_id AND e.topic = d.topic
                         AND e."partition" = d."partition" AND e.committed_at < d.committed_at
                         AND e.committed_offset > d.committed_offset)) AS n_backward
FROM d GROUP BY group_id, topic, "partition"
"""

INGEST_COUNTS_SQL = """
WITH t AS (SELECT topic, "partition", "offset", decode(value) AS txt, value IS NULL AS null_value FROM feed_messages),
f AS (SELECT *, regexp_replace(txt, '(:[ \\t\\n\\x0B\\f\\r]*)NaN([ \\t\\n\\x0B\\f\\r]*[,}])', '\\1null\\2', 'g') AS fixed
      FROM t),
m AS (SELECT topic, "partition", "offset", count(*) AS n_rows,
             bool_or(null_value OR NOT coalesce(CASE WHEN json_valid(fixed) THEN json_type(fixed::JSON) = 'OBJECT' END, false)) AS bad
      FROM f GROUP BY ALL),
p AS (SELECT "partition", sum(n_rows)::BIGINT AS n_rows, count(*) AS n_messages, count(*) FILTER (WHERE bad) AS n_corrupt
      FROM m GROUP BY "partition")
SELECT "partition", n_rows, n_messages, n_rows - n_messages AS n_replays, n_corrupt FROM p
UNION ALL
SELECT NULL, sum(n_rows)::BIGINT, sum(n_messages)::BIGINT, (sum(n_rows) - sum(n_messages))::BIGINT,
       sum(n_corrupt)::BIGINT FROM p
"""

SUBSCRIPTION_START_OFFSETS_SQL = """
WITH p AS (SELECT topic, "partition", min("offset") AS earliest FROM feed_messages GROUP BY ALL),
g AS (SELECT DISTINCT group_id FROM consumer_commits),
c AS (SELECT group_id, topic, "partition", max(committed_offset) AS at FROM consumer_commits GROUP BY ALL)
SELECT g.group_id, p.topic, p."partition", coalesce(c.at, p.earliest) AS start_offset, c.at IS NOT NULL AS committed
FROM g CROSS JOIN p LEFT JOIN c ON c.group_id = g.group_id AND c.topic = p.topic AND c."partition" = p."partition"
"""
