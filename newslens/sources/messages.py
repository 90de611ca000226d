"""Article messages on a topic: encoding, decoding, publishing and subscribing.

A message value is one article as UTF-8 JSON with the keys ``Unnamed: 0``,
``ID``, ``Content``, ``Summary`` and ``Dataset``; the key is null. The
transport is any Structured Streaming source or sink that carries a binary
``value`` column (Kafka in production, a Parquet folder in tests).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import null_token_to_null
from newslens.sources.records import RECORD_KEYS, decode_records, message_text

ARTICLE_TOPIC = "news_topic"


def encode_articles(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rows with article columns to a binary JSON ``value``, beside the columns ``carry``; nulls written as JSON null.

    String cells equal to a CSV null token (``NA``, ``NaN``, ``null``, ...)
    become null first, as a CSV reader with pandas defaults would read them."""
    fields = []
    for name, key in RECORD_KEYS:
        col = F.col(name) if name == "row_index" else null_token_to_null(F.col(name))
        fields.append(col.alias(key))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
    return df.select(*carry, value.alias("value"))


def articles_to_messages(df: DataFrame, topic: str = ARTICLE_TOPIC, carry: Sequence[str] = ()) -> DataFrame:
    """Article rows as unkeyed messages ``(topic, key, value)``, followed by the columns ``carry``."""
    return encode_articles(df, carry).select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                                             "value", *carry)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message values into article fields plus ``corrupt_record``.

    A value that is not one JSON object (or is null) gives null fields and
    its UTF-8 text in ``corrupt_record``."""
    text = messages.withColumn("_text", message_text(F.col("value")))
    decoded = decode_records(text, "_text")
    bad = F.col("corrupt") | F.col("value").isNull()
    return decoded.withColumn("corrupt_record", F.when(bad, F.col("_text"))).withColumn(
        "corrupt", bad).drop("_text")


def publish(messages: DataFrame, servers: str, topic: str = ARTICLE_TOPIC,
            checkpoint: str | None = None):
    """Send messages to a Kafka topic; a streaming frame starts a query.

    Needs Spark's Kafka connector on the classpath."""
    if messages.isStreaming:
        return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def subscribe(spark, servers: str, topic: str = ARTICLE_TOPIC, max_offsets_per_trigger: int | None = None,
              starting_offsets: str = "earliest") -> DataFrame:
    """A stream of a Kafka topic (``topic, partition, offset, timestamp, key, value``).

    It starts from the earliest offset on a first run, or from
    ``starting_offsets`` (see :func:`starting_offsets_json`); a checkpoint
    of the consuming query takes precedence on restarts. Needs Spark's Kafka
    connector on the classpath. Capping offsets per trigger pins how many
    messages each landed micro-batch holds."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def starting_offsets_json(commits: DataFrame, group: str, partitions: int, topic: str = ARTICLE_TOPIC) -> str:
    """Kafka ``startingOffsets`` for a group: each partition at its greatest committed offset.

    All ``partitions`` of the topic are listed, as Spark's source requires; those the
    group never committed start at the earliest offset (-2). One small row per
    partition reaches the driver."""
    import json
    rows = (commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
            .groupBy("partition").agg(F.max("committed_offset").alias("o")).collect())
    starts = dict.fromkeys(range(partitions), -2) | {r["partition"]: int(r["o"]) for r in rows}
    return json.dumps({topic: {str(partition): offset for partition, offset in starts.items()}})
