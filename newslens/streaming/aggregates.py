"""Running aggregates over the article topic stream.

Every query deduplicates messages on ``(topic, partition, offset)`` with
streaming state before counting, so a redelivered message counts once, and
writes an update-mode changelog per epoch; the current result is the newest
row of each key. Hourly windows keep their state, so a message counts in its
hour however late it arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newslens.functions.text import collection_key
from newslens.operators.feed import is_corrupt_value
from newslens.operators.history import payload_digest
from newslens.operators.joins import broadcast_if_small
from newslens.operators.words import content_words, stop_word_table
from newslens.session import ship_package
from newslens.sources.records import PAYLOAD_COLUMNS
from newslens.streaming.landing import MESSAGE_KEY, decoded_stream

WINDOW = "1 hour"


def messages_per_hour(messages: DataFrame) -> DataFrame:
    """Distinct messages and corrupt messages per UTC hour of message time."""
    deduped = messages.dropDuplicates(MESSAGE_KEY)
    flagged = deduped.select("timestamp", is_corrupt_value(F.col("value")).alias("_bad"))
    return (flagged.groupBy(F.window("timestamp", WINDOW).alias("w"))
            .agg(F.count("*").alias("n_messages"), F.count_if("_bad").alias("n_corrupt"))
            .select(F.col("w.start").alias("window_start"), "n_messages", "n_corrupt"))


def dataset_counts(messages: DataFrame) -> DataFrame:
    """Records and records without a summary per collection, running.

    The aggregate is partial then final, so a dominant collection is
    combined inside each task before its rows are shuffled."""
    records = decoded_stream(messages).where(~F.col("corrupt"))
    return (records.groupBy(collection_key("dataset").alias("dataset"))
            .agg(F.count("*").alias("n_records"), F.count_if(F.col("summary").isNull()).alias("n_no_summary")))


def word_counts(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Running occurrences of each non-stop word of the article bodies."""
    records = decoded_stream(messages).where(~F.col("corrupt") & F.col("content").isNotNull())
    words = records.select(F.explode(content_words("content")).alias("word"))
    kept = words.join(broadcast_if_small(stop_word_table(stop_words)), F.col("word") == F.col("_stop"), "left_anti")
    return kept.groupBy("word").agg(F.count("*").alias("count"))


def first_payloads(messages: DataFrame) -> DataFrame:
    """Each complete payload once, with the earliest message (time, partition, offset) carrying it.

    The state keeps a digest and a message position per payload, not its text. A payload is put out
    when it first arrives, and again only if an earlier message that carries it arrives later."""
    records = decoded_stream(messages).where(
        ~F.col("corrupt") & F.col("content").isNotNull() & F.col("summary").isNotNull() & F.col("dataset").isNotNull())
    # Spark hands groups to Python one by one and converts each column by itself, so few columns carry everything.
    rows = records.select(payload_digest().alias("digest"),
                          F.array(F.unix_micros("timestamp"), "partition", "offset").alias("place"),
                          F.array(*PAYLOAD_COLUMNS).alias("payload"))
    ship_package(messages.sparkSession)
    first = rows.groupBy("digest").applyInPandasWithState(
        _first_of_payload, "place array<bigint>, payload array<string>",
        "micros long, partition int, first_offset long", "update", GroupStateTimeout.NoTimeout)
    return first.select(*[F.get("payload", F.lit(at)).alias(name) for at, name in enumerate(PAYLOAD_COLUMNS)],
                        F.get("place", F.lit(1)).cast("int").alias("partition"),
                        F.get("place", F.lit(2)).alias("first_offset"))


def _first_of_payload(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    places, payload = [], None
    for batch in batches:
        places.append(min(map(tuple, batch["place"])))
        payload = batch["payload"].iloc[0]  # the same in all messages of a group
    first = tuple(map(int, min(places)))
    if not state.exists or first < state.get:
        state.update(first)
        yield pd.DataFrame({"place": [first], "payload": [payload]})
