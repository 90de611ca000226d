"""Word tokens and counts of article text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import strip_then_lower, words
from newslens.operators.joins import broadcast_if_small

WORD_COUNT_LISTS = ("english", "extras")
MAX_STOP_WORDS = 1_000_000


def stop_word_table(stop_words: DataFrame, lists: Sequence[str] = WORD_COUNT_LISTS) -> DataFrame:
    """Distinct lower-cased stop words of the chosen lists, as column ``_stop``."""
    return (stop_words.where(F.col("list_name").isin(list(lists)))
            .select(F.lower("word").alias("_stop")).distinct())


def stop_word_list(stop_words: DataFrame, lists: Sequence[str] = WORD_COUNT_LISTS,
                   max_words: int = MAX_STOP_WORDS) -> list[str]:
    """The stop words of the chosen lists, for in-row filtering of token arrays.

    A stop list is a small dimension table; it is fetched only up to
    ``max_words`` entries and a longer list is refused rather than shipped
    to every task."""
    rows = stop_word_table(stop_words, lists).limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(f"stop-word list longer than {max_words} entries")
    return [r["_stop"] for r in rows]


def content_words(text) -> Column:
    """Normalised (strip, then lower) words of a text, empty tokens discarded."""
    return words(strip_then_lower(text))


def explode_words(df: DataFrame, text: Column, stop_words: DataFrame, keep: Sequence[str] = (),
                  lists: Sequence[str] = WORD_COUNT_LISTS) -> DataFrame:
    """One row per non-stop word of the text (column ``word``), other columns kept."""
    exploded = df.select(*keep, F.explode(content_words(text)).alias("word"))
    stops = broadcast_if_small(stop_word_table(stop_words, lists))
    return exploded.join(stops, F.col("word") == F.col("_stop"), "left_anti")


def word_counts(words_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences (not documents) per word, optionally per group.

    The aggregate is partial-then-final, so a very frequent word is
    combined map-side before any shuffle."""
    return words_df.groupBy(*by, "word").agg(F.count("*").alias("count"))


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Count descending, then word ascending."""
    return counts.orderBy(F.desc("count"), F.asc("word"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words with their 1-based rank (a top-k, not a full sort)."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def top_words_per_group(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """The k most frequent words of each group, ranked by count then word.

    The row-number filter lets Spark apply a per-group limit before the
    window's shuffle, so each task ships at most k rows per group."""
    w = Window.partitionBy(*by).orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "word", "count")
