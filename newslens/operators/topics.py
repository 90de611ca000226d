"""Topics of articles by cue words, without a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import words
from newslens.operators.joins import broadcast_if_small


def topic_cues(label_sets: DataFrame, label_cues: DataFrame, set_name: str = "topics") -> DataFrame:
    """The cue words of one label set, with the place of their label: (cue, label, position)."""
    labels = label_sets.where(F.col("set_name") == set_name).groupBy("label").agg(F.min("position").alias("position"))
    return label_cues.select("label", "cue").distinct().join(broadcast_if_small(labels), "label").select(
        "cue", "label", "position")


def cue_topics(df: DataFrame, key_cols: Sequence[str], text_col: str, cues: DataFrame,
               carry_cols: Sequence[str] = ()) -> DataFrame:
    """The label with the most cue words in each normalised text: the keys, ``carry_cols`` and ``topic``.

    Every occurrence of a cue counts; of labels with equally many the one with the lowest
    position wins, and a text without cues, or a null one, has a null topic. ``key_cols`` identify
    the rows. Words are counted in the task that reads them, so few rows are shuffled."""
    keys, carried = list(key_cols), [F.first(c).alias(c) for c in carry_cols]
    tokens = df.select(*keys, *carry_cols, F.explode_outer(words(text_col)).alias("_word"))
    hits = tokens.join(broadcast_if_small(cues), F.col("_word") == F.col("cue"), "left").groupBy(
        *keys, "label", "position").agg(F.count("*").alias("_hits"), *carried)
    best = F.max(F.when(F.col("label").isNotNull(), F.struct("_hits", -F.col("position"), "label")))
    return hits.groupBy(*keys).agg(best.getField("label").alias("topic"), *carried)
