"""Validation of arriving articles: which are fit for later steps, and what is wrong with the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import is_blank, lower_then_strip
from newslens.operators.history import payload_digest

# A row's place: its file's time of arrival and name, and its number in the file.
PLACE = ("arrived_at", "file_name", "record_no")


def validated(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``digest``, ``reasons``, ``first_file`` and ``first_record`` to rows with their ``PLACE``.

    An article is unfit if its content, summary or dataset is missing, if its summary has no words,
    or if an earlier row, or one of the ``known`` (digest, PLACE) of former loads, has the same text.
    A fit article has no reasons."""
    marked = rows.withColumn("digest", payload_digest())
    place = F.struct(*PLACE)
    firsts = marked.select("digest", *PLACE).unionByName(known.select("digest", *PLACE)).groupBy("digest").agg(
        F.min(place).alias("_first"))
    repeated = F.col("_first") < place
    reasons = F.array_compact(F.array(
        F.when(F.col("content").isNull(), "no_content"), F.when(F.col("dataset").isNull(), "no_dataset"),
        F.when(F.col("summary").isNull(), "no_summary"),
        F.when(F.col("summary").isNotNull() & is_blank(lower_then_strip("summary")), "no_words"),
        F.when(repeated, "repeated")))
    return marked.join(firsts, "digest").select(
        *rows.columns, "digest", F.array_sort(reasons).alias("reasons"),
        F.when(repeated, F.col("_first.file_name")).alias("first_file"),
        F.when(repeated, F.col("_first.record_no")).alias("first_record"))
