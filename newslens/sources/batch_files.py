"""Landed batch files on storage, read as rows ``(file_name, line_no, line)``.

Two layouts are read alike, in one scan of the folder: numbered files
``news_data_{n}.json`` and the ``batch_id=N`` folders the landing job writes
(a batch's part files then count as one file ``news_data_{N}.json``, their
lines numbered in path order). Lines are numbered without collecting a file
anywhere: a text split holds its lines in order, so the split's start offset
and the row's position within its task order the lines of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the landed batch files under ``folder``, blank lines included."""
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_seq")))
    numbered = F.regexp_extract("_path", r"/(news_data_[0-9]+\.json)$", 1)
    batch_dir = F.regexp_extract("_path", r"/batch_id=([0-9]+)/[^/]*$", 1)
    name = (F.when(numbered != "", numbered)
            .when(batch_dir != "", F.concat(F.lit("news_data_"), batch_dir, F.lit(".json")))
            .otherwise(F.regexp_extract("_path", r"([^/]*)$", 1)))
    keyed = raw.withColumn("file_name", name)
    order = Window.partitionBy("file_name").orderBy("_path", "_start", "_seq")
    return keyed.select("file_name", F.row_number().over(order).cast("int").alias("line_no"), "line")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed article records of the landed files under ``folder``, malformed lines flagged."""
    from newslens.operators.batches import read_batch_records
    return read_batch_records(read_landed_files(spark, folder))
