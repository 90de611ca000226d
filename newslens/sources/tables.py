"""Named Parquet tables under one data folder.

A table ``name`` is either the file ``<folder>/<name>.parquet`` or a folder of
Parquet part files with that name; both read the same way, so column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The layout of each input table. Reading with a declared schema skips the
# footer-inference job a Parquet read otherwise starts, and pins the types
# the jobs rely on.
TABLE_SCHEMAS = {
    "articles": "row_index bigint, id string, content string, summary string, dataset string",
    "feed_messages": "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    "batch_lines": "file_name string, line_no int, line string",
    "batch_manifest": "batch_no bigint, file_name string, size_bytes bigint, modified_at timestamp",
    "score_lines": "batch_no bigint, summary string, sentiment_score string",
    "consumer_commits": "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp",
    "lexicon": "word string, valence double, boost double, negates boolean",
    "stop_words": "list_name string, word string",
    "label_sets": "set_name string, position int, label string",
    "label_cues": "label string, cue string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of the data folder, with its declared layout when it has one."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Read one named table as a stream of arriving Parquet files.

    The schema is taken from the table once and declared on the stream, so
    no file is inferred twice; new part files under the table are picked up
    by later triggers. A micro-batch takes all files that wait, up to
    ``max_bytes_per_trigger``; what is left follows in the next ones.
    """
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path.replace(".parquet", ".parque[t]"))
