"""Writers: JSON lines, JSON lines per batch, and one headed CSV file.

Nulls are written as JSON ``null`` (never left out); timestamps in ISO form
to the second with their offset. Per-batch output is partitioned by the batch column with
dynamic partition overwrite, so a rerun replaces only the batches it
writes and leaves every other batch's output as it stands.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}
# A CSV layout that round-trips text exactly: outer spaces kept, null as a field
# with nothing in it and the empty string as a pair of quotes.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""'}


def write_jsonl(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows as JSON lines."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def write_batches(df: DataFrame, path: str, by: str = "batch_id") -> None:
    """Write one JSON-lines output per batch; a rerun replaces only the batches present.

    Rows are gathered by batch first, so the number of files follows the data
    and not the number of tasks; adaptive execution splits a very large batch
    over several tasks and files."""
    (df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).options(**JSON_OPTIONS).json(path))


def write_partitions(df: DataFrame, path: str, by: str) -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines written by these sinks with a declared schema."""
    return spark.read.schema(schema).json(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with headed CSV: one part file, or as many as there are tasks.

    With ``single_file`` only the final write runs in one task; everything
    upstream keeps its parallelism because the single partition comes from a
    shuffle, not a ``coalesce`` that would pull the whole plan into one task."""
    (df.repartition(1) if single_file else df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV written by :func:`export_csv` back, nulls and empty strings distinct.

    The reader turns an empty field into a text of its own and texts equal to that into nulls;
    a random text makes sure that no field has it."""
    reading = {"multiLine": "true", "lineSep": "\n", "nullValue": f"null-{uuid.uuid4().hex}", "emptyValue": ""}
    return spark.read.schema(schema).options(**CSV_OPTIONS | reading).csv(path)
