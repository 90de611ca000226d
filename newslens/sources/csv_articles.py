"""The article CSV: a headed file whose text fields may be quoted and span lines."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import null_token_to_null

# Header names of the article CSV, in file order, and their types.
ARTICLE_CSV_SCHEMA = "`Unnamed: 0` bigint, `ID` string, `Content` string, `Summary` string, `Dataset` string"
CSV_TO_COLUMNS = (("Unnamed: 0", "row_index"), ("ID", "id"), ("Content", "content"), ("Summary", "summary"),
                  ("Dataset", "dataset"))
# Records end at line feeds only, and cells keep their outer white space.
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE",
                    "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TEXT_COLUMNS = ("id", "content", "summary", "dataset")
# Where a published row comes from: its file, and a number that rises along the file.
ORIGIN_SCHEMA = "file_name string, read_order bigint"


def _renamed(df: DataFrame, *origin) -> DataFrame:
    return df.select(*origin, *[F.col(f"`{src}`").alias(dst) for src, dst in CSV_TO_COLUMNS])


def read_articles_csv(spark: SparkSession, path: str, schema: str = ARTICLE_CSV_SCHEMA,
                      null_tokens: bool = False) -> DataFrame:
    """Read headed article CSV files with a declared schema.

    Quoted fields keep their line breaks and doubled quotes; an empty field
    is null. With ``null_tokens``, text cells equal to a common null token
    (``NA``, ``NaN``, ``null`` ...) become null too, as a pandas reader
    would read them; otherwise they stay text until publishing. A multi-line
    CSV file cannot be split, so each file is read by one task; callers
    doing heavy text work should spread the rows after reading."""
    df = _renamed(spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path))
    return with_null_tokens(df) if null_tokens else df


def with_null_tokens(articles: DataFrame) -> DataFrame:
    """Text cells equal to a null token become null; other columns stay."""
    return articles.withColumns({c: null_token_to_null(F.col(c)) for c in TEXT_COLUMNS})


def stream_articles_csv(spark: SparkSession, folder: str, schema: str = ARTICLE_CSV_SCHEMA,
                        max_bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Article CSV files arriving in ``folder`` as a stream; each file is read once.

    A micro-batch takes all files that wait, up to ``max_bytes_per_trigger``. Rows
    have their file's name in ``file_name``; :func:`in_reading_order` numbers them."""
    files = (spark.readStream.schema(schema).options(**CSV_READ_OPTIONS)
             .option("maxBytesPerTrigger", str(max_bytes_per_trigger)).csv(folder))
    return _renamed(files, F.col("_metadata.file_name").alias("file_name"))


def in_reading_order(batch: DataFrame) -> DataFrame:
    """Number a micro-batch's rows in ``read_order``, before anything moves them.

    One task reads a file from its start to its end, so the numbers rise with the places."""
    return batch.withColumn("read_order", F.monotonically_increasing_id())


def folder_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Name and time of every file in a folder, also of those without rows: (file_name, arrived_at)."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.regexp_extract("path", "[^/]*$", 0).alias("file_name"),
                        F.col("modificationTime").alias("arrived_at"))


def wait_for_files(spark: SparkSession, pattern: str, poke_seconds: float = 10, timeout_seconds: float = 600) -> bool:
    """Poll a Hadoop path pattern until a file matches; False after the timeout.

    Listing goes through the Hadoop file system of the path, so it works
    alike on local disk, HDFS and object stores."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    deadline = time.monotonic() + timeout_seconds
    while True:
        statuses = fs.globStatus(hadoop_path)
        if statuses is not None and len(statuses) > 0:
            return True
        if time.monotonic() >= deadline:
            return False
        time.sleep(poke_seconds)
