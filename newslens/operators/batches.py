"""Landed batch files: typed records, corrupt lines and per-batch status.

Landed lines arrive as rows ``(file_name, line_no, line)``; the whole folder
is one input, decoded with a declared record layout and no per-file schema
inference or per-file actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import is_blank
from newslens.sources.records import RECORD_COLUMNS, RECORD_KEYS, batch_number, decode_records, is_bare_nan

STATUS_OK = "ok"
STATUS_SCHEMA = "batch_no bigint, file_name string, n_lines bigint, n_records bigint, n_corrupt bigint, status string"


def landed_records(lines: DataFrame, keep_object: bool = False) -> DataFrame:
    """One row per non-blank line: batch_id, line_no, the five fields, corrupt."""
    nonblank = lines.where(~is_blank(F.col("line")))
    decoded = decode_records(nonblank.withColumn("batch_id", batch_number(F.col("file_name"))),
                             "line", keep_object=keep_object)
    extra = ["_obj"] if keep_object else []
    return decoded.select("batch_id", "line_no", *RECORD_COLUMNS, "corrupt", *extra,
                          F.col("file_name"), F.col("line"))


def read_batch_records(lines: DataFrame) -> DataFrame:
    return landed_records(lines).select("batch_id", "line_no", *RECORD_COLUMNS, "corrupt")


def good_records(lines: DataFrame) -> DataFrame:
    """Records only: corrupt and blank lines left out, duplicates kept."""
    return landed_records(lines).where(~F.col("corrupt"))


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object, with their text unchanged."""
    return (landed_records(lines).where(F.col("corrupt"))
            .select("batch_id", "line_no", "line"))


def batch_status(manifest: DataFrame, lines: DataFrame, required_key: str = "Summary") -> DataFrame:
    """Status of every expected batch: ok, missing, empty, unreadable or missing_column.

    The per-file counts come from one aggregation over all lines; the
    manifest (one row per expected file) is joined to them, so a bad batch
    is reported instead of failing the run.
    """
    return status_of_records(manifest, landed_records(lines, keep_object=True), required_key)


def status_of_records(manifest: DataFrame, decoded: DataFrame, required_key: str = "Summary") -> DataFrame:
    """:func:`batch_status` over already decoded lines.

    ``decoded`` carries either the parsed ``_obj`` map or a ``_has_key``
    flag saying whether the line has the required key."""
    has_key = F.col("_has_key") if "_has_key" in decoded.columns else F.map_contains_key("_obj", required_key)
    per_file = (decoded
                .groupBy("file_name")
                .agg(F.count("*").alias("n_lines"),
                     F.count_if(~F.col("corrupt")).alias("n_records"),
                     F.count_if(~F.col("corrupt") & has_key).alias("n_with_key")))
    joined = manifest.join(per_file, "file_name", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    n_records = F.coalesce(F.col("n_records"), F.lit(0))
    status = (F.when(F.col("size_bytes").isNull(), "missing")
              .when(n_lines == 0, "empty")
              .when(n_records == 0, "unreadable")
              .when(F.coalesce(F.col("n_with_key"), F.lit(0)) == 0, "missing_column")
              .otherwise(STATUS_OK))
    return joined.select("batch_no", "file_name", n_lines.alias("n_lines"), n_records.alias("n_records"),
                         (n_lines - n_records).alias("n_corrupt"), status.alias("status"))


def manifest_records(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of batches listed in the manifest (corrupt and blank lines out)."""
    listed = manifest.select("file_name").distinct()
    return good_records(lines.join(listed, "file_name", "left_semi"))


def usable_records(manifest: DataFrame, lines: DataFrame, required_key: str = "Summary") -> DataFrame:
    """Records of batches whose status is ok; the rest are skipped.

    Such a batch is present and has a record with the required key, which a window over
    each file's decoded lines tells, so every line is decoded once."""
    present = manifest.where(F.col("size_bytes").isNotNull()).select("file_name").distinct()
    decoded = landed_records(lines, keep_object=True).withColumn(
        "_has_key", ~F.col("corrupt") & F.map_contains_key("_obj", required_key)).drop("_obj", "line")
    usable = decoded.withColumn("_usable", F.max("_has_key").over(Window.partitionBy("file_name")))
    return usable.where(F.col("_usable") & ~F.col("corrupt")).drop("_usable", "_has_key").join(
        present, "file_name", "left_semi")


def file_sizes(lines: DataFrame, cap: int = 1_000) -> DataFrame:
    """Records of each landed file against the cap: (file_name, batch_id, n_records, room, over_cap).

    Every line that is not blank was landed as one record, malformed ones too."""
    counts = lines.groupBy("file_name").agg(F.count_if(~is_blank(F.col("line"))).alias("n_records"))
    return counts.select("file_name", batch_number(F.col("file_name")).alias("batch_id"), "n_records",
                         (F.lit(cap) - F.col("n_records")).alias("room"), (F.col("n_records") > cap).alias("over_cap"))


def manifest_size_check(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Recorded size against the bytes of the landed lines (each line plus its break)."""
    sizes = (lines.groupBy("file_name")
             .agg(F.sum(F.octet_length("line") + 1).alias("actual_bytes")))
    present = manifest.where(F.col("size_bytes").isNotNull())
    actual = F.coalesce(F.col("actual_bytes"), F.lit(0)).cast("bigint")
    return (present.join(sizes, "file_name", "left")
            .select("batch_no", "size_bytes", actual.alias("actual_bytes"),
                    (F.col("size_bytes") == actual).alias("matches")))


def nan_token_audit(lines: DataFrame) -> DataFrame:
    """Per batch and record field: bare NaN values, JSON nulls and absent keys."""
    recs = landed_records(lines, keep_object=True).where(~F.col("corrupt"))
    obj, text = F.col("_obj"), F.col("line")
    per_field = F.array(*[
        F.struct(F.lit(key).alias("field"),
                 is_bare_nan(text, obj, key).alias("is_nan"),
                 (F.map_contains_key(obj, key) & obj.getItem(key).isNull()).alias("is_null"),
                 (~F.map_contains_key(obj, key)).alias("is_missing"))
        for _, key in RECORD_KEYS])
    exploded = recs.select("batch_id", F.inline(per_field))
    return (exploded.groupBy("batch_id", "field")
            .agg(F.count_if("is_nan").alias("n_nan"),
                 F.count_if("is_null").alias("n_json_null"),
                 F.count_if("is_missing").alias("n_missing")))
