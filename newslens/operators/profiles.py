"""Profiles of the article table: missing values, lengths, duplicates, names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import NULL_TOKENS, collection_key, count_words, is_blank

ARTICLE_COLUMNS = ("row_index", "id", "content", "summary", "dataset")
PAYLOAD = ("content", "summary", "dataset")


def null_profile(articles: DataFrame) -> DataFrame:
    """Nulls, empty, blank and textual null-token cells per column, in one pass."""
    tokens = [t for t in NULL_TOKENS if t != ""]
    aggs = [F.count("*").alias("n_rows")]
    for c in ARTICLE_COLUMNS:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__null"))
        if c == "row_index":
            continue
        aggs += [F.count_if(col == "").alias(f"{c}__empty"),
                 F.count_if((col != "") & is_blank(col)).alias(f"{c}__blank"),
                 F.count_if(col.isin(tokens)).alias(f"{c}__token")]
    wide = articles.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                 (zero if c == "row_index" else F.col(f"{c}__empty")).alias("n_empty"),
                 (zero if c == "row_index" else F.col(f"{c}__blank")).alias("n_blank"),
                 (zero if c == "row_index" else F.col(f"{c}__token")).alias("n_null_token"))
        for c in ARTICLE_COLUMNS])
    return wide.select("n_rows", F.inline(rows)).select(
        "column_name", "n_rows", "n_null", "n_empty", "n_blank", "n_null_token")


def text_length_stats(articles: DataFrame) -> DataFrame:
    """Rows, missing bodies, mean words and longest body per collection."""
    missing = is_blank("content")
    return (articles.groupBy(collection_key("dataset").alias("dataset"))
            .agg(F.count("*").alias("n_rows"),
                 F.count_if(missing).alias("n_no_content"),
                 F.avg(F.when(~missing, count_words("content"))).alias("avg_words"),
                 F.max(F.when(~missing, F.length("content"))).cast("bigint").alias("max_chars")))


def duplicate_rate(articles: DataFrame) -> DataFrame:
    """Rows, distinct rows and distinct payloads per collection (nulls equal nulls).

    Both distinct counts come from one pre-aggregation on the full row, so
    repeats collapse map-side before the per-collection shuffle."""
    rows = (articles.groupBy(*ARTICLE_COLUMNS).agg(F.count("*").alias("_n"))
            .withColumn("_collection", collection_key("dataset")))
    payloads = (rows.groupBy("_collection", *PAYLOAD)
                .agg(F.sum("_n").alias("_n"), F.count("*").alias("_rows")))
    return (payloads.groupBy(F.col("_collection").alias("dataset"))
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.sum("_rows").cast("bigint").alias("n_distinct_rows"),
                 F.count("*").alias("n_distinct_payloads")))


def name_variants(articles: DataFrame) -> DataFrame:
    """Each raw spelling of a collection name with its row count."""
    return (articles.where(F.col("dataset").isNotNull()).groupBy("dataset")
            .agg(F.count("*").alias("n_rows"))
            .select(collection_key("dataset").alias("collection"), F.col("dataset").alias("variant"), "n_rows"))


def republished(articles: DataFrame) -> DataFrame:
    """Complete payloads carried under two or more distinct non-empty ids."""
    complete = articles.dropna(subset=list(PAYLOAD))
    good_id = F.col("id").isNotNull() & (F.col("id") != "")
    per_id = (complete.groupBy(*PAYLOAD, "id")
              .agg(F.count("*").alias("_n"), F.min("row_index").alias("_first")))
    grouped = per_id.groupBy(*PAYLOAD).agg(
        F.min("_first").alias("first_row_index"), F.sum("_n").cast("bigint").alias("n_rows"),
        F.count_if(good_id).alias("n_ids"),
        F.sort_array(F.collect_list(F.when(good_id, F.col("id")))).alias("ids"))
    return grouped.where(F.col("n_ids") >= 2).select("first_row_index", "n_rows", "n_ids", "ids")


def id_conflicts(articles: DataFrame) -> DataFrame:
    """Ids that carry two or more different payloads."""
    keyed = articles.where(F.col("id").isNotNull() & (F.col("id") != ""))
    versions = keyed.groupBy("id", *PAYLOAD).agg(F.count("*").alias("_n"))
    per_id = versions.groupBy("id").agg(F.sum("_n").cast("bigint").alias("n_rows"),
                                        F.count("*").alias("n_versions"))
    return per_id.where(F.col("n_versions") >= 2)
