"""Jobs over the landed JSON-lines batches (``batch_lines`` and its manifest).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.text import tokenize_keep_empty, strip_then_lower, remove_stop_words, scoring_tokens
from newslens.operators import batches as B
from newslens.operators.cleaning import dedupe, dedupe_within, drop_incomplete
from newslens.operators.joins import broadcast_if_small, spread
from newslens.operators.reports import mean_sentiment, with_previous
from newslens.operators.sentiment import lexicon_entries, normalise_summary, score_sentiment, score_texts
from newslens.operators.words import (WORD_COUNT_LISTS, explode_words, sort_by_count, stop_word_list,
                                      top_words as top_k_words, top_words_per_group, word_counts)
from newslens.operators.approx import distinct_estimate, heavy_hitters
from newslens.session import remove_own_folder, run_folder
from newslens.sources.records import PAYLOAD_COLUMNS, RECORD_COLUMNS
from newslens.sources.sinks import export_csv, read_csv_export, read_jsonl, write_batches, write_jsonl
from newslens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "batch_lines"))


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_manifest")


# ---------------------------------------------------------------- reading

def read_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines in one pass as typed records, malformed lines flagged."""
    return B.read_batch_records(_lines(spark, data_dir))


def quarantine_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that are not one JSON object, with batch and line number."""
    return B.corrupt_lines(_lines(spark, data_dir))


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every expected batch file, so bad batches are skipped and reported."""
    status = B.batch_status(_manifest(spark, data_dir), _lines(spark, data_dir))
    return status.select("batch_no", "n_lines", "n_records", "n_corrupt", "status")


def manifest_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded file sizes against the bytes of the landed lines."""
    return B.manifest_size_check(_manifest(spark, data_dir), _lines(spark, data_dir))


def landing_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each landed file holds, and whether that keeps to the landing job's cap."""
    return B.file_sizes(read_table(spark, data_dir, "batch_lines"))


def nan_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare NaN, JSON null and absent keys per batch and article field."""
    return B.nan_token_audit(_lines(spark, data_dir))


# ---------------------------------------------------------------- sentiment

def score_sentiment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record's normalised summary and its compound score."""
    recs = B.good_records(_lines(spark, data_dir))
    lexicon = read_table(spark, data_dir, "lexicon")
    scored = score_sentiment(recs, ["batch_id", "line_no"], "summary", lexicon)
    return scored.select("batch_id", "line_no", "summary", "sentiment_score")


def scored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every record of the usable (status ok) batches, uncleaned."""
    recs = B.usable_records(_manifest(spark, data_dir), _lines(spark, data_dir))
    lexicon = read_table(spark, data_dir, "lexicon")
    scored = score_sentiment(recs, ["batch_id", "line_no"], "summary", lexicon)
    return scored.select("batch_id", "line_no", "summary", "sentiment_score")


def tone_by_batch(scored: DataFrame) -> DataFrame:
    """Mean score and verdict per scored batch."""
    return mean_sentiment(scored, "batch_id")


def batch_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is the tone of each batch of news: mean score and a verdict."""
    return tone_by_batch(scored_batches(spark, data_dir))


def batch_tone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored batch's mean beside the previous scored batch's."""
    trend = with_previous(batch_tone(spark, data_dir).select("batch_id", "mean_score"), "batch_id", "mean_score")
    return trend.select("batch_id", "mean_score", F.col("prev_batch_id"), F.col("prev_mean_score").alias("prev_mean"),
                        (F.col("mean_score") - F.col("prev_mean_score")).alias("delta"))


def verdict_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many scored batches fall under each verdict."""
    return (batch_tone(spark, data_dir).groupBy("verdict")
            .agg(F.count("*").alias("n_batches"), F.sum("n_rows").alias("n_rows")))


def most_extreme_articles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most positive and k most negative scored articles of each batch."""
    scored = scored_batches(spark, data_dir)
    polar = scored.where(F.col("sentiment_score") != 0).withColumn(
        "polarity", F.when(F.col("sentiment_score") > 0, "positive").otherwise("negative"))
    strength = F.when(F.col("polarity") == "positive", -F.col("sentiment_score")).otherwise(F.col("sentiment_score"))
    w = Window.partitionBy("batch_id", "polarity").orderBy(strength, F.col("line_no"))
    ranked = polar.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("batch_id", "polarity", "rank", "line_no", "summary", "sentiment_score")


def content_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the full article body beside the summary, per landed record."""
    recs = B.good_records(_lines(spark, data_dir))
    lexicon = read_table(spark, data_dir, "lexicon")
    texts = {"content_score": normalise_summary("content"), "summary_score": normalise_summary("summary")}
    return score_texts(recs, ["batch_id", "line_no"], texts, lexicon).select(
        "batch_id", "line_no", "content_score", "summary_score")


def _summary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = B.good_records(_lines(spark, data_dir))
    return recs.select("batch_id", "line_no", F.posexplode(scoring_tokens(normalise_summary("summary")))
                       .alias("pos", "token"))


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and record counts of each valence word in landed summaries."""
    lex = broadcast_if_small(read_table(spark, data_dir, "lexicon").where(F.col("valence").isNotNull())
                             .select("word", "valence"))
    hits = _summary_tokens(spark, data_dir).join(lex, F.col("token") == F.col("word"))
    return (hits.groupBy("word", "valence")
            .agg(F.count("*").alias("n_occurrences"),
                 F.count_distinct("batch_id", "line_no").alias("n_records")))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: tokens, valence hits, boosters, negators and the covered share."""
    recs = B.good_records(_lines(spark, data_dir))
    tokens = recs.select("batch_id", F.explode_outer(scoring_tokens(normalise_summary("summary"))).alias("token"))
    lex = broadcast_if_small(lexicon_entries(read_table(spark, data_dir, "lexicon")))
    joined = tokens.join(lex, F.col("token") == F.col("_word"), "left")
    agg = joined.groupBy("batch_id").agg(
        F.count("token").alias("n_tokens"),
        F.count_if(F.col("_valence").isNotNull()).alias("n_valence"),
        F.count_if(F.col("_boost").isNotNull()).alias("n_boost"),
        F.count_if(F.coalesce(F.col("_negates"), F.lit(False))).alias("n_negate"))
    return agg.withColumn("coverage", F.when(F.col("n_tokens") > 0, F.col("n_valence") / F.col("n_tokens")))


# ---------------------------------------------------------------- cleaning

def cleaned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch and distinct complete payload (index and id dropped first)."""
    recs = B.manifest_records(_manifest(spark, data_dir), _lines(spark, data_dir))
    payload = drop_incomplete(recs.select("batch_id", "line_no", *PAYLOAD_COLUMNS), PAYLOAD_COLUMNS)
    return dedupe_within(payload, "batch_id", PAYLOAD_COLUMNS, order="line_no")


def row_counts(recs: DataFrame) -> DataFrame:
    """Per batch: records, complete records, and distinct complete payloads; plus a total row."""
    complete = F.col("content").isNotNull() & F.col("summary").isNotNull() & F.col("dataset").isNotNull()
    per_payload = (recs.groupBy("batch_id", *PAYLOAD_COLUMNS)
                   .agg(F.count("*").alias("_n"), F.max(complete.cast("int")).alias("_complete")))
    per_batch = per_payload.groupBy("batch_id").agg(
        F.sum("_n").alias("n_records"),
        F.sum(F.when(F.col("_complete") == 1, F.col("_n")).otherwise(0)).alias("n_complete"),
        F.sum("_complete").alias("n_cleaned"))
    total = per_batch.groupBy().agg(F.lit(None).cast("bigint").alias("batch_id"),
                                    F.sum("n_records").alias("n_records"),
                                    F.sum("n_complete").alias("n_complete"),
                                    F.sum("n_cleaned").alias("n_cleaned"))
    cols = ["batch_id", "n_records", "n_complete", "n_cleaned"]
    return (per_batch.select(*[F.col(c).cast("bigint") for c in cols])
            .unionByName(total.where(F.col("n_records").isNotNull()).select(*[F.col(c).cast("bigint") for c in cols])))


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch read, complete, and left after the within-batch dedupe, plus a total."""
    return row_counts(B.manifest_records(_manifest(spark, data_dir), _lines(spark, data_dir)))


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete payloads that occur in two or more landed batches."""
    recs = B.manifest_records(_manifest(spark, data_dir), _lines(spark, data_dir))
    complete = drop_incomplete(recs.select("batch_id", *PAYLOAD_COLUMNS), PAYLOAD_COLUMNS)
    agg = complete.groupBy(*PAYLOAD_COLUMNS).agg(
        F.count_distinct("batch_id").alias("n_batches"), F.count("*").alias("n_records"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
    return agg.where(F.col("n_batches") >= 2)


def cleaned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the cleaned batches (not written), keyed by each payload's first line."""
    cleaned = cleaned_batches(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    return score_sentiment(cleaned, ["batch_id", "line_no"], "summary", lexicon)


def clean_then_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the cleaned batches, as the documented flow intends; one scored output per batch."""
    path = f"{out_dir or run_folder(spark, 'clean_then_score')}/scored"
    write_batches(cleaned_scores(spark, data_dir).select("batch_id", "line_no", "summary", "sentiment_score"), path)
    return read_jsonl(spark, path, SCORED_SCHEMA).select("batch_id", "summary", "sentiment_score")


# ---------------------------------------------------------------- words

def _deduped_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = B.good_records(_lines(spark, data_dir)).select(*RECORD_COLUMNS)
    return drop_incomplete(dedupe(recs), RECORD_COLUMNS)


def _word_counts_of(spark: SparkSession, data_dir: str, column: str,
                    lists: tuple[str, ...] = WORD_COUNT_LISTS) -> DataFrame:
    recs = _deduped_complete_records(spark, data_dir)
    stops = read_table(spark, data_dir, "stop_words")
    return word_counts(explode_words(recs, F.col(column), stops, lists=lists))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop word in the deduplicated article bodies, sorted."""
    return sort_by_count(_word_counts_of(spark, data_dir, "content"))


def early_stop_list_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body word counts under the earlier second-pass stop list (english plus its first extras).

    Set beside ``word_frequency`` it shows what each extra list removes."""
    return sort_by_count(_word_counts_of(spark, data_dir, "content", lists=("english", "extras_early")))


def summary_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-stop word in the deduplicated summaries, sorted."""
    return sort_by_count(_word_counts_of(spark, data_dir, "summary"))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent article-body words."""
    return top_k_words(_word_counts_of(spark, data_dir, "content"), k)


def top_words_per_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent article-body words of each landed batch."""
    recs = B.good_records(_lines(spark, data_dir)).select("batch_id", *RECORD_COLUMNS)
    complete = drop_incomplete(dedupe(recs), RECORD_COLUMNS)
    stops = read_table(spark, data_dir, "stop_words")
    counts = word_counts(explode_words(complete, F.col("content"), stops, keep=["batch_id"]), by=["batch_id"])
    return top_words_per_group(counts, ["batch_id"], k)


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body and summary tokens of each cleaned record, before and after stop words."""
    recs = _deduped_complete_records(spark, data_dir)
    stops = stop_word_list(read_table(spark, data_dir, "stop_words"))
    content = tokenize_keep_empty(strip_then_lower("content"))
    summary = tokenize_keep_empty(strip_then_lower("summary"))
    tokens = recs.select("row_index", "id", content.alias("content_words"), summary.alias("summary_words"))
    return tokens.select("*", remove_stop_words("content_words", stops).alias("content_filtered"),
                         remove_stop_words("summary_words", stops).alias("summary_filtered"))


# ---------------------------------------------------------------- jobs that write

CLEANED_SCHEMA = "content string, summary string, dataset string, batch_id bigint"
SCORED_SCHEMA = "line_no int, summary string, sentiment_score double, batch_id bigint"
REPORT_SCHEMA = "batch_id bigint, n_records bigint, n_complete bigint, n_cleaned bigint"


def run_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Clean every landed batch and write the results under ``out_dir``.

    Lines are decoded once and written as Parquet (``_decoded``); the four
    outputs then read only the columns they need from it, and the written
    table cuts the lineage, so a lost executor costs a re-read, not a
    re-parse. Writes ``status`` (the batch check, kept as a run report),
    ``quarantine`` (corrupt lines beside the cleaned output),
    ``cleaned/batch_id=N`` (JSON lines per batch; a rerun replaces only the
    batches it cleans) and ``row_counts`` (rows before and after cleaning per
    batch). Missing, empty and unreadable batches are skipped. Returns the
    written tables."""
    lines, manifest = _lines(spark, data_dir), _manifest(spark, data_dir)
    decoded = B.landed_records(lines, keep_object=True).withColumn(
        "_has_key", F.map_contains_key("_obj", "Summary")).drop("_obj")
    scratch = f"{out_dir}/_decoded-{uuid.uuid4().hex}"
    decoded.write.mode("errorifexists").parquet(scratch)
    decoded = spark.read.parquet(scratch)
    write_jsonl(B.status_of_records(manifest, decoded), f"{out_dir}/status")
    status = read_jsonl(spark, f"{out_dir}/status", B.STATUS_SCHEMA)
    write_jsonl(decoded.where(F.col("corrupt")).select("batch_id", "line_no", "line"), f"{out_dir}/quarantine")
    usable = status.where(~F.col("status").isin("missing", "empty", "unreadable")).select("file_name")
    recs = decoded.where(~F.col("corrupt")).join(broadcast_if_small(usable), "file_name", "left_semi")
    write_jsonl(row_counts(recs), f"{out_dir}/row_counts")
    payload = drop_incomplete(recs.select("batch_id", "line_no", *PAYLOAD_COLUMNS), PAYLOAD_COLUMNS)
    cleaned = dedupe_within(payload, "batch_id", PAYLOAD_COLUMNS, order="line_no")
    write_batches(cleaned.select("batch_id", *PAYLOAD_COLUMNS), f"{out_dir}/cleaned")
    remove_own_folder(spark, scratch)
    counts = read_jsonl(spark, f"{out_dir}/row_counts", REPORT_SCHEMA)
    return {
        # The folder may hold batches of earlier runs; only this run's are returned.
        "cleaned": read_jsonl(spark, f"{out_dir}/cleaned", CLEANED_SCHEMA).join(
            broadcast_if_small(counts.where("n_cleaned > 0").select("batch_id")), "batch_id", "left_semi"),
        "quarantine": read_jsonl(spark, f"{out_dir}/quarantine", "batch_id bigint, line_no int, line string"),
        "status": status,
        "row_counts": counts,
    }


def clean_landed_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned landed batches: one row per batch and distinct complete payload."""
    out = run_cleaning(spark, data_dir, out_dir or run_folder(spark, "clean_landed_batches"))
    return out["cleaned"].select("batch_id", *PAYLOAD_COLUMNS)


def run_scoring(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Score every usable batch and write one JSON-lines output per batch.

    Lines are decoded once, into a scratch table that the batch check
    (``status``) and the scoring both read.
    ``scored/batch_id=N`` holds line_no, summary and sentiment_score; a
    rerun replaces only the batches it scores. Batches left out are in
    ``status`` with their reason."""
    decoded = B.landed_records(_lines(spark, data_dir), keep_object=True).select(
        "batch_id", "line_no", "summary", "corrupt", "file_name", F.map_contains_key("_obj", "Summary").alias("_has_key"))
    scratch = f"{out_dir}/_decoded-{uuid.uuid4().hex}"
    decoded.write.mode("errorifexists").parquet(scratch)
    decoded = spark.read.parquet(scratch)
    write_jsonl(B.status_of_records(_manifest(spark, data_dir), decoded), f"{out_dir}/status")
    status = read_jsonl(spark, f"{out_dir}/status", B.STATUS_SCHEMA)
    usable = status.where(F.col("status") == B.STATUS_OK).select("file_name")
    recs = decoded.where(~F.col("corrupt")).join(broadcast_if_small(usable), "file_name", "left_semi")
    scored = score_sentiment(recs, ["batch_id", "line_no"], "summary", read_table(spark, data_dir, "lexicon"))
    write_batches(scored.select("batch_id", "line_no", "summary", "sentiment_score"), f"{out_dir}/scored")
    remove_own_folder(spark, scratch)
    # The folder may hold batches of earlier runs; only this run's are returned.
    done = status.where(F.col("status") == B.STATUS_OK).select(F.col("batch_no").alias("batch_id"))
    return {"scored": read_jsonl(spark, f"{out_dir}/scored", SCORED_SCHEMA).join(
                broadcast_if_small(done), "batch_id", "left_semi"),
            "skipped": status.where(F.col("status") != B.STATUS_OK)}


def score_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of every record of the usable batches, written per batch and read back."""
    out = run_scoring(spark, data_dir, out_dir or run_folder(spark, "score_batches"))
    return out["scored"].select("batch_id", "line_no", "summary", "sentiment_score")


def export_combined_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All usable batches' normalised summaries and scores in one headed CSV file.

    Nothing is written when no batch qualifies; the export is read back."""
    out = out_dir or run_folder(spark, "export_combined_scores")
    path, scratch = f"{out}/combined_scores", f"{out}/_scored-{uuid.uuid4().hex}"
    # Scored by all tasks, then copied into the one file by a single one.
    scored_batches(spark, data_dir).select("summary", "sentiment_score").write.parquet(scratch)
    scored = spark.read.schema(EXPORT_SCHEMA).parquet(scratch)
    empty = scored.isEmpty()
    if not empty:
        export_csv(scored, path)
    remove_own_folder(spark, scratch)
    return spark.createDataFrame([], EXPORT_SCHEMA) if empty else read_csv_export(spark, path, EXPORT_SCHEMA)


EXPORT_SCHEMA = "summary string, sentiment_score double"


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary of the deduplicated article bodies (HyperLogLog++)."""
    recs = _deduped_complete_records(spark, data_dir)
    stops = read_table(spark, data_dir, "stop_words")
    words_df = explode_words(recs, F.col("content"), stops)
    return words_df.agg(distinct_estimate(F.col("word")).alias("n_words_estimate"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words of the article bodies: every word with at least 1% of all tokens."""
    recs = _deduped_complete_records(spark, data_dir)
    stops = read_table(spark, data_dir, "stop_words")
    return heavy_hitters(explode_words(recs, F.col("content"), stops))


# ---------------------------------------------------------------- the same results in SQL (DuckDB)
# Landed records in SQL: a bare NaN value becomes null before JSON parsing;
# a line is a record when it is valid JSON whose top level is an object.

WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"
LANDED_RECORDS_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '(:{WS_CLASS}*)NaN({WS_CLASS}*[,}}])', '\\1null\\2', 'g') AS fixed
  FROM batch_lines WHERE NOT regexp_full_match(line, '{WS_CLASS}*')),
p AS (
  SELECT file_name, line_no, line,
         TRY_CAST(regexp_extract(file_name, '^news_data_([0-9]+)\\.json$', 1) AS BIGINT) AS batch_id,
         CASE WHEN json_valid(fixed) AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j
  FROM l)
SELECT file_name, batch_id, line_no, line,
       TRY_CAST(json_extract_string(j, '$."Unnamed: 0"') AS BIGINT) AS row_index,
       json_extract_string(j, '$."ID"') AS id, json_extract_string(j, '$."Content"') AS content,
       json_extract_string(j, '$."Summary"') AS summary, json_extract_string(j, '$."Dataset"') AS dataset,
       j IS NULL AS corrupt, j
FROM p
"""

READ_BATCH_RECORDS_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL})
SELECT batch_id, line_no, row_index, id, content, summary, dataset, corrupt FROM r
"""

QUARANTINE_CORRUPT_LINES_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL})
SELECT batch_id, line_no, line FROM r WHERE corrupt
"""

MANIFEST_SIZE_CHECK_SQL = """
WITH s AS (SELECT file_name, sum(strlen(line) + 1) AS actual FROM batch_lines GROUP BY file_name)
SELECT m.batch_no, m.size_bytes, coalesce(s.actual, 0)::BIGINT AS actual_bytes,
       m.size_bytes = coalesce(s.actual, 0) AS matches
FROM batch_manifest m LEFT JOIN s ON s.file_name = m.file_name WHERE m.size_bytes IS NOT NULL
"""

_MANIFEST_COMPLETE_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
c AS (SELECT batch_id, content, summary, dataset FROM r
      WHERE NOT corrupt AND file_name IN (SELECT file_name FROM batch_manifest))
"""

LANDING_FILE_SIZES_SQL = f"""
WITH f AS (SELECT file_name, count(*) FILTER (WHERE NOT regexp_full_match(line, '{WS_CLASS}*')) AS n_records
           FROM batch_lines GROUP BY file_name)
SELECT file_name, TRY_CAST(regexp_extract(file_name, '^news_data_([0-9]+)\\.json$', 1) AS BIGINT) AS batch_id, n_records,
       1000 - n_records AS room, n_records > 1000 AS over_cap
FROM f
"""

CLEAN_LANDED_BATCHES_SQL = _MANIFEST_COMPLETE_SQL + """
SELECT DISTINCT batch_id, content, summary, dataset FROM c
WHERE content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL
"""

CLEANING_ROW_COUNTS_SQL = _MANIFEST_COMPLETE_SQL + """,
b AS (SELECT batch_id, count(*) AS n_records,
             count(*) FILTER (WHERE content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL) AS n_complete,
             count(DISTINCT (content, summary, dataset))
               FILTER (WHERE content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL) AS n_cleaned
      FROM c GROUP BY batch_id)
SELECT batch_id, n_records, n_complete, n_cleaned FROM b
UNION ALL
SELECT NULL, sum(n_records)::BIGINT, sum(n_complete)::BIGINT, sum(n_cleaned)::BIGINT FROM b HAVING count(*) > 0
"""

CROSS_BATCH_DUPLICATES_SQL = _MANIFEST_COMPLETE_SQL + """
SELECT content, summary, dataset, count(DISTINCT batch_id) AS n_batches, count(*) AS n_records,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM c WHERE content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL
GROUP BY content, summary, dataset HAVING count(DISTINCT batch_id) >= 2
"""

_WORDS_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
d AS (SELECT DISTINCT row_index, id, content, summary, dataset FROM r WHERE NOT corrupt),
c AS (SELECT * FROM d WHERE row_index IS NOT NULL AND id IS NOT NULL AND content IS NOT NULL
        AND summary IS NOT NULL AND dataset IS NOT NULL),
stops AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE list_name IN ('english', 'extras'))
"""


# Complete articles under the first place of their copies (c), and their body words without stop words (w).
WORDS_OF_SQL = ("unnest(regexp_split_to_array(lower(regexp_replace({text}, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')), "
                f"'{WS_CLASS}+'))")
ARTICLE_WORDS_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
g AS (SELECT min((batch_id, line_no)) AS place, row_index, id, content, summary, dataset FROM r WHERE NOT corrupt
      GROUP BY row_index, id, content, summary, dataset),
c AS (SELECT place[1] AS batch_id, place[2] AS line_no, content FROM g WHERE row_index IS NOT NULL AND id IS NOT NULL
        AND content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL),
stops AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE list_name IN ('english', 'extras')),
w AS (SELECT * FROM (SELECT batch_id, line_no, {WORDS_OF_SQL.format(text="content")} AS word FROM c)
      WHERE word <> '' AND word NOT IN (SELECT w FROM stops))
"""


def _word_count_sql(column: str) -> str:
    return _WORDS_SQL + f""",
t AS (SELECT unnest(regexp_split_to_array(lower(regexp_replace({column}, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')),
                                          '{WS_CLASS}+')) AS word FROM c)
SELECT word, count(*) AS count FROM t WHERE word <> '' AND word NOT IN (SELECT w FROM stops) GROUP BY word
"""


WORD_FREQUENCY_SQL = _word_count_sql("content")
EARLY_STOP_LIST_WORD_FREQUENCY_SQL = WORD_FREQUENCY_SQL.replace("('english', 'extras')", "('english', 'extras_early')")
SUMMARY_WORD_FREQUENCY_SQL = _word_count_sql("summary")

TOP_WORDS_SQL = f"""
WITH f AS ({WORD_FREQUENCY_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM f QUALIFY rank <= 20
"""

TOP_WORDS_PER_BATCH_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
d AS (SELECT DISTINCT batch_id, row_index, id, content, summary, dataset FROM r WHERE NOT corrupt),
c AS (SELECT * FROM d WHERE row_index IS NOT NULL AND id IS NOT NULL AND content IS NOT NULL
        AND summary IS NOT NULL AND dataset IS NOT NULL),
stops AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE list_name IN ('english', 'extras')),
t AS (SELECT batch_id, unnest(regexp_split_to_array(lower(regexp_replace(content, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')),
                                                    '{WS_CLASS}+')) AS word FROM c),
f AS (SELECT batch_id, word, count(*) AS count FROM t WHERE word <> '' AND word NOT IN (SELECT w FROM stops)
      GROUP BY batch_id, word)
SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, word) AS INTEGER) AS rank,
       word, count
FROM f QUALIFY rank <= 10
"""

_SUMMARY_TOKENS_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
t AS (SELECT batch_id, line_no,
             unnest(regexp_split_to_array(regexp_replace(lower(summary), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g'),
                                          '{WS_CLASS}+')) AS token
      FROM r WHERE NOT corrupt)
"""

LEXICON_HITS_SQL = _SUMMARY_TOKENS_SQL + """
SELECT x.word, x.valence, count(*) AS n_occurrences, count(DISTINCT (t.batch_id, t.line_no)) AS n_records
FROM t JOIN lexicon x ON x.word = t.token
WHERE length(t.token) >= 2 AND x.valence IS NOT NULL
GROUP BY x.word, x.valence
"""

LEXICON_COVERAGE_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
t AS (SELECT r.batch_id, tok.token FROM r
      LEFT JOIN LATERAL (SELECT unnest(list_filter(
          regexp_split_to_array(regexp_replace(lower(r.summary), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g'),
                                '{WS_CLASS}+'), lambda x: length(x) >= 2)) AS token) tok ON true
      WHERE NOT r.corrupt),
agg AS (SELECT t.batch_id, count(t.token) AS n_tokens,
               count(*) FILTER (WHERE x.valence IS NOT NULL) AS n_valence,
               count(*) FILTER (WHERE x.boost IS NOT NULL) AS n_boost,
               count(*) FILTER (WHERE coalesce(x.negates, false)) AS n_negate
        FROM t LEFT JOIN lexicon x ON x.word = t.token GROUP BY t.batch_id)
SELECT *, CASE WHEN n_tokens > 0 THEN n_valence / n_tokens END AS coverage FROM agg
"""

BATCH_STATUS_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
f AS (SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE NOT corrupt) AS n_records,
             count(*) FILTER (WHERE NOT corrupt AND json_exists(j, '$."Summary"')) AS n_with_key
      FROM r GROUP BY file_name)
SELECT m.batch_no, coalesce(f.n_lines, 0)::BIGINT AS n_lines, coalesce(f.n_records, 0)::BIGINT AS n_records,
       (coalesce(f.n_lines, 0) - coalesce(f.n_records, 0))::BIGINT AS n_corrupt,
       CASE WHEN m.size_bytes IS NULL THEN 'missing' WHEN coalesce(f.n_lines, 0) = 0 THEN 'empty'
            WHEN coalesce(f.n_records, 0) = 0 THEN 'unreadable'
            WHEN coalesce(f.n_with_key, 0) = 0 THEN 'missing_column' ELSE 'ok' END AS status
FROM batch_manifest m LEFT JOIN f ON f.file_name = m.file_name
"""

NAN_TOKEN_AUDIT_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
k AS (SELECT unnest(['Unnamed: 0', 'ID', 'Content', 'Summary', 'Dataset']) AS field),
x AS (SELECT r.batch_id, k.field,
             regexp_matches(r.line, '"' || k.field || '"{WS_CLASS}*:{WS_CLASS}*NaN{WS_CLASS}*[,}}]') AS is_nan,
             json_exists(r.j, '$."' || k.field || '"') AS present,
             json_type(r.j, '$."' || k.field || '"') = 'NULL' AS is_null
      FROM r, k WHERE NOT r.corrupt)
SELECT batch_id, field, count(*) FILTER (WHERE is_nan) AS n_nan,
       count(*) FILTER (WHERE present AND is_null AND NOT is_nan) AS n_json_null,
       count(*) FILTER (WHERE NOT present) AS n_missing
FROM x GROUP BY batch_id, field
"""


# The compound sentiment rule in SQL, over a relation ``src(k1, k2, txt)``
# of unique keys and normalised texts; yields ``(k1, k2, score)``. Rounding
# goes through the shortest decimal form of the double, half away from zero.
def compound_sql(src: str) -> str:
    """CTEs scoring ``src(k1, k2, txt)`` by the compound rule, ending in ``scores(k1, k2, score)``."""
    ws = WS_CLASS
    return f"""
tok AS (SELECT k1, k2, list_filter(regexp_split_to_array(txt, '{ws}+'), lambda x: length(x) >= 2) AS toks FROM {src}),
pos AS (SELECT k1, k2, list_position(toks, 'but') AS butpos, unnest(toks) AS token,
               unnest(generate_series(1, len(toks))) AS p FROM tok),
hit AS (SELECT pos.*, x.valence, x.boost, coalesce(x.negates, false) AS neg
        FROM pos LEFT JOIN lexicon x ON x.word = pos.token),
mods AS (SELECT a.k1, a.k2, a.p, a.butpos, a.valence AS v0,
                m1.boost AS b1, coalesce(m1.neg, false) AS n1, m2.boost AS b2, coalesce(m2.neg, false) AS n2,
                m3.boost AS b3, coalesce(m3.neg, false) AS n3
         FROM hit a
         LEFT JOIN hit m1 ON m1.k1 IS NOT DISTINCT FROM a.k1 AND m1.k2 = a.k2 AND m1.p = a.p - 1
         LEFT JOIN hit m2 ON m2.k1 IS NOT DISTINCT FROM a.k1 AND m2.k2 = a.k2 AND m2.p = a.p - 2
         LEFT JOIN hit m3 ON m3.k1 IS NOT DISTINCT FROM a.k1 AND m3.k2 = a.k2 AND m3.p = a.p - 3
         WHERE a.valence IS NOT NULL),
s1 AS (SELECT *, CASE WHEN b1 IS NOT NULL THEN v0 + sign(v0) * b1 * 1.0 ELSE v0 END AS w1 FROM mods),
s2 AS (SELECT *, CASE WHEN n1 THEN w1 * -0.74 ELSE w1 END AS u1 FROM s1),
s3 AS (SELECT *, CASE WHEN b2 IS NOT NULL THEN u1 + sign(u1) * b2 * 0.95 ELSE u1 END AS w2 FROM s2),
s4 AS (SELECT *, CASE WHEN n2 THEN w2 * -0.74 ELSE w2 END AS u2 FROM s3),
s5 AS (SELECT *, CASE WHEN b3 IS NOT NULL THEN u2 + sign(u2) * b3 * 0.9 ELSE u2 END AS w3 FROM s4),
s6 AS (SELECT *, CASE WHEN n3 THEN w3 * -0.74 ELSE w3 END AS u3 FROM s5),
vals AS (SELECT k1, k2, u3 * CASE WHEN butpos IS NULL THEN 1.0 WHEN p < butpos THEN 0.5
                                  WHEN p > butpos THEN 1.5 ELSE 1.0 END AS v FROM s6),
sums AS (SELECT k1, k2, sum(v) AS s FROM vals GROUP BY k1, k2),
scores AS (SELECT src.k1, src.k2,
                  coalesce(round(CAST(CAST(sums.s / sqrt(sums.s * sums.s + 15.0) AS VARCHAR) AS DECIMAL(38, 18)), 4)::DOUBLE,
                           0.0) AS score
           FROM {src} src LEFT JOIN sums ON sums.k1 IS NOT DISTINCT FROM src.k1 AND sums.k2 = src.k2)
"""


_NORMALISED_SUMMARY_SQL = "regexp_replace(lower(summary), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')"

SCORE_SENTIMENT_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
src AS (SELECT batch_id AS k1, line_no AS k2, {_NORMALISED_SUMMARY_SQL} AS txt FROM r WHERE NOT corrupt),
{compound_sql("src")}
SELECT src.k1 AS batch_id, src.k2 AS line_no, src.txt AS summary, scores.score AS sentiment_score
FROM src JOIN scores ON scores.k1 IS NOT DISTINCT FROM src.k1 AND scores.k2 = src.k2
"""

SCORE_BATCHES_SQL = f"""
WITH st AS ({BATCH_STATUS_SQL}),
ok AS (SELECT m.file_name FROM batch_manifest m JOIN st ON st.batch_no = m.batch_no WHERE st.status = 'ok'),
r AS ({LANDED_RECORDS_SQL}),
src AS (SELECT batch_id AS k1, line_no AS k2, {_NORMALISED_SUMMARY_SQL} AS txt FROM r
        WHERE NOT corrupt AND file_name IN (SELECT file_name FROM ok)),
{compound_sql("src")}
SELECT src.k1 AS batch_id, src.k2 AS line_no, src.txt AS summary, scores.score AS sentiment_score
FROM src JOIN scores ON scores.k1 IS NOT DISTINCT FROM src.k1 AND scores.k2 = src.k2
"""

EXPORT_COMBINED_SCORES_SQL = f"""
WITH b AS ({SCORE_BATCHES_SQL}) SELECT summary, sentiment_score FROM b
"""

MOST_EXTREME_ARTICLES_SQL = f"""
WITH b AS ({SCORE_BATCHES_SQL}),
p AS (SELECT *, CASE WHEN sentiment_score > 0 THEN 'positive' ELSE 'negative' END AS polarity
      FROM b WHERE sentiment_score <> 0),
ranked AS (SELECT batch_id, polarity,
                  CAST(row_number() OVER (PARTITION BY batch_id, polarity
                       ORDER BY CASE WHEN polarity = 'positive' THEN -sentiment_score ELSE sentiment_score END,
                                line_no) AS INTEGER) AS rank,
                  line_no, summary, sentiment_score FROM p)
SELECT * FROM ranked WHERE rank <= 5
"""

VERDICT_DISTRIBUTION_SQL = f"""
WITH b AS ({SCORE_BATCHES_SQL}),
t AS (SELECT batch_id, count(*) AS n_rows, avg(sentiment_score) AS m FROM b GROUP BY batch_id),
v AS (SELECT n_rows, CASE WHEN m IS NULL THEN 'unavailable' WHEN m = 0 THEN 'neutral'
                          ELSE (CASE WHEN abs(m) > 0.5 THEN 'strongly' ELSE 'moderately' END)
                               || (CASE WHEN m > 0 THEN ' positive' ELSE ' negative' END) END AS verdict FROM t)
SELECT verdict, count(*) AS n_batches, sum(n_rows)::BIGINT AS n_rows FROM v GROUP BY verdict
"""

CONTENT_SENTIMENT_SQL = f"""
WITH r AS ({LANDED_RECORDS_SQL}),
both_texts AS (
  SELECT batch_id, line_no, 1 AS which, regexp_replace(lower(content), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g') AS txt
  FROM r WHERE NOT corrupt
  UNION ALL
  SELECT batch_id, line_no, 2, {_NORMALISED_SUMMARY_SQL} FROM r WHERE NOT corrupt),
src AS (SELECT batch_id AS k1, line_no * 10 + which AS k2, txt FROM both_texts),
{compound_sql("src")}
SELECT k1 AS batch_id, CAST(k2 // 10 AS INTEGER) AS line_no,
       max(score) FILTER (WHERE k2 % 10 = 1) AS content_score, max(score) FILTER (WHERE k2 % 10 = 2) AS summary_score
FROM scores GROUP BY k1, k2 // 10
"""

CLEAN_THEN_SCORE_SQL = _MANIFEST_COMPLETE_SQL.replace(
    "SELECT batch_id, content, summary, dataset FROM r", "SELECT batch_id, line_no, content, summary, dataset FROM r") + f""",
k AS (SELECT batch_id, min(line_no) AS line_no, content, summary, dataset FROM c
      WHERE content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL GROUP BY batch_id, content, summary, dataset),
src AS (SELECT batch_id AS k1, line_no AS k2, {_NORMALISED_SUMMARY_SQL} AS txt FROM k),
{compound_sql("src")}
SELECT src.k1 AS batch_id, src.txt AS summary, scores.score AS sentiment_score
FROM src JOIN scores ON scores.k1 IS NOT DISTINCT FROM src.k1 AND scores.k2 = src.k2
"""

VERDICT_SQL = """CASE WHEN {m} IS NULL THEN 'unavailable' WHEN {m} = 0 THEN 'neutral'
     ELSE (CASE WHEN abs({m}) > 0.5 THEN 'strongly' ELSE 'moderately' END)
          || (CASE WHEN {m} > 0 THEN ' positive' ELSE ' negative' END) END"""

BATCH_TONE_SQL = f"""
WITH b AS ({SCORE_BATCHES_SQL}),
t AS (SELECT batch_id, count(*) AS n_rows, avg(sentiment_score) AS mean_score FROM b GROUP BY batch_id)
SELECT batch_id, n_rows, mean_score, {VERDICT_SQL.format(m="mean_score")} AS verdict FROM t
"""

BATCH_TONE_TREND_SQL = f"""
WITH t AS ({BATCH_TONE_SQL})
SELECT batch_id, mean_score, lag(batch_id) OVER (ORDER BY batch_id) AS prev_batch_id,
       lag(mean_score) OVER (ORDER BY batch_id) AS prev_mean,
       mean_score - lag(mean_score) OVER (ORDER BY batch_id) AS delta
FROM t
"""
