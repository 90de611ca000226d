"""Jobs over the article CSV's rows (table ``articles``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import collection_key, lower_then_strip, strip_then_lower
from newslens.operators import profiles as P
from newslens.operators.approx import distinct_estimate
from newslens.operators.cleaning import dedupe, drop_incomplete
from newslens.operators.joins import spread
from newslens.operators.reports import mean_sentiment
from newslens.operators.sentiment import normalise_summary, score_sentiment, score_texts
from newslens.operators.words import explode_words, top_words_per_group, word_counts
from newslens.sources.messages import articles_to_messages
from newslens.plans.ingest import ChunkPublisher, sent_report
from newslens.plans.landed import VERDICT_SQL, compound_sql
from newslens.session import run_folder
from newslens.sources.sinks import export_csv, read_csv_export, read_jsonl, write_jsonl
from newslens.sources.tables import read_table


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def dedupe_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each set of rows equal in all five columns."""
    return dedupe(_articles(spark, data_dir))


def cleaned_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and id dropped, incomplete rows dropped, repeated payloads collapsed (not written)."""
    payload = _articles(spark, data_dir).select(*P.PAYLOAD)
    return dedupe(drop_incomplete(payload))


def clean_source_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the whole article CSV as batches are cleaned, write it as JSON lines, read it back."""
    path = f"{out_dir or run_folder(spark, 'clean_source_articles')}/cleaned"
    write_jsonl(cleaned_articles(spark, data_dir), path)
    return read_jsonl(spark, path, "content string, summary string, dataset string")


def republished_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads republished under more than one id."""
    return P.republished(_articles(spark, data_dir))


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids carrying more than one different article."""
    return P.id_conflicts(_articles(spark, data_dir))


EXPORTED_SCHEMA = "row_index bigint, id string, content string, summary string, dataset string, sentiment_score double"


def export_scored_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           single_file: bool = False) -> DataFrame:
    """Every row of the article CSV with its summary's sentiment score, as headed CSV files, read back.

    Texts are written as they are; nulls, empty and blank texts stay three different things. There
    are as many files as the data needs, or one on request; a run replaces the last export."""
    path = f"{out_dir or run_folder(spark, 'export_scored_articles')}/scored_articles"
    columns = [c.split()[0] for c in EXPORTED_SCHEMA.split(", ")]
    rows = spread(_articles(spark, data_dir).withColumn("_row", F.monotonically_increasing_id()))
    scored = score_texts(rows, ["_row"], {"sentiment_score": normalise_summary("summary")},
                         read_table(spark, data_dir, "lexicon"), carry_cols=columns[:-1])
    export_csv(scored.select(columns), path, single_file)
    return read_csv_export(spark, path, EXPORTED_SCHEMA)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value profile per column."""
    return P.null_profile(_articles(spark, data_dir))


def duplicate_rate_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and republished copies per collection."""
    return P.duplicate_rate(_articles(spark, data_dir))


def dataset_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of each collection name."""
    return P.name_variants(_articles(spark, data_dir))


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article length profile per collection."""
    return P.text_length_stats(_articles(spark, data_dir))


def normalised_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries normalised both ways: strip then lower, and lower then strip."""
    return _articles(spark, data_dir).select(
        "row_index", strip_then_lower("summary").alias("strip_lower"),
        lower_then_strip("summary").alias("lower_strip"))


def sentiment_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean summary sentiment and verdict per collection, over uncleaned rows.

    Rows are keyed by their position in the scan, which is stable across
    task retries because it is taken before any shuffle."""
    rows = spread(_articles(spark, data_dir).select(
        F.monotonically_increasing_id().alias("_row"),
        collection_key("dataset").alias("dataset"), "summary"))
    lexicon = read_table(spark, data_dir, "lexicon")
    scored = score_sentiment(rows, ["_row"], "summary", lexicon, carry_cols=["dataset"])
    return mean_sentiment(scored, "dataset")


def word_frequency_by_dataset(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent body words of each collection (deduplicated, complete rows)."""
    rows = drop_incomplete(dedupe(_articles(spark, data_dir)))
    keyed = rows.select(collection_key("dataset").alias("dataset"), "content")
    stops = read_table(spark, data_dir, "stop_words")
    counts = word_counts(explode_words(keyed, F.col("content"), stops, keep=["dataset"]), by=["dataset"])
    return top_words_per_group(counts, ["dataset"], k)


def approx_distinct_ids_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct non-empty ids per collection."""
    arts = _articles(spark, data_dir)
    good_id = F.when(F.col("id") != "", F.col("id"))
    return (arts.groupBy(collection_key("dataset").alias("dataset"))
            .agg(F.count("*").alias("n_rows"), distinct_estimate(good_id).alias("approx_ids")))


def ingest_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article row as one unkeyed UTF-8 JSON message for the article topic."""
    return articles_to_messages(_articles(spark, data_dir))


def publish_articles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every article row to the topic folder and report rows sent per chunk of 1,000.

    Returns the report: one row per chunk of the table's rows in scan
    order, plus the total (``chunk`` null)."""
    out = out_dir or run_folder(spark, "publish_articles")
    ChunkPublisher(out)(_articles(spark, data_dir), 0)
    return sent_report(spark, out)


# ---------------------------------------------------------------- the same results in SQL (DuckDB)
# Each statement runs over views named like the tables and states the same
# result as the job above it; tests compare the two.

WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"
COLLECTION_SQL = f"lower(regexp_replace(dataset, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'))"

DISTINCT_ARTICLES_SQL = "SELECT DISTINCT row_index, id, content, summary, dataset FROM articles"

CLEAN_SOURCE_ARTICLES_SQL = """
SELECT DISTINCT content, summary, dataset FROM articles
WHERE content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL
"""

REPUBLISHED_ARTICLES_SQL = """
SELECT min(row_index) AS first_row_index, count(*) AS n_rows,
       count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> '') AS n_ids,
       list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> '')) AS ids
FROM articles
WHERE content IS NOT NULL AND summary IS NOT NULL AND dataset IS NOT NULL
GROUP BY content, summary, dataset
HAVING count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id <> '') >= 2
"""

ID_CONFLICTS_SQL = """
WITH v AS (SELECT id, content, summary, dataset, count(*) AS n FROM articles
           WHERE id IS NOT NULL AND id <> '' GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS n_rows, count(*) AS n_versions FROM v GROUP BY id HAVING count(*) >= 2
"""

NULL_PROFILE_SQL = f"""
SELECT 'row_index' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE row_index IS NULL) AS n_null,
       0::BIGINT AS n_empty, 0::BIGINT AS n_blank, 0::BIGINT AS n_null_token FROM articles
""" + "".join(f"""
UNION ALL
SELECT '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL), count(*) FILTER (WHERE {c} = ''),
       count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '{WS_CLASS}+')),
       count(*) FILTER (WHERE {c} IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                      '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
FROM articles""" for c in ("id", "content", "summary", "dataset"))

DUPLICATE_RATE_BY_DATASET_SQL = f"""
SELECT {COLLECTION_SQL} AS dataset, count(*) AS n_rows,
       count(DISTINCT (row_index, id, content, summary, dataset)) AS n_distinct_rows,
       count(DISTINCT (content, summary, dataset)) AS n_distinct_payloads
FROM articles GROUP BY 1
"""

DATASET_NAME_VARIANTS_SQL = f"""
SELECT {COLLECTION_SQL} AS collection, dataset AS variant, count(*) AS n_rows
FROM articles WHERE dataset IS NOT NULL GROUP BY dataset
"""

TEXT_LENGTH_STATS_SQL = f"""
WITH a AS (SELECT {COLLECTION_SQL} AS dataset, content,
                  content IS NULL OR regexp_full_match(content, '{WS_CLASS}*') AS missing FROM articles)
SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_no_content,
       avg(len(regexp_extract_all(content, '[^ \\t\\n\\x0B\\f\\r]+'))) FILTER (WHERE NOT missing) AS avg_words,
       max(length(content)) FILTER (WHERE NOT missing)::BIGINT AS max_chars
FROM a GROUP BY dataset
"""

NORMALISED_SUMMARIES_SQL = """
SELECT row_index, lower(regexp_replace(summary, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')) AS strip_lower,
       regexp_replace(lower(summary), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g') AS lower_strip
FROM articles
"""

WORD_FREQUENCY_BY_DATASET_SQL = f"""
WITH d AS (SELECT DISTINCT row_index, id, content, summary, dataset FROM articles),
c AS (SELECT {COLLECTION_SQL} AS dataset, content FROM d
      WHERE row_index IS NOT NULL AND id IS NOT NULL AND content IS NOT NULL AND summary IS NOT NULL
        AND dataset IS NOT NULL),
stops AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE list_name IN ('english', 'extras')),
t AS (SELECT dataset, unnest(regexp_split_to_array(lower(regexp_replace(content, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')),
                                                    '{WS_CLASS}+')) AS word FROM c),
f AS (SELECT dataset, word, count(*) AS count FROM t WHERE word <> '' AND word NOT IN (SELECT w FROM stops)
      GROUP BY dataset, word)
SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM f QUALIFY rank <= 10
"""

SENTIMENT_BY_DATASET_SQL = f"""
WITH a AS (SELECT row_number() OVER () AS rid, {COLLECTION_SQL} AS dataset,
                  regexp_replace(lower(summary), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g') AS txt FROM articles),
src AS (SELECT 0 AS k1, rid AS k2, txt FROM a),
{compound_sql("src")},
t AS (SELECT a.dataset, count(*) AS n_rows, avg(scores.score) AS mean_score
      FROM a JOIN scores ON scores.k2 = a.rid GROUP BY a.dataset)
SELECT dataset, n_rows, mean_score, {VERDICT_SQL.format(m="mean_score")} AS verdict FROM t
"""
