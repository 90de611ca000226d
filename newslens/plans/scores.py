"""Jobs over reloaded sentiment output (table ``score_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.scores import parse_score
from newslens.functions.text import utc_date
from newslens.functions.verdicts import verdict
from newslens.operators.approx import quartiles
from newslens.operators.joins import broadcast_if_small, spread
from newslens.operators.reports import histogram, sentiment_report as report
from newslens.operators.sentiment import score_sentiment
from newslens.plans.landed import VERDICT_SQL, compound_sql, scored_batches
from newslens.session import run_folder
from newslens.sources.tables import read_table

MATCH_TOLERANCE = 0.00005


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lines").withColumn("score", parse_score("sentiment_score"))


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, usable scores, mean, verdict and a sentence per batch and overall."""
    return report(_scores(spark, data_dir), "batch_no").select(
        "batch_no", "n_rows", "n_scores", "mean_score", "verdict", "report")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloaded scores in twenty equal-width bins over their range."""
    return histogram(_scores(spark, data_dir), "score")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the reloaded scores per batch, without a sort."""
    scores = _scores(spark, data_dir).where(F.col("score").isNotNull())
    agg = scores.groupBy("batch_no").agg(F.count("*").alias("n_scores"), quartiles(F.col("score")).alias("_q"))
    return agg.select("batch_no", "n_scores", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reloaded score and verdict per UTC day on which the batch files were written."""
    manifest = read_table(spark, data_dir, "batch_manifest").where(F.col("modified_at").isNotNull()).select(
        "batch_no", utc_date("modified_at").alias("day"))
    joined = _scores(spark, data_dir).join(broadcast_if_small(manifest), "batch_no")
    agg = joined.groupBy("day").agg(F.count_distinct("batch_no").alias("n_batches"),
                                    F.count("score").alias("n_scores"), F.avg("score").alias("mean_score"))
    return agg.withColumn("verdict", verdict("mean_score"))


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores against scores recomputed from the stored summaries, per batch."""
    rows = spread(_scores(spark, data_dir).select(F.monotonically_increasing_id().alias("_row"), "batch_no",
                                                  "summary", "score"))
    lexicon = read_table(spark, data_dir, "lexicon")
    scored = score_sentiment(rows, ["_row"], "summary", lexicon, score_col="_recomputed",
                             carry_cols=["batch_no", "score"])
    diff = F.abs(F.col("score") - F.col("_recomputed"))
    return scored.groupBy("batch_no").agg(
        F.count_if(F.col("score").isNotNull() & (diff <= MATCH_TOLERANCE)).alias("n_match"),
        F.count_if(F.col("score").isNotNull() & (diff > MATCH_TOLERANCE)).alias("n_mismatch"),
        F.count_if(F.col("score").isNull()).alias("n_unparsed"))


def rescored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored table with the usable landed batches rescored and replaced (not written)."""
    fresh = scored_batches(spark, data_dir).select(
        F.col("batch_id").alias("batch_no"), "summary", "sentiment_score", F.lit(True).alias("rescored"))
    replaced = fresh.select("batch_no").distinct()
    kept = (_scores(spark, data_dir).join(replaced, "batch_no", "left_anti")
            .select("batch_no", "summary", F.col("score").alias("sentiment_score"), F.lit(False).alias("rescored")))
    return fresh.unionByName(kept)


TABLE_SCHEMA = "summary string, sentiment_score double, rescored boolean, batch_no bigint"


def upsert_scored_table(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Replace the rescored batches of a Parquet scored table partitioned by batch.

    A table folder without data is first filled from ``score_lines`` (scores
    parsed). The usable landed batches are then rescored and written with
    dynamic partition overwrite, which replaces exactly their partitions and
    leaves every other batch untouched; a rerun with the same input leaves
    the table unchanged."""
    from newslens.sources.sinks import write_partitions
    if not _has_data(spark, table_dir):
        stored = _scores(spark, data_dir).select("batch_no", "summary", F.col("score").alias("sentiment_score"),
                                                 F.lit(False).alias("rescored"))
        write_partitions(stored, table_dir, "batch_no")
    fresh = scored_batches(spark, data_dir).select(
        F.col("batch_id").alias("batch_no"), "summary", "sentiment_score", F.lit(True).alias("rescored"))
    write_partitions(fresh, table_dir, "batch_no")
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir).select("batch_no", "summary", "sentiment_score", "rescored")


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(path + "/batch_no=*"))) > 0


def rescore_changed_batches(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the scored table: rescored usable batches replace their rows, others stay."""
    return upsert_scored_table(spark, data_dir, table_dir or f"{run_folder(spark, 'rescore_changed_batches')}/scored")


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

PARSED_SCORES_SQL = """
SELECT batch_no, summary,
       CASE WHEN regexp_full_match(trim(sentiment_score, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(sentiment_score, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
       END AS score
FROM score_lines
"""

SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({PARSED_SCORES_SQL}),
r AS (SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
             CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
      FROM s HAVING count(score) > 0),
b AS (SELECT range::INTEGER AS bin FROM range(20)),
e AS (SELECT bin, lo + (hi - lo) * bin / 20 AS lo, lo + (hi - lo) * (bin + 1) / 20 AS hi FROM b, r),
x AS (SELECT s.score, e.bin FROM s JOIN e ON s.score >= e.lo AND (s.score < e.hi OR e.bin = 19))
SELECT e.bin, e.lo, e.hi, count(x.score) AS n FROM e LEFT JOIN x ON x.bin = e.bin GROUP BY e.bin, e.lo, e.hi
"""

SCORE_AUDIT_SQL = f"""
WITH s AS ({PARSED_SCORES_SQL}),
n AS (SELECT batch_no, score, summary, row_number() OVER () AS rid FROM s),
src AS (SELECT 0 AS k1, rid AS k2, regexp_replace(lower(summary), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g') AS txt FROM n),
{compound_sql("src")}
SELECT n.batch_no,
       count(*) FILTER (WHERE n.score IS NOT NULL AND abs(n.score - scores.score) <= 0.00005) AS n_match,
       count(*) FILTER (WHERE n.score IS NOT NULL AND abs(n.score - scores.score) > 0.00005) AS n_mismatch,
       count(*) FILTER (WHERE n.score IS NULL) AS n_unparsed
FROM n JOIN scores ON scores.k2 = n.rid GROUP BY n.batch_no
"""

DAILY_SENTIMENT_SQL = f"""
WITH s AS ({PARSED_SCORES_SQL}),
m AS (SELECT batch_no, CAST(to_timestamp(floor(epoch(modified_at) / 86400) * 86400) AS DATE) AS day
      FROM batch_manifest WHERE modified_at IS NOT NULL),
t AS (SELECT m.day, count(DISTINCT s.batch_no) AS n_batches, count(s.score) AS n_scores, avg(s.score) AS mean_score
      FROM s JOIN m ON m.batch_no = s.batch_no GROUP BY m.day)
SELECT day, n_batches, n_scores, mean_score, {VERDICT_SQL.format(m="mean_score")} AS verdict FROM t
"""
