"""What single articles and single days are about: characteristic and rising words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.functions.text import utc_date
from newslens.operators import batches as B
from newslens.operators.cleaning import drop_incomplete
from newslens.operators.feed import distinct_messages
from newslens.operators.joins import broadcast_if_small, spread
from newslens.operators.topics import topic_cues
from newslens.operators.words import explode_words, word_counts
from newslens.plans.landed import ARTICLE_WORDS_SQL, WORDS_OF_SQL
from newslens.plans.streams import MESSAGE_RECORDS_SQL
from newslens.session import run_folder
from newslens.sources.messages import decode_messages
from newslens.sources.records import RECORD_COLUMNS
from newslens.sources.tables import read_table

KEYWORDS = 10
_RECORD = ["batch_id", "line_no"]


def write_word_index(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, int]:
    """Index the bodies of all complete landed articles by word, and count the articles.

    Writes the articles under ``path/articles`` (batch_id, line_no, content), each once under its
    first place, and how often each has each word under ``path/words`` (batch_id, line_no, word,
    count), stop words left out. Returns the words and the number of articles."""
    records = B.good_records(spread(read_table(spark, data_dir, "batch_lines")))
    first = records.groupBy(*RECORD_COLUMNS).agg(F.min(F.struct(*_RECORD)).alias("place"))
    drop_incomplete(first, RECORD_COLUMNS).select("place.*", "content").write.mode("overwrite").parquet(f"{path}/articles")
    articles = spark.read.parquet(f"{path}/articles")
    words = explode_words(articles, F.col("content"), read_table(spark, data_dir, "stop_words"), keep=_RECORD)
    word_counts(words, by=_RECORD).write.mode("overwrite").parquet(f"{path}/words")
    return spark.read.parquet(f"{path}/words"), articles.count()


def article_keywords(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten words that set each landed article apart: frequent in it, and rare in the others."""
    words, articles = write_word_index(spark, data_dir, f"{out_dir or run_folder(spark, 'article_keywords')}/index")
    having = words.groupBy("word").agg(F.count("*").alias("_articles"))
    weight = F.col("count") * F.log(F.lit(articles + 1) / (F.col("_articles") + 1))
    weighted = words.join(having, "word").select(*_RECORD, "word", F.round(weight, 6).alias("weight"))
    order = Window.partitionBy(*_RECORD).orderBy(F.desc("weight"), "word")
    return weighted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= KEYWORDS).select(
        *_RECORD, "rank", "word", "weight")


def search_index(index: str, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` articles of a written word index that best match each search.

    ``searches`` has (search, word); a word matches only itself. An article scores for each word by
    how often it has it, set against its length and the word's frequency in all articles (BM25).
    Only the written index is read. Returns (search, rank, batch_id, line_no, score)."""
    spark = searches.sparkSession
    words, articles = spark.read.parquet(f"{index}/words"), spark.read.parquet(f"{index}/articles").count()
    wanted = searches.select("search", "word").distinct()
    hits = words.join(broadcast_if_small(wanted.select("word").distinct()), "word", "left_semi")
    having = hits.groupBy("word").agg(F.count("*").alias("_articles"))
    lengths = words.groupBy(*_RECORD).agg(F.sum("count").alias("_length"))
    mean = F.lit((words.agg(F.sum("count")).first()[0] or 0) / max(articles, 1))
    rarity = F.log(1 + (articles - F.col("_articles") + 0.5) / (F.col("_articles") + 0.5))
    often = 2.2 * F.col("count") / (F.col("count") + 1.2 * (0.25 + 0.75 * F.col("_length") / mean))
    scores = hits.join(broadcast_if_small(having), "word").join(lengths, _RECORD).withColumn("_score", rarity * often).join(
        broadcast_if_small(wanted), "word").groupBy("search", *_RECORD).agg(F.round(F.sum("_score"), 6).alias("score"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), *_RECORD)
    return scores.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "search", "rank", *_RECORD, "score")


def article_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten landed articles that best match each topic's cue words, from an index written first."""
    index = f"{out_dir or run_folder(spark, 'article_search')}/index"
    write_word_index(spark, data_dir, index)
    cues = topic_cues(read_table(spark, data_dir, "label_sets"), read_table(spark, data_dir, "label_cues"))
    return search_index(index, cues.select(F.col("label").alias("search"), F.col("cue").alias("word"))).withColumnRenamed(
        "search", "topic")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the topic, the ten words whose share of all words grew most since the last day with words."""
    messages = distinct_messages(spread(read_table(spark, data_dir, "feed_messages")), "timestamp", "value")
    records = decode_messages(messages).where("NOT corrupt").select(utc_date("timestamp").alias("day"), "content")
    counts = word_counts(explode_words(records, F.col("content"), read_table(spark, data_dir, "stop_words"), keep=["day"]),
                         by=["day"])
    # One row per day.
    order = Window.orderBy("day")
    days = counts.groupBy("day").agg(F.sum("count").alias("_total")).select(
        "day", "_total", F.lead("day").over(order).alias("_next"), F.lag("day").over(order).isNotNull().alias("_follows"))
    shares = counts.join(broadcast_if_small(days), "day").withColumn("share", F.col("count") / F.col("_total"))
    before = shares.where("_next IS NOT NULL").select(F.col("_next").alias("day"), "word", F.col("share").alias("_before"))
    rise = F.round(F.col("share") - F.coalesce("_before", F.lit(0.0)), 9)
    rising = shares.where("_follows").join(before, ["day", "word"], "left").withColumn("rise", rise).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "word")).cast("int")
    return rising.withColumn("rank", rank).where(F.col("rank") <= KEYWORDS).select(
        "day", "rank", "word", "count", "share", "rise")


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

ARTICLE_KEYWORDS_SQL = ARTICLE_WORDS_SQL + """,
n AS (SELECT count(*) AS n FROM c),
tf AS (SELECT batch_id, line_no, word, count(*) AS tf FROM w GROUP BY batch_id, line_no, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
x AS (SELECT batch_id, line_no, word, round(tf * ln((n + 1) / (df + 1)), 6) AS weight FROM tf JOIN df USING (word), n)
SELECT batch_id, line_no, CAST(row_number() OVER (PARTITION BY batch_id, line_no ORDER BY weight DESC, word) AS INTEGER)
         AS rank, word, weight
FROM x QUALIFY rank <= 10
"""

ARTICLE_SEARCH_SQL = ARTICLE_WORDS_SQL + """,
n AS (SELECT count(*) AS n FROM c),
tf AS (SELECT batch_id, line_no, word, count(*) AS tf FROM w GROUP BY batch_id, line_no, word),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
len AS (SELECT batch_id, line_no, count(*) AS len FROM w GROUP BY batch_id, line_no),
a AS (SELECT (SELECT count(*) FROM w) / n AS avg FROM n),
q AS (SELECT DISTINCT label AS topic, cue FROM label_cues JOIN label_sets USING (label) WHERE set_name = 'topics'),
x AS (SELECT topic, batch_id, line_no,
             round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / avg))), 6) AS score
      FROM q JOIN tf ON tf.word = q.cue JOIN df USING (word) JOIN len USING (batch_id, line_no), n, a
      GROUP BY topic, batch_id, line_no)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY score DESC, batch_id, line_no) AS INTEGER) AS rank,
       batch_id, line_no, score
FROM x QUALIFY rank <= 10
"""

TRENDING_WORDS_SQL = f"""
WITH m AS ({MESSAGE_RECORDS_SQL}),
stops AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE list_name IN ('english', 'extras')),
t AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, {WORDS_OF_SQL.format(text="content")} AS word
      FROM m WHERE NOT corrupt),
c AS (SELECT day, word, count(*) AS count FROM t WHERE word <> '' AND word NOT IN (SELECT w FROM stops) GROUP BY day, word),
d AS (SELECT day, sum(count) AS total, lag(day) OVER (ORDER BY day) AS earlier FROM c GROUP BY day),
s AS (SELECT c.day, word, count, count / total AS share, earlier FROM c JOIN d USING (day)),
r AS (SELECT s.day, s.word, s.count, s.share, round(s.share - coalesce(p.share, 0), 9) AS rise
      FROM s LEFT JOIN s p ON p.day = s.earlier AND p.word = s.word WHERE s.earlier IS NOT NULL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS INTEGER) AS rank, word, count, share, rise
FROM r WHERE rise > 0 QUALIFY rank <= 10
"""
