"""Reports over scores: means with verdicts, and an equal-width histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.verdicts import verdict, verdict_sentence
from newslens.operators.joins import broadcast_if_small

HISTOGRAM_BINS = 20


def mean_sentiment(scores: DataFrame, by: str | list[str] | None = None, score_col: str = "sentiment_score") -> DataFrame:
    """Rows and mean score per group (or overall), with the verdict naming the mean.

    Zeros from empty text count as scores; a group without scores has a null
    mean and the verdict ``unavailable``."""
    keys = [by] if isinstance(by, str) else list(by or [])
    grouped = scores.groupBy(*keys) if keys else scores.groupBy()
    agg = grouped.agg(F.count("*").alias("n_rows"), F.avg(score_col).alias("mean_score"))
    return agg.withColumn("verdict", verdict("mean_score"))


def tone_subtotals(scores: DataFrame, by: list[str], id_col: str, score_col: str = "sentiment_score") -> DataFrame:
    """Rows, distinct non-null ids, mean score and verdict by every choice of the columns ``by``.

    ``grouped_by`` names the chosen columns, joined by commas, and is empty for the grand total;
    the others are null. A null value forms a group of its own. Rows are summed up per id first,
    so that only these sums are copied for each choice."""
    sums = scores.groupBy(*by, id_col).agg(F.count("*").alias("_rows"), F.count(score_col).alias("_scores"),
                                           F.sum(score_col).alias("_sum"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in by])
    cube = sums.cube(*by).agg(
        chosen.alias("grouped_by"), F.sum("_rows").alias("n_rows"), F.count_distinct(id_col).alias("n_ids"),
        F.try_divide(F.sum("_sum"), F.sum("_scores")).alias("mean_score"))
    return cube.select("grouped_by", *by, "n_rows", "n_ids", "mean_score", verdict("mean_score").alias("verdict"))


def sentiment_report(scores: DataFrame, by: str, score_col: str = "score") -> DataFrame:
    """Rows, usable scores, mean, verdict and a sentence per group and overall.

    ``rollup`` computes the groups and the overall row (``by`` null) in one
    aggregation; the grouping key itself must never be null."""
    agg = scores.rollup(by).agg(F.count("*").alias("n_rows"), F.count(score_col).alias("n_scores"),
                                F.avg(score_col).alias("mean_score"))
    with_verdict = agg.withColumn("verdict", verdict("mean_score"))
    return with_verdict.withColumn("report", verdict_sentence("verdict", "mean_score"))


def histogram(scores: DataFrame, score_col: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of non-null scores in ``bins`` equal-width bins over the observed range.

    The range is the least to the greatest score, widened by 0.5 each way
    when they are equal; the greatest score falls in the last bin and a
    value on an inner edge in the upper bin. All bins are returned, empty
    ones with ``n = 0``; no scores gives no rows. The range is one global
    aggregate, fetched as two numbers before the binning pass."""
    x = F.col(score_col)
    spark = scores.sparkSession
    lo, hi = scores.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))

    def edge(k):
        return lo_c + (hi_c - lo_c) * k / F.lit(bins)

    raw = F.floor((x - lo_c) / (hi_c - lo_c) * bins)
    guess = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    fixed = (F.when((guess < bins - 1) & (x >= edge(guess + 1)), guess + 1)
             .when((guess > 0) & (x < edge(guess)), guess - 1)
             .otherwise(guess))
    binned = scores.where(x.isNotNull()).select(fixed.alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(binned, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


PREVIOUS_BLOCK = 100_000


def with_previous(df: DataFrame, order_col: str, value_col: str, block: int = PREVIOUS_BLOCK) -> DataFrame:
    """Add the previous row's ``order_col`` and ``value_col`` in ascending ``order_col`` order.

    Rows are unique on ``order_col``. The look-back runs in two levels so no
    task orders the whole table: a window within blocks of ``order_col``
    values, and for each block's first row the last row of the nearest
    earlier non-empty block, from a small table of one row per block."""
    keyed = df.withColumn("_blk", F.floor(F.col(order_col) / block))
    inner = Window.partitionBy("_blk").orderBy(order_col)
    last_of_block = (keyed.groupBy("_blk")
                     .agg(F.max_by(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")),
                                   F.col(order_col)).alias("_last")))
    across = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_block.select("_blk", F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    with_lag = keyed.select("*", F.lag(order_col).over(inner).alias("_po"), F.lag(value_col).over(inner).alias("_pv"))
    joined = with_lag.join(broadcast_if_small(carried), "_blk", "left")
    first_in_block = F.col("_po").isNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(first_in_block, F.col("_carry.o")).otherwise(F.col("_po")).alias(f"prev_{order_col}"),
        F.when(first_in_block, F.col("_carry.v")).otherwise(F.col("_pv")).alias(f"prev_{value_col}"))
