"""Approximate summaries in bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation. 0.005 means 65,536 registers:
# large counts stay within about 1.3% in 99% of cases, and a register
# collision among a small group's few values (where one missed value is
# already over 5%) has well under 1% probability.
DISTINCT_RSD = 0.005
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Words a frequent-items sketch follows: an estimate is off by a few ten-thousandths of all tokens at most.
TRACKED_ITEMS = 32_768


def distinct_estimate(c: Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of distinct non-null values, as a double."""
    return F.approx_count_distinct(c, rsd).cast("double")


def quartiles(c: Column, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Approximate 25th, 50th and 75th percentiles (an array of three)."""
    return F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)


def heavy_hitters(words: DataFrame, percent: int = 1) -> DataFrame:
    """Words that make up at least ``percent`` of a hundred tokens, with estimated counts.

    One pass fills a frequent-items sketch of fixed size beside the token count;
    no more than ``100 / percent`` words can reach the share."""
    top = words.agg(F.expr(f"approx_top_k(word, {100 // percent}, {TRACKED_ITEMS})").alias("top"),
                    F.count("*").alias("n"))
    return top.select("n", F.inline("top").alias("word", "est_count")).where(
        F.col("est_count") * 100 >= F.col("n") * percent).select("word", "est_count")
