"""Naming a mean sentiment score, and the report sentence built from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRONG_THRESHOLD = 0.5


def verdict(mean, strong: float = STRONG_THRESHOLD) -> Column:
    """unavailable (null), neutral (0), else strongly/moderately positive/negative.

    The bound is symmetric: a magnitude above ``strong`` is strong, anything
    else (±strong included) moderate."""
    m = F.col(mean) if isinstance(mean, str) else mean
    degree = F.when(F.abs(m) > strong, F.lit("strongly")).otherwise(F.lit("moderately"))
    sign = F.when(m > 0, F.lit(" positive")).otherwise(F.lit(" negative"))
    return (F.when(m.isNull(), F.lit("unavailable"))
            .when(m == 0, F.lit("neutral"))
            .otherwise(F.concat(degree, sign)))


def verdict_sentence(verdict_col, mean) -> Column:
    """One sentence naming the verdict, with a non-zero mean to two decimals (half-even)."""
    v = F.col(verdict_col) if isinstance(verdict_col, str) else verdict_col
    m = F.col(mean) if isinstance(mean, str) else mean
    return (F.when(m.isNull(), F.lit("No usable scores, so the tone is unavailable."))
            .when(m == 0, F.lit("The news is neutral, with a mean score of 0."))
            .otherwise(F.concat(F.lit("The news is "), v, F.lit(", with a mean score of "),
                                F.format_number(m, 2), F.lit("."))))
