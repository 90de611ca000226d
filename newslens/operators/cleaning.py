"""Cleaning: dropping index columns, incomplete rows and duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_index_columns(df: DataFrame, prefixes: Sequence[str] = ("Unnamed",),
                       names: Sequence[str] = ("ID",)) -> DataFrame:
    """Drop columns by case-sensitive name prefix or exact name; others stay."""
    keep = [c for c in df.columns if not (any(c.startswith(p) for p in prefixes) or c in names)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (chosen) column; empty strings stay."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def dedupe(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each set of rows equal in every (chosen) column; nulls equal nulls."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def dedupe_within(df: DataFrame, by: str, payload: Sequence[str], order: str | None = None) -> DataFrame:
    """Remove duplicates within each group ``by``; copies in other groups stay.

    With ``order``, the kept row carries the least value of that column
    among its copies (the first occurrence), which is then a stable key."""
    if order is None:
        return df.dropDuplicates([by, *payload])
    return df.groupBy(by, *payload).agg(F.min(order).alias(order))


def combine(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates (``UNION ALL``).

    For many files of one folder, read the folder in one scan instead; a
    long chain of unions plans one scan per input."""
    if not dfs:
        raise ValueError("nothing to combine")
    return reduce(lambda a, b: a.unionByName(b), dfs)
