"""Versions of articles over time, from rows that arrive load by load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.sources.records import PAYLOAD_COLUMNS


def payload_digest() -> Column:
    """SHA-256 of an article's content, summary and dataset, nulls told apart from empty text."""
    return F.sha2(F.to_json(F.struct(*PAYLOAD_COLUMNS), {"ignoreNullFields": "false"}), 256)


def new_versions(rows: DataFrame, known: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows that begin a new version of their article, with ``version`` and ``digest`` added.

    ``rows`` has id and the payload; the columns ``order`` identify a row and put the rows of an
    article in order. ``known`` has the versions of earlier loads (id, version, digest). A row
    equal to the one before it, or to the latest known version, adds nothing; rows without an id
    are left out. Only keys and digests are put in order, never the texts."""
    latest = known.groupBy("id").agg(F.max_by(F.struct("version", "digest"), "version").alias("last"))
    marks = rows.where("id IS NOT NULL").select("id", *order, payload_digest().alias("digest")).join(latest, "id", "left")
    place = Window.partitionBy("id").orderBy(*order)
    before = F.coalesce(F.lag("digest").over(place), F.col("last.digest"))
    changes = marks.withColumn("changed", ~F.col("digest").eqNullSafe(before)).withColumn(
        "version", F.coalesce("last.version", F.lit(0)) + F.sum(F.col("changed").cast("long")).over(place))
    return rows.join(changes.where("changed").select(*order, "version", "digest"), list(order))


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``: when the article's next version began, null for its latest."""
    following = versions.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["id", "version"], "left")
