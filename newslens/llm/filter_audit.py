"""What each filter of a chain removes, alone and beside the others, in every order.

The documents of a part are counted by which filters they fail. These counts form a tensor
with one axis of length two per filter; selecting pass, fail or both along each axis and
summing answers every question about any order of the filters, without reading the
documents again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.tables import prepare_text_work

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("documents", "good", "toxic")
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """Documents by part and by the filters they fail: (part, failed, documents, good, toxic).

    ``docs`` has doc_id, lang and text; a null text counts as empty, a null lang as the empty
    part. Each filter of ``failures`` is a condition on ``text`` under which a document fails it.
    One more filter follows them: it fails documents whose text a smaller doc_id has, anywhere in
    the table. Documents without doc_id pass it and repeat nothing. ``failed`` has one bit per
    filter, the highest for the first. ``good`` and ``toxic`` count documents with such a label
    (quality or toxic of 1); a document with several labels counts for each kind once."""
    bits = [F.when(failure, F.lit(1 << len(failures) - at)).otherwise(0) for at, failure in enumerate(failures.values())]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.select("doc_id", "part", sum(bits, F.lit(0)).alias("failed"),
                        F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 256))).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    kind = ["part", "failed", "digest", "good", "toxic"]
    marked = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", *kind).agg(
        F.count("*").alias("documents"))
    # Copies of a text are counted before they meet, so a text that fills the table is a few rows here.
    groups = marked.groupBy(*kind).agg(F.sum("documents").alias("documents"),
                                       F.min(F.struct("doc_id", "documents")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    repeats = F.when(F.col("digest").isNull(), 0).otherwise(
        F.col("documents") - F.when(F.col("first.doc_id") == smallest, F.col("first.documents")).otherwise(0))
    split = groups.withColumn("repeats", repeats).select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", (F.col("documents") - F.col("repeats")).alias("documents")),
        F.struct((F.col("failed") + 1).alias("failed"), F.col("repeats").alias("documents")))))
    return split.groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), *[F.sum(F.col(c) * F.col("documents")).alias(c) for c in MEASURES[1:]])


def interactions(counts: np.ndarray, filters: str) -> list[tuple]:
    """Every order and step of ``REPORT``, without the part, from one part's counts.

    ``counts`` has a row per measure and a column per set of failed filters."""
    tensor, axes = counts.reshape(len(MEASURES), *[2] * len(filters)), list(range(1, len(filters) + 1))

    @lru_cache(maxsize=None)
    def total(*chosen: tuple[int, int]) -> np.ndarray:
        """The measures over the chosen side of each axis."""
        return np.einsum(tensor, [0, *axes], *(part for at, side in zip(axes, chosen) for part in (np.array(side), [at])), [0])

    def where(sides: dict[str, tuple[int, int]], others: tuple[int, int]) -> np.ndarray:
        return total(*(sides.get(name, others) for name in filters))

    orders = ["".join(order) for order in permutations(filters)]
    removals = {(order, name): where({**dict.fromkeys(order[:at], PASS), name: FAIL}, ALL)
                for order in orders for at, name in enumerate(order)}
    shapley = {name: sum(removals[order, name][0] for order in orders) for name in filters}
    report = []
    for order in orders:
        for step, name in enumerate(order, 1):
            removed, good, toxic = removals[order, name]
            report.append((order, step, where(dict.fromkeys(order[:step], PASS), ALL)[0], removed,
                           where({name: FAIL}, ALL)[0] - removed, where({name: FAIL}, PASS)[0], good, toxic, shapley[name]))
    return report


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """Every part's documents through the filters in every order: the columns of ``REPORT``.

    ``counts`` is what ``failure_counts`` gives, ``filters`` a letter for each filter in its order.
    Per step: documents kept after it and removed by it; redundant ones, which fail its filter but
    were removed before; those that fail no other filter; good and toxic documents removed; and
    ``shapley``, the filter's removals summed over all orders. The number of orders grows with
    the factorial of the number of filters. Without documents there are no parts and no rows."""
    prepare_text_work(counts.sparkSession)
    # At most one entry per set of filters.
    parts = counts.groupBy("part").agg(*[F.collect_list(c).alias(c) for c in ("failed", *MEASURES)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples(index=False):
                dense = np.zeros((len(MEASURES), 2 ** len(filters)), dtype=np.int64)
                dense[:, part.failed] = [getattr(part, c) for c in MEASURES]
                yield pd.DataFrame([(part.part, *row) for row in interactions(dense, filters)],
                                   columns=[c.split()[0] for c in REPORT.split(", ")])

    return parts.mapInPandas(run, REPORT)
