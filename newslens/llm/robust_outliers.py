"""Quality rules that adapt to each source: documents whose statistics lie far from the rest.

Every text gets a few counts, and a vector of transformed shares of them. For each language
and source, the mean and the covariance of the most central part of its documents are found
by the steps of the minimum covariance determinant: measure all documents, keep the nearest
ones, estimate anew. Documents beyond a quantile of the Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import frugal, prepare_text_work, stored
from newslens.llm.word_hashes import mixed, text_batches, word_hashes
from newslens.operators.joins import broadcast_if_small

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8
_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = b"#*$%&|<>"
# Neutral words added to each text, so that the shares of a short one say little.
_PRIOR_WORDS = 20
# What each entry of the vector may always vary, as a standard deviation: the logarithm of
# the mean word length, and the roots of the shares of symbols, repeated words and lines.
LEAST_SPREAD = (0.05, 0.05, 0.2, 0.2)
# Central share of the documents, and how many documents of all sources each source's estimate includes.
CENTRAL, PRIOR_DOCUMENTS, STEPS = 0.75, 50, 4


def counts_of(texts: list[str | None]) -> np.ndarray:
    """One row of ``COUNTS`` per text."""
    words, first = word_hashes(texts, keep_case=True)
    rows = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    for at, text in enumerate(texts):
        own = words[first[at]:first[at + 1]]
        if not len(own):
            continue
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        byte = np.bincount(data, minlength=256)
        lines = [line for line in text.split("\n") if line.strip(_SPACES)]
        rows[at] = (len(own), len(data) - byte[128:192].sum() - byte[list(_SPACES.encode())].sum(),
                    byte[list(_SYMBOLS)].sum(), len(lines) - len(set(lines)), repeated_words(own))
    return rows


def repeated_words(words: np.ndarray, width: int = WINDOW) -> int:
    """How many words lie in windows of ``width`` words that occur twice or more."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    windows = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        windows = mixed(windows ^ words[k:k + count])
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[starts] += 1
    edge[starts + width] -= 1
    return int((np.cumsum(edge) > 0).sum())


def with_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and the ``COUNTS`` of every whole text, zeros for a null one."""
    prepare_text_work(docs.sparkSession)

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3).to_pylist()
            rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64),
                                   *(counts_of(texts[a:b]) for a, b in text_batches(texts))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(column) for column in rows.T)],
                                             ["doc_id", "lang", "source", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("lang", "source", "text")]
                       ).mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def statistic_vector() -> list[Column]:
    """The entries that ``LEAST_SPREAD`` names, from the ``COUNTS``."""
    words, chars = F.col("n_words") + _PRIOR_WORDS, F.col("word_chars") + 5 * _PRIOR_WORDS
    return [F.log(chars / words), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_repeat_words") / words),
            F.sqrt(10 * F.col("n_dup_lines") / words)]


def chi_squared(share: float, freedom: int) -> float:
    """The quantile of the squared length of a normal vector (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def _consistency(share: float, size: int) -> float:
    """By how much the covariance of the central ``share`` of normal vectors is too small."""
    spread = 2 / (9 * (size + 2))
    inside = NormalDist().cdf(((chi_squared(share, size) / (size + 2)) ** (1 / 3) - 1 + spread) / spread**0.5)
    return share / inside


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``vector`` under ``center`` and ``factor``, the inverse Cholesky factor."""
    moved = [F.col("vector")[i] - F.col("center")[i] for i in range(size)]
    parts = [sum(F.col("factor")[i * size + j] * moved[j] for j in range(i + 1)) for i in range(size)]
    return sum(part * part for part in parts)


def _moments(vectors: DataFrame, size: int) -> DataFrame:
    """Documents, mean and covariance of each group."""
    at = [F.col("vector")[i] for i in range(size)]
    return vectors.groupBy("part").agg(
        F.count("*").alias("documents"), F.array(*map(F.avg, at)).alias("mean"),
        F.array(*[F.covar_pop(a, b) for a in at for b in at]).alias("spread"))


def _estimates(moments: DataFrame, size: int, central: float) -> DataFrame:
    """(part, center, factor) of each group, drawn towards all groups' common estimate where it is small."""
    n, mean, spread = F.col("documents"), F.col("mean"), F.col("spread")
    total = moments.agg(F.sum("documents"), *[F.sum(n * mean[i]) for i in range(size)],
                        *[F.sum(n * (spread[i * size + j] + mean[i] * mean[j])) for i in range(size) for j in range(size)])
    sums = np.array([value or 0.0 for value in total.first()], dtype=float)  # one row of sums
    common = sums[1:size + 1] / max(sums[0], 1)
    around = sums[size + 1:].reshape(size, size) / max(sums[0], 1) - np.outer(common, common)
    scale, least = _consistency(central, size), np.diag(np.square(LEAST_SPREAD))

    def run(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups:
            rows = []
            for part, documents, mean, spread in group.itertuples(index=False):
                own = documents / (documents + PRIOR_DOCUMENTS)
                covariance = own * np.reshape(spread, (size, size)) + (1 - own) * around
                factor = np.linalg.inv(np.linalg.cholesky(covariance * scale + least))
                rows.append((part, own * np.array(mean) + (1 - own) * common, factor.ravel()))
            yield pd.DataFrame(rows, columns=["part", "center", "factor"])

    return moments.mapInPandas(run, "part string, center array<double>, factor array<double>")


def judge(described: DataFrame, base_failed: Column, beyond: float = 0.999) -> DataFrame:
    """Add base_failed and kept to a table of documents with lang, source and ``COUNTS``.

    Documents that ``base_failed`` names are not kept and take no part in the estimates. Of the
    others, those stay whose distance lies within the quantile ``beyond`` of normal data. Nulls in
    lang or source form groups of their own, repeated rows count as often as they occur, and an
    empty table stays empty."""
    size, names = len(LEAST_SPREAD), described.columns
    part = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    table = stored(described.select(F.struct(*names).alias("row"), base_failed.alias("base_failed"), part.alias("part"),
                                    F.array(*statistic_vector()).alias("vector")), "outlier-vectors")
    fit = table.where("NOT base_failed").select("part", "vector")
    # All documents' medians and the median distances from them are a start that few outliers can move.
    at = [F.col("vector")[i] for i in range(size)]
    middle = [m or 0.0 for m in fit.agg(*[F.percentile_approx(x, 0.5) for x in at]).first()]
    reach = fit.agg(*[F.percentile_approx(F.abs(x - m), 0.5) for x, m in zip(at, middle)]).first()
    factor = np.diag(1 / np.sqrt(np.square([1.4826 * (r or 0.0) for r in reach]) + np.square(LEAST_SPREAD))).ravel()
    measured = fit.select("*", F.lit(middle).alias("center"), F.lit(factor.tolist()).alias("factor"))
    for _ in range(STEPS):
        distances = measured.select("part", "vector", _distance(size).alias("distance"))
        nearest = distances.groupBy("part").agg(F.percentile_approx("distance", CENTRAL, 10_000).alias("reach"))
        central = distances.join(broadcast_if_small(stored(nearest, "outlier-reach")), "part").where("distance <= reach")
        estimates = stored(_estimates(stored(_moments(central, size), "outlier-moments"), size, CENTRAL), "outlier-estimates")
        measured = fit.join(broadcast_if_small(estimates), "part")
    near = F.coalesce(_distance(size) <= chi_squared(beyond, size), F.lit(False))
    return table.join(broadcast_if_small(estimates), "part", "left").select(
        *[F.col("row").getField(c).alias(c) for c in names if c not in ("base_failed", "kept")],
        "base_failed", (~F.col("base_failed") & near).alias("kept"))
