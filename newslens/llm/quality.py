"""Document quality by regularised quadratic discriminant analysis.

Each whole text becomes a few transformed statistics. Labelled documents give
every class a mean and a covariance, shrunk towards a diagonal; a document's
score compares its log-densities under both classes, whose Cholesky factors are
computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import frugal, prepare_text_work
from newslens.llm.word_hashes import text_batches, word_hashes

FEATURES = 12
PRIOR = 20


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts give zeros."""
    words, first = word_hashes(texts)
    rows = np.zeros((len(texts), FEATURES))
    for at, text in enumerate(texts):
        own = words[first[at]:first[at + 1]]
        if not len(own):
            continue
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        count = np.bincount(data, minlength=256)
        total, letters = len(data), count[65:91].sum() + count[97:123].sum() + count[128:].sum()
        _, times = np.unique(own, return_counts=True)
        pairs = len(np.unique(own[:-1] ^ own[1:] * np.uint64(3))) if len(own) > 1 else 1
        # A short text says little: a few neutral words and characters are added to each share.
        size, said = total + 8 * PRIOR, len(own) + PRIOR
        shares = [
            count[65:91].sum() / (letters + 8 * PRIOR),               # capitals
            count[48:58].sum() / size,                                # digits
            (count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
             - count[44] - count[46]) / size,                         # marks other than , and .
            (count[44] + count[46]) / size,
            np.count_nonzero(own[1:] == own[:-1]) / said,             # words said twice in a row
            times.max() / said,
            (len(own) - len(times)) / said,
            (max(1, len(own) - 1) - pairs) / said,
            count[10] / size,
        ]
        rows[at] = [np.log(said), np.log(size / said), times.max() > 0.2 * len(own) + 2,
                    *np.sqrt(np.clip(shares, 0, None))]
    return rows


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every whole text."""
    prepare_text_work(docs.sparkSession)

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            rows = [row for a, b in text_batches(texts) for row in statistics(texts[a:b])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, statistics array<double>")


@dataclass
class QuadraticDiscriminant:
    """Two classes' weights, means, inverse Cholesky factors and log-determinants."""

    weights: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    determinants: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
           shrinkage: float = 0.1) -> QuadraticDiscriminant:
        """From each class's number of rows, sum of rows and sum of outer products.

        Covariances move by ``shrinkage`` towards their own diagonal, which has the
        pooled variance mixed in as well, so that a statistic that never varies in
        one class leaves the matrix regular."""
        counts = np.maximum(counts, 1)
        means = sums / counts[:, None]
        spread = products / counts[:, None, None] - np.einsum("ci,cj->cij", means, means)
        pooled = np.einsum("c,cii->i", counts / counts.sum(), spread).clip(min=0) + 1e-6
        shrunk = []
        for own in spread:
            target = np.diag((np.diag(own).clip(min=0) + pooled) / 2)
            shrunk.append((1 - shrinkage) * own + shrinkage * target)
        lower = np.linalg.cholesky(np.array(shrunk))
        return cls(np.log(counts / counts.sum()), means, np.linalg.inv(lower),
                   2 * np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the second class, from the difference of log-densities."""
        if not len(rows):
            return np.zeros(0)
        density = [w - (((rows - m) @ f.T) ** 2).sum(axis=1) / 2 - d / 2
                   for w, m, f, d in zip(self.weights, self.means, self.factors, self.determinants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(described: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on all labelled documents: ``described`` has (doc_id, statistics), ``labels``
    (doc_id, quality). Rows with a null or another label than 0 and 1 are left out; one
    class may be missing, and then all documents score the other."""
    @frugal
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 + FEATURES + FEATURES**2))
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), dtype=float).reshape(-1, FEATURES)
            kinds = batch.column(0).to_numpy()
            for kind in (0, 1):
                own = rows[kinds == kind]
                totals[kind] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "value"])

    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("long"))
    parts = described.join(known, "doc_id").select("quality", "statistics").mapInArrow(sums, "place long, value double")
    totals = np.zeros(2 * (1 + FEATURES + FEATURES**2))
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():  # one row per matrix entry
        totals[row.place] = row.value
    totals = totals.reshape(2, -1)
    return QuadraticDiscriminant.of(totals[:, 0], totals[:, 1:1 + FEATURES],
                                    totals[:, 1 + FEATURES:].reshape(2, FEATURES, FEATURES))


def score(described: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """(doc_id, score): from 0 to 1, higher where a good label is likelier."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), dtype=float).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["doc_id", "score"])

    return described.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")


def text_score(text: Column, model: QuadraticDiscriminant) -> Column:
    """The score of a text column, for use inside other queries."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        return pd.Series(model.scores(np.concatenate(
            [np.zeros((0, FEATURES)), *(statistics(values[a:b]) for a, b in text_batches(values))])))

    return scored(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
