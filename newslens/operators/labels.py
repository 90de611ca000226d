"""Zero-shot label scoring with a caller-supplied model, as a distributed job.

A *scorer factory* is a picklable zero-argument callable returning a scorer;
a scorer maps ``(texts, labels)`` to a ``len(texts) x len(labels)`` array of
scores in [0, 1] (multi-label: rows need not sum to 1). The factory runs
once per Python worker and the scorer is reused for every batch there.

Texts go to the scorer in bounded batches. When a batch raises, its rows are
retried one at a time; a row that still fails, or whose text is null or
empty, gets null scores and an ``error`` text while the other rows are
scored. A factory that fails to build its scorer fails the job.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.session import ship_package

Scorer = Callable[[list[str], list[str]], np.ndarray]
ScorerFactory = Callable[[], Scorer]

DEFAULT_BATCH_SIZE = 32
MAX_LABELS = 1_000
_WORKER_SCORERS: dict[object, Scorer] = {}


def _scorer_for(factory: ScorerFactory) -> Scorer:
    """The scorer for this factory, built once per task or, with a key, per worker.

    Factories arrive unpickled per task; one with a ``cache_key`` attribute
    shares a single loaded model across the tasks of a worker process."""
    key = getattr(factory, "cache_key", None)
    if key is None:
        return factory()
    if key not in _WORKER_SCORERS:
        _WORKER_SCORERS[key] = factory()
    return _WORKER_SCORERS[key]


def check_labels(labels: Sequence[str]) -> list[str]:
    labels = list(labels)
    if not labels:
        raise ValueError("no candidate labels")
    if len(set(labels)) != len(labels):
        raise ValueError("candidate labels repeat")
    return labels


def label_list(label_sets: DataFrame, set_name: str) -> list[str]:
    """The labels of one set in their stated order (a small dimension table)."""
    rows = (label_sets.where(F.col("set_name") == set_name).select("position", "label").distinct()
            .orderBy("position").limit(MAX_LABELS + 1).collect())
    if len(rows) > MAX_LABELS:
        raise ValueError(f"label set longer than {MAX_LABELS}")
    return check_labels([r["label"] for r in rows])


def _score_frame(pdf: pd.DataFrame, text_col: str, labels: list[str], scorer: Scorer,
                 batch_size: int) -> tuple[list, list]:
    texts = pdf[text_col].tolist()
    scores: list = [None] * len(texts)
    errors: list = [None] * len(texts)
    usable = []
    for i, t in enumerate(texts):
        if t is None or not str(t).strip():
            errors[i] = "empty text"
        else:
            usable.append(i)
    for start in range(0, len(usable), batch_size):
        idx = usable[start:start + batch_size]
        try:
            out = np.asarray(scorer([texts[i] for i in idx], labels), dtype="float64")
            for row, i in enumerate(idx):
                scores[i] = out[row].tolist()
        except Exception:
            for i in idx:
                try:
                    out = np.asarray(scorer([texts[i]], labels), dtype="float64")
                    scores[i] = out[0].tolist()
                except Exception as exc:
                    errors[i] = f"{type(exc).__name__}: {exc}"[:500]
    return scores, errors


def score_labels(df: DataFrame, key_cols: Sequence[str], text_col: str, labels: Sequence[str],
                 scorer_factory: ScorerFactory, batch_size: int = DEFAULT_BATCH_SIZE,
                 carry_cols: Sequence[str] = ()) -> DataFrame:
    """Keys, carried columns, ``scores`` (label to score map, null on failure) and ``error``.

    Rows keep their partitioning: scoring is a narrow ``mapInPandas`` step,
    so no shuffle is added and carried columns need no join back."""
    labels = check_labels(labels)
    keys = list(dict.fromkeys([*key_cols, *carry_cols]))
    base = df.select(*keys, F.col(text_col).cast("string").alias("_text"))
    key_fields = [f for f in base.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("_scores", T.ArrayType(T.DoubleType())), T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _scorer_for(scorer_factory)
        for pdf in batches:
            scores, errors = _score_frame(pdf, "_text", labels, scorer, batch_size)
            out = pdf[keys].copy()
            out["_scores"] = scores
            out["error"] = errors
            yield out

    ship_package(df.sparkSession)
    scored = base.mapInPandas(run, out_schema)
    return scored.select(*keys, label_map(labels, "_scores").alias("scores"), "error")


def label_map(labels: Sequence[str], scores) -> "F.Column":
    """Zip a fixed label list with a score array column into a label-to-score map.

    Labels must not repeat (a repeated map key is an error)."""
    labels = check_labels(labels)
    scores = F.col(scores) if isinstance(scores, str) else scores
    return F.when(scores.isNotNull(), F.map_from_arrays(F.array(*[F.lit(x) for x in labels]), scores))


def label_scores_long(scored: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per scored article and label: ``label``, ``score``."""
    return scored.where(F.col("scores").isNotNull()).select(*keep, F.explode("scores").alias("label", "score"))


def top_label(scores_col: str = "scores"):
    """The label with the highest score (ties: the earlier label); null when all are 0."""
    entries = F.map_entries(F.col(scores_col))
    best = F.aggregate(entries, F.try_element_at(entries, F.lit(1)),
                       lambda acc, e: F.when(e.getField("value") > acc.getField("value"), e).otherwise(acc))
    return F.when(best.getField("value") > 0, best.getField("key"))


# ---------------------------------------------------------------- scorers

_WS = re.compile(r"[ \t\n\x0b\f\r]+")
_NON_WORD = re.compile(r"[^A-Za-z0-9 \t\n\x0b\f\r]")


class CueScorer:
    """Keyword scorer: a label's score is ``hits / (hits + 1)`` over its cue words.

    Texts are lower-cased and stripped of non-word characters, split at
    white space; every occurrence of a cue counts. A text without tokens
    raises, so the job records it as a failure. Deterministic, so it checks
    the distributed job without a model; it says nothing about model quality."""

    def __init__(self, cues: Mapping[str, Sequence[str]]):
        self.cues = {label: frozenset(words) for label, words in cues.items()}

    def __call__(self, texts: list[str], labels: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(labels)))
        for i, text in enumerate(texts):
            tokens = [t for t in _WS.split(_NON_WORD.sub("", text.lower())) if t]
            if not tokens:
                raise ValueError("text has no tokens")
            counts = Counter(tokens)
            for j, label in enumerate(labels):
                hits = sum(counts[c] for c in self.cues.get(label, ()))
                out[i, j] = hits / (hits + 1.0)
        return out


class CueScorerFactory:
    """Picklable factory of a :class:`CueScorer` over a cue table's rows."""

    def __init__(self, cues: Mapping[str, Sequence[str]]):
        self.cues = {k: sorted(set(v)) for k, v in cues.items()}
        self.cache_key = ("cues", tuple(sorted((k, tuple(v)) for k, v in self.cues.items())))

    def __call__(self) -> Scorer:
        return CueScorer(self.cues)


def cue_factory(label_cues: DataFrame, labels: Sequence[str], max_cues: int = 100_000) -> CueScorerFactory:
    """A cue scorer factory from the cue table's rows for the given labels."""
    rows = (label_cues.where(F.col("label").isin(list(labels))).select("label", "cue").distinct()
            .limit(max_cues + 1).collect())
    if len(rows) > max_cues:
        raise ValueError(f"more than {max_cues} cue words")
    cues: dict[str, list[str]] = {}
    for r in rows:
        cues.setdefault(r["label"], []).append(r["cue"])
    return CueScorerFactory(cues)
