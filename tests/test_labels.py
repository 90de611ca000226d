"""Zero-shot label scoring as a distributed job."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pytest

from brute import normalise, parse_record
from newslens.operators.labels import CueScorer, score_labels
from newslens.plans import labels as LB
from pyspark import cloudpickle

# The scorers below are defined here, so ship them to workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MarkerScorerFactory:
    """A made-up scorer for the test: fails on texts containing 'boom', else scores by length."""

    def __call__(self):
        def score(texts, labels):
            if any("boom" in t for t in texts):
                raise RuntimeError("cannot score")
            return np.array([[len(t) / (len(t) + i + 1) for i in range(len(labels))] for t in texts])
        return score


class BrokenFactory:
    """A made-up model that cannot load."""

    def __call__(self):
        raise OSError("model weights not found")


def test_one_bad_row_fails_alone(spark):
    texts = [(i, f"text number {i}") for i in range(50)] + [(50, "boom here"), (51, None), (52, "  ")]
    df = spark.createDataFrame(texts, "k int, t string").repartition(3)
    rows = {r["k"]: r for r in score_labels(df, ["k"], "t", ["a", "b"], MarkerScorerFactory(), batch_size=8).collect()}
    assert len(rows) == 53
    assert all(rows[i]["scores"] is not None and rows[i]["error"] is None for i in range(50))
    assert set(rows[0]["scores"]) == {"a", "b"}
    for bad in (50, 51, 52):
        assert rows[bad]["scores"] is None and rows[bad]["error"]


def test_results_ignore_batch_size(spark):
    df = spark.createDataFrame([(i, f"t{i} " * (i % 7 + 1)) for i in range(40)], "k int, t string")
    one = sorted(score_labels(df, ["k"], "t", ["x"], MarkerScorerFactory(), batch_size=1).collect())
    many = sorted(score_labels(df, ["k"], "t", ["x"], MarkerScorerFactory(), batch_size=64).collect())
    assert one == many


def test_a_model_that_cannot_load_fails_the_job(spark):
    df = spark.createDataFrame([(1, "a")], "k int, t string")
    with pytest.raises(Exception, match="model weights not found"):
        score_labels(df, ["k"], "t", ["x"], BrokenFactory()).collect()


def test_duplicate_labels_are_rejected(spark):
    df = spark.createDataFrame([(1, "a")], "k int, t string")
    with pytest.raises(ValueError):
        score_labels(df, ["k"], "t", ["x", "x"], MarkerScorerFactory())


def test_cue_scores_match_hand_count(spark, odd):
    lines = pd.read_parquet(f"{odd}/batch_lines.parquet")
    sets = pd.read_parquet(f"{odd}/label_sets.parquet")
    cues = pd.read_parquet(f"{odd}/label_cues.parquet")
    labels = list(sets[sets.set_name == "emotions"].sort_values("position").label)
    scorer = CueScorer({lab: list(cues[cues.label == lab].cue) for lab in labels})
    expected = {}
    for r in lines.itertuples():
        rec = parse_record(r.line)
        if rec in ("blank", None):
            continue
        n = int(r.file_name.split("_")[-1].split(".")[0])
        text = normalise(rec.get("Summary"))
        if text is None or not text.split():
            expected[(n, r.line_no)] = None
        else:
            expected[(n, r.line_no)] = dict(zip(labels, scorer([text], labels)[0].tolist()))
    got = {(r["batch_id"], r["line_no"]): r for r in LB.cue_label_scores(spark, odd).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        if want is None:
            assert row["scores"] is None and row["error"]
        else:
            assert row["error"] is None and row["scores"] == pytest.approx(want)
    dist = LB.cue_label_distribution(spark, odd).collect()
    assert {r["label"] for r in dist} <= set(labels)
