"""Score reports: histogram, means, quantiles and the batch tone."""

from __future__ import annotations

import math

import numpy as np
import pytest
import pandas as pd

from newslens.operators.reports import histogram
from newslens.plans import landed as L
from newslens.plans import scores as S


def _parsed_scores(data_dir):
    import re
    raw = pd.read_parquet(f"{data_dir}/score_lines.parquet")
    out = []
    for b, s in zip(raw.batch_no, raw.sentiment_score):
        t = None if s is None else s.strip(" \t\n\x0b\f\r")
        ok = t is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
        out.append((b, float(t) if ok else None))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_histogram_counts_match_numpy(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    values = [v for _, v in _parsed_scores(sf001) if v is not None]
    counts, edges = np.histogram(values, bins=20, range=(min(values), max(values)))
    got = sorted(S.score_histogram(spark, sf001).collect())
    assert [r["n"] for r in got] == counts.tolist()
    assert sum(r["n"] for r in got) == len(values)
    assert all(math.isclose(r["lo"], e, abs_tol=1e-12) for r, e in zip(got, edges[:-1]))


def test_histogram_edge_cases(spark):
    empty = spark.createDataFrame([], "x double")
    assert histogram(empty, "x").count() == 0
    zeros = spark.createDataFrame([(0.0,), (0.0,), (None,)], "x double")
    rows = {r["bin"]: r for r in histogram(zeros, "x").collect()}
    assert len(rows) == 20 and rows[10]["n"] == 2 and rows[0]["lo"] == -0.5 and rows[19]["hi"] == 0.5
    edges = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "x double")
    rows = {r["bin"]: r["n"] for r in histogram(edges, "x").collect()}
    assert rows[0] == 1 and rows[10] == 1 and rows[19] == 1


def test_sentiment_report_counts_and_overall_row(spark, sf001):
    parsed = _parsed_scores(sf001)
    rows = {r["batch_no"]: r for r in S.sentiment_report(spark, sf001).collect()}
    overall = rows[None]
    assert overall["n_rows"] == len(parsed)
    assert overall["n_scores"] == sum(v is not None for _, v in parsed)
    usable = [v for _, v in parsed if v is not None]
    assert math.isclose(overall["mean_score"], sum(usable) / len(usable), rel_tol=1e-12)
    assert all(r["report"] for r in rows.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_are_within_rank_tolerance(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    by_batch = {}
    for b, v in _parsed_scores(sf001):
        if v is not None:
            by_batch.setdefault(b, []).append(v)
    for r in S.approx_score_quantiles(spark, sf001).collect():
        values = sorted(by_batch[r["batch_no"]])
        n = len(values)
        assert r["n_scores"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_batch_tone_verdicts(spark, sf001):
    tone = L.batch_tone(spark, sf001).collect()
    scored = L.score_batches(spark, sf001).collect()
    for t in tone:
        mine = [s["sentiment_score"] for s in scored if s["batch_id"] == t["batch_id"]]
        assert t["n_rows"] == len(mine)
        assert math.isclose(t["mean_score"], sum(mine) / len(mine), rel_tol=1e-9, abs_tol=1e-12)
    trend = {r["batch_id"]: r for r in L.batch_tone_trend(spark, sf001).collect()}
    ids = sorted(trend)
    assert trend[ids[0]]["prev_batch_id"] is None
    assert all(trend[b]["prev_batch_id"] == a for a, b in zip(ids, ids[1:]))


def test_previous_row_crosses_blocks(spark):
    from newslens.operators.reports import with_previous
    ids = [3, 5, 9, 10, 25, 40, 41]
    df = spark.createDataFrame([(i, float(i) / 10) for i in ids], "batch_id long, mean_score double")
    got = {r["batch_id"]: (r["prev_batch_id"], r["prev_mean_score"])
           for r in with_previous(df, "batch_id", "mean_score", block=10).collect()}
    expected = {b: (a, a / 10) for a, b in zip(ids, ids[1:])}
    expected[3] = (None, None)
    assert got == expected
