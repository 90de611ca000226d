"""Jobs without an SQL statement, checked against plain-Python computations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from brute import compound, lexicon_dict, parse_record
from newslens.plans import articles as A
from newslens.plans import labels as LB
from newslens.plans import landed as L
from newslens.plans import scores as S
from newslens.plans import streams as ST

WS = r"[ \t\n\x0b\f\r]"


def _collection(x):
    return None if x is None else re.sub(rf"^{WS}+|{WS}+$", "", x).lower()


def _body_words(data_dir):
    """Word list of the deduplicated complete landed records' bodies, stop words removed."""
    lines = pd.read_parquet(f"{data_dir}/batch_lines.parquet")
    stops = pd.read_parquet(f"{data_dir}/stop_words.parquet")
    stop = {w.lower() for w in stops[stops.list_name.isin(["english", "extras"])].word}
    recs = set()
    for line in lines.line:
        rec = parse_record(line)
        if rec in ("blank", None):
            continue
        row = tuple(rec.get(k) for k in ("Unnamed: 0", "ID", "Content", "Summary", "Dataset"))
        if all(v is not None for v in row):
            recs.add(row)
    words = []
    for row in recs:
        text = re.sub(r"[^A-Za-z0-9 \t\n\x0b\f\r]", "", row[2]).lower()
        words += [w for w in re.split(WS + "+", text) if w and w not in stop]
    return words


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_sentiment_matches_python(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    scores = pd.read_parquet(f"{sf001}/score_lines.parquet")
    manifest = pd.read_parquet(f"{sf001}/batch_manifest.parquet").dropna(subset=["modified_at"])
    day_of = {b: ts.tz_convert("UTC").date() for b, ts in zip(manifest.batch_no, manifest.modified_at)}
    groups = defaultdict(lambda: [set(), []])
    for b, s in zip(scores.batch_no, scores.sentiment_score):
        if b not in day_of:
            continue
        g = groups[day_of[b]]
        g[0].add(b)
        t = None if s is None else s.strip(" \t\n\x0b\f\r")
        if t is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            g[1].append(float(t))
    got = {r["day"]: r for r in S.daily_sentiment(spark, sf001).collect()}
    assert set(got) == set(groups)
    for day, (batches, values) in groups.items():
        row = got[day]
        assert row["n_batches"] == len(batches) and row["n_scores"] == len(values)
        assert math.isclose(row["mean_score"], sum(values) / len(values), rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_estimates_are_within_five_percent(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    exact = len(set(_body_words(sf001)))
    est = L.approx_distinct_words(spark, sf001).first()["n_words_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    arts = pd.read_parquet(f"{sf001}/articles.parquet")
    ids = defaultdict(set)
    rows = Counter()
    for d, i in zip(arts.dataset, arts.id):
        rows[_collection(d)] += 1
        if i:
            ids[_collection(d)].add(i)
    for r in A.approx_distinct_ids_by_dataset(spark, sf001).collect():
        assert r["n_rows"] == rows[r["dataset"]]
        assert abs(r["approx_ids"] - len(ids[r["dataset"]])) <= 0.05 * len(ids[r["dataset"]])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    counts = Counter(_body_words(sf001))
    total = sum(counts.values())
    got = {r["word"]: r["est_count"] for r in L.approx_top_words(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[w] >= 0.005 * total and abs(c - counts[w]) <= 0.001 * total for w, c in got.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sentiment_by_dataset_matches_python(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    arts = pd.read_parquet(f"{sf001}/articles.parquet")
    lex = lexicon_dict(pd.read_parquet(f"{sf001}/lexicon.parquet"))
    per = defaultdict(list)
    for d, s in zip(arts.dataset, arts.summary):
        per[_collection(d)].append(compound(s, lex))
    got = {r["dataset"]: r for r in A.sentiment_by_dataset(spark, sf001).collect()}
    assert set(got) == set(per)
    for k, values in per.items():
        assert got[k]["n_rows"] == len(values)
        assert math.isclose(got[k]["mean_score"], sum(values) / len(values), rel_tol=1e-9, abs_tol=1e-12)


def test_article_tokens_follow_the_splitting_rule(spark, odd):
    def tokens(text):
        norm = re.sub(r"[^A-Za-z0-9 \t\n\x0b\f\r]", "", text).lower()
        if norm == "":
            return [""]
        t = re.sub(rf"{WS}+$", "", norm)
        return [] if t == "" else re.split(WS, t)

    stops = pd.read_parquet(f"{odd}/stop_words.parquet")
    stop = {w.lower() for w in stops[stops.list_name.isin(["english", "extras"])].word}
    lines = pd.read_parquet(f"{odd}/batch_lines.parquet")
    want = Counter()
    seen = set()
    for line in lines.line:
        rec = parse_record(line)
        if rec in ("blank", None):
            continue
        row = tuple(rec.get(k) for k in ("Unnamed: 0", "ID", "Content", "Summary", "Dataset"))
        if row in seen or any(v is None for v in row):
            seen.add(row)
            continue
        seen.add(row)
        cw, sw = tokens(row[2]), tokens(row[3])
        want[(row[0], row[1], tuple(cw), tuple(sw), tuple(w for w in cw if w not in stop),
              tuple(w for w in sw if w not in stop))] += 1
    got = Counter((r[0], r[1], tuple(r[2]), tuple(r[3]), tuple(r[4]), tuple(r[5]))
                  for r in L.article_tokens(spark, odd).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cue_distribution_averages_the_scores(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    scores = LB.cue_label_scores(spark, sf001).collect()
    per = defaultdict(list)
    for r in scores:
        if r["scores"] is not None:
            for label, v in r["scores"].items():
                per[(r["batch_id"], label)].append(v)
    got = {(r["batch_id"], r["label"]): r for r in LB.cue_label_distribution(spark, sf001).collect()}
    assert set(got) == set(per)
    for k, values in per.items():
        assert got[k]["n_scored"] == len(values)
        assert got[k]["mean_score"] == pytest.approx(sum(values) / len(values))


def test_hourly_means_fold_every_scored_message(spark, sf001):
    scored = ST.stream_score_messages(spark, sf001).collect()
    msgs = pd.read_parquet(f"{sf001}/feed_messages.parquet").drop_duplicates(["partition", "offset"])
    hour = {(p, o): ts.tz_convert("UTC").floor("h").tz_localize(None) for p, o, ts in
            zip(msgs.partition, msgs.offset, msgs.timestamp)}
    per = defaultdict(list)
    for r in scored:
        per[hour[(r["partition"], r["offset"])]].append(r["sentiment_score"])
    got = {pd.Timestamp(r["window_start"]): r for r in ST.hourly_sentiment(spark, sf001).collect()}
    assert len(got) == len(per)
    for k, values in per.items():
        row = got[k]
        assert row["n_records"] == len(values)
        assert math.isclose(row["mean_score"], sum(values) / len(values), rel_tol=1e-9, abs_tol=1e-12)


def test_zero_shot_jobs_agree(spark, sf001):
    from newslens.operators.labels import cue_factory, label_list
    from newslens.sources.tables import read_table
    sets = read_table(spark, sf001, "label_sets")
    emotions, themes = (cue_factory(read_table(spark, sf001, "label_cues"), label_list(sets, name))
                        for name in ("emotions", "topics"))
    failures = {(r["batch_id"], r["line_no"]) for r in LB.zero_shot_failures(spark, sf001, emotions).collect()}
    topics = LB.topic_labels_zero_shot(spark, sf001, themes).collect()
    assert failures == {(r["batch_id"], r["line_no"]) for r in topics if r["scores"] is None}
    labelled = LB.label_articles_zero_shot(spark, sf001, emotions).collect()
    scored = L.scored_batches(spark, sf001).collect()
    assert len(labelled) == len(scored)
    assert all(set(r["scores"]) == {"positive", "negative", "neutral", "joy", "sadness", "anger", "fear", "trust"}
               for r in labelled if r["scores"] is not None)
    dominant = LB.dominant_emotion_by_dataset(spark, sf001, emotions).collect()
    assert sum(r["n_articles"] for r in dominant) <= pd.read_parquet(f"{sf001}/articles.parquet").shape[0]
