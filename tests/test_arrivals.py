"""Jobs over a folder of arriving CSV files: restarts, order of arrival, and plain statements of their rules."""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest

from newslens.plans.arrivals import (build_tone_cube, publish_csv_folder, run_daily_chain, stage_report,
                                     update_article_history, validate_articles, validation_report)

HEADER = ["", "ID", "Content", "Summary", "Dataset"]
QUICK = {"poke_seconds": 0.1, "timeout_seconds": 0.2}


def made_up_files() -> dict[str, list[list[str]]]:
    """Invented articles in six files; ids repeat with old, new and earlier texts."""
    rng = random.Random(3)
    texts = ["plain", 'say "hi",\nthen go', " padded ", "back\\slash", "cr\rinside", "NA", "", "good news", "#not a comment"]
    files = {f"articles_{n}.csv": [[str(n * 100 + i), f"id{rng.randrange(12)}" if i % 9 else "", rng.choice(texts),
                                    rng.choice(["good", "", "bad day"]), "wire"] for i in range(rng.randint(5, 30))]
             for n in range(1, 6)}
    return files | {"articles_6.csv": []}


def put(folder: str, name: str, rows: list[list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([HEADER, *rows])


def read(rows: list[list[str]]) -> list[tuple]:
    return [(int(row[0]), *(None if cell in ("", "NA") else cell for cell in row[1:])) for row in rows]


@pytest.fixture()
def arrivals(spark):
    start = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    times = [(name, start + dt.timedelta(hours=9 * n)) for n, name in enumerate(made_up_files())]
    return spark.createDataFrame(times, "file_name string, arrived_at timestamp")


def test_every_file_is_published_once_in_any_order(spark, scratch):
    files, folder, out = made_up_files(), os.path.join(scratch, "csv"), os.path.join(scratch, "out")
    os.makedirs(folder)
    assert publish_csv_folder(spark, folder, out, **QUICK).count() == 0
    names = sorted(files, reverse=True)
    for some in (names[:2], [], names[2:]):
        for name in some:
            put(folder, name, files[name])
        got = publish_csv_folder(spark, folder, out, **QUICK)
    assert Counter(map(tuple, got.collect())) == Counter((name, *row) for name in files for row in read(files[name]))


def test_history_is_the_same_file_by_file_and_all_at_once(spark, scratch, arrivals):
    files, wanted, last = made_up_files(), [], {}
    times = {r.file_name: r.arrived_at for r in arrivals.collect()}
    for name, rows in files.items():
        for _, article, *text in read(rows):
            if article is not None and last.get(article, (0, None))[1] != text:
                version = last.get(article, (0, None))[0] + 1
                last[article] = (version, text)
                wanted.append((article, version, *text, times[name]))
    begins = {row[:2]: row[5] for row in wanted}
    wanted = Counter((*row, begins.get((row[0], row[1] + 1))) for row in wanted)
    for way, steps in {"one": [[name] for name in files], "all": [list(files)]}.items():
        folder, out = os.path.join(scratch, way, "csv"), os.path.join(scratch, way, "out")
        for names in steps:
            for name in names:
                put(folder, name, files[name])
            got = update_article_history(spark, folder, out, arrivals, **QUICK)
        assert Counter(map(tuple, got.collect())) == wanted
        again = update_article_history(spark, folder, out, arrivals, **QUICK)
        assert Counter(map(tuple, again.collect())) == wanted


def test_validation_is_the_same_file_by_file_and_all_at_once(spark, scratch, arrivals):
    files, first, wanted, total = made_up_files(), {}, {}, {}
    for name, rows in files.items():
        for number, (_, _, *text) in enumerate(read(rows), 1):
            reasons = [f"no_{what}" for what, cell in zip(("content", "summary", "dataset"), text) if cell is None]
            source = first.setdefault(tuple(text), (name, number))
            if source != (name, number):
                reasons.append("repeated")
            if reasons:
                wanted[name, number] = (sorted(reasons), *(source if source != (name, number) else (None, None)))
            total[name] = number
    for way, steps in {"one": [[name] for name in files], "all": [list(files)]}.items():
        folder, out = os.path.join(scratch, way, "csv"), os.path.join(scratch, way, "out")
        for names in [*steps, []]:
            for name in names:
                put(folder, name, files[name])
            got = validate_articles(spark, folder, out, arrivals, **QUICK)
        assert {(r.file_name, r.record_no): (r.reasons, r.first_file, r.first_record) for r in got.collect()} == wanted
        report = {r.file_name: (r.n_accepted, r.n_rejected) for r in validation_report(spark, out).collect()}
        assert {name: sum(counts) for name, counts in report.items()} == total


def test_the_daily_chain_takes_up_where_it_ended(spark, scratch, arrivals, sf001):
    lexicon = spark.createDataFrame([("good", 2.0, None, False), ("bad", -2.0, None, False)],
                                    "word string, valence double, boost double, negates boolean")
    score = {"good": 0.4588, "bad day": -0.4588, None: 0.0}  # 2 / sqrt(4 + 15), rounded
    files, folder, out = made_up_files(), os.path.join(scratch, "csv"), os.path.join(scratch, "out")
    days = {r.file_name: r.arrived_at.date() for r in arrivals.collect()}
    for names in (list(files)[:3], list(files)[3:], []):
        for name in names:
            put(folder, name, files[name])
        placed = [name for name in files if os.path.exists(os.path.join(folder, name))]
        known = arrivals.where(arrivals.file_name.isin(placed))
        got = {r.day: r for r in run_daily_chain(spark, folder, out, lexicon, known, **QUICK).collect()}
        rows = {day: [score[row[3]] for name in placed if days[name] == day for row in read(files[name])]
                for day in {days[name] for name in placed}}
        assert {day: (r.n_files, r.n_rows) for day, r in got.items()} == {
            day: (sum(days[name] == day for name in placed), len(scores)) for day, scores in rows.items()}
        assert all(got[day].mean_score == pytest.approx(sum(s) / len(s)) for day, s in rows.items() if s)
        assert all((got[day].verdict == "unavailable") == (not s) for day, s in rows.items())
    total = sum(map(len, files.values()))
    report = {r.stage: r.n_rows for r in stage_report(spark, out).collect()}
    assert report["published"] == report["landed"] == report["scored"] == total > report["cleaned"] > 0


def test_the_dashboard_has_every_subtotal(spark, scratch, arrivals):
    lexicon = spark.createDataFrame([("good", 2.0, None, False), ("bad", -2.0, None, False)],
                                    "word string, valence double, boost double, negates boolean")
    cues = spark.createDataFrame([("day", "calendar", 1)], "cue string, label string, position int")
    score, topic = {"good": 0.4588, "bad day": -0.4588, None: 0.0}, {"bad day": "calendar"}
    files = {name: [[*row[:4], ["wire", " Wire ", "post", ""][i % 4]] for i, row in enumerate(rows)]
             for name, rows in made_up_files().items()}
    folder, out = os.path.join(scratch, "csv"), os.path.join(scratch, "out")
    days = {r.file_name: r.arrived_at.date() for r in arrivals.collect()}
    for names in (list(files)[:3], list(files)[3:], []):
        for name in names:
            put(folder, name, files[name])
        got = build_tone_cube(spark, folder, out, lexicon, cues, arrivals, **QUICK).collect()
    groups = {}
    for name, rows in files.items():
        for row in read(rows):
            values = {"day": days[name], "dataset": row[4] and row[4].strip().lower(), "topic": topic.get(row[3])}
            for size in range(4):
                for chosen in itertools.combinations(values, size):
                    key = (",".join(chosen), *[values[c] if c in chosen else None for c in values])
                    groups.setdefault(key, []).append((row[1], score[row[3]]))
    assert len(got) == len(groups)
    for r in got:
        members = groups[r.grouped_by, r.day, r.dataset, r.topic]
        assert (r.n_rows, r.n_ids) == (len(members), len({i for i, _ in members} - {None}))
        assert r.mean_score == pytest.approx(sum(s for _, s in members) / len(members), abs=1e-12)
