"""Duplicates, passages, fingerprints and quality against brute force on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newslens.llm import jaccard_join, line_chunks, order_minhash, quality
from newslens.llm.components import connected

SCHEMA = "doc_id long, text string, n long, row string, word string"


def _words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(400)}" for _ in range(count)]


def _texts() -> list[tuple[int | None, str | None]]:
    texts: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one TWO"),
                                                  (None, "one two"), (6, "word " * 4000)]
    for family in range(6):
        base = _words(family, 120)
        for copy in range(8):
            changed = list(base)
            for at in random.Random(copy).sample(range(120), copy):
                changed[at] = f"x{family}-{copy}-{at}"
            texts.append((100 * family + copy + 10, " ".join(changed)))
    return texts + [texts[-1]]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 0, "r", "w") for i, t in texts], SCHEMA)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("block", [500_000, 300])
def test_similarity_classes_match_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = _texts()
    sets = {}
    for doc_id, text in texts:
        words = (text or "").lower().split()
        runs = {tuple(words[at:at + width]) for at in range(max(1, len(words) - width + 1))} if words else set()
        sets[doc_id] = runs
    label = {d: d for d in sets if d is not None}
    for _ in range(20):
        for a in label:
            for b in label:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    rows = jaccard_join.similarity_classes(_docs(spark, texts), width, percent).collect()
    assert len(rows) == len(texts)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label.get(r.doc_id)) for r in rows)
    links = {a: sum(100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) for b, _ in texts
                    if b is not None and sets[b]) - 1 for a in label if sets[a]}
    assert all(r.n_links == links.get(r.doc_id, 0) for r in rows)


def test_texts_that_share_a_doc_id_are_judged_apart(spark):
    one, other = " ".join(_words(1, 90)), " ".join(_words(2, 90))
    docs = _docs(spark, [(1, one), (2, one), (2, other), (2, other), (3, other + " end")])
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, one), (2, other)]


def test_many_short_texts_are_dealt_into_small_units(spark):
    members = spark.range(5000).selectExpr("1L AS bucket", "id AS doc", "5000L AS members", "100000L AS weight", "7L AS token")
    units = jaccard_join._blocks(members).groupBy("unit").count().collect()
    assert len(units) == 45 and max(r["count"] for r in units) < 1300


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_repeated_passages_stay_once(spark):
    shared = ["alpha " * 30, "beta " * 30, "gamma " * 5]
    texts = [(1, "\n".join(["own one", *shared, "end one"])), (2, "\n".join(["own two", *shared, "end two"])),
             (3, "\n".join(shared)), (4, "yes\nno"), (5, "yes\nno"), (6, shared[0]), (7, None), (8, ""),
             (None, "\n".join(["unnamed", *shared])), (9, "\n".join(shared[:2] + ["middle"] + shared[:2]))]
    rows = line_chunks.drop_repeated_passages(_docs(spark, texts)).collect()
    got = {r.doc_id: r.text for r in rows}
    assert got == {1: texts[0][1], 2: "own two\nend two", 3: "", 4: "yes\nno", 5: "yes\nno", 6: shared[0], 7: None,
                   8: "", None: "unnamed", 9: "middle"}
    assert {r.doc_id: r.removed_lines for r in rows}[2] == 3 and all(r.row == "r" for r in rows)


def test_touching_passages_are_judged_apart(spark):
    long, short = "alpha " * 30 + "\n" + "beta " * 30, "gamma delta\nepsilon"
    texts = [(1, long), (2, short), (3, f"{long}\n{short}")]
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_passages(_docs(spark, texts)).collect()}
    assert got == {1: long, 2: short, 3: short}


def test_lines_repeated_in_different_places_are_no_repeated_passage(spark):
    a, b, c = ("alpha " * 20, "beta " * 20, "gamma " * 20)
    texts = [(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}")]
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_passages(_docs(spark, texts)).collect()}
    assert got == dict(texts)


def test_passages_match_brute_force(spark):
    rng = random.Random(9)
    passages = [[" ".join(_words(rng.randrange(10**6), rng.choice([0, 1, 8, 20, 70]))) for _ in range(rng.randint(1, 6))]
                for _ in range(25)]
    texts = [(i, [line for _ in range(rng.randint(1, 6)) for line in rng.choice(passages)[rng.randint(0, 1):]])
             for i in range(60)]
    earlier: dict[tuple, tuple] = {}
    runs = [(doc_id, at, end) for doc_id, lines in texts for at in range(len(lines)) for end in range(at + 1, len(lines) + 1)
            if sum(len(line.split()) for line in lines[at:end]) >= 50]
    for doc_id, at, end in runs:
        earlier.setdefault(tuple(texts[doc_id][1][at:end]), (doc_id, at))
    want = {}
    for doc_id, lines in texts:
        first = {(at, end): earlier[tuple(lines[at:end])] for i, at, end in runs if i == doc_id}
        gone = {k for (at, end), (i, start) in first.items() if i != doc_id or start + end - at <= at for k in range(at, end)}
        want[doc_id] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    docs = _docs(spark, [(i, "\n".join(lines)) for i, lines in texts])
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_passages(docs).collect()} == want
    assert line_chunks.drop_repeated_passages(docs.where("false")).count() == 0


def test_a_long_line_is_repeated_between_others(spark):
    line, short = "alpha beta " * 25, "gamma " * 49
    texts = [(1, f"one\n{line}\n{short}\nend"), (2, f"two\n{line}\nmiddle\n{short}"), (3, line), (4, short)]
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_passages(_docs(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: f"two\nmiddle\n{short}", 3: "", 4: short}


def test_fingerprints_follow_edits_and_order(spark):
    base = _words(1, 400)
    texts = {1: base, 2: base, 3: base[:350] + _words(2, 50), 4: base[200:] + base[:200], 5: _words(3, 400), 6: []}
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    rows = {r.doc_id: set(r["print"]) for r in order_minhash.with_fingerprint(frame, "text", "print").collect()}
    assert rows[1] == rows[2] and not rows[6]
    shares = [len(rows[1] & rows[i]) / len(rows[1]) for i in (3, 4, 5)]
    assert shares[0] > shares[1] > shares[2] and shares[0] > 0.6


def test_fingerprints_of_text_without_blanks(spark):
    # Invented characters and words in no meaningful order.
    rng = random.Random(4)
    signs = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(600))
    digits = "".join(rng.choices("abcdefghij0123456789,", k=600))
    texts = [signs, digits, "\t".join(_words(5, 600)), "\n".join(_words(6, 600))]
    pairs = [(text, text[:len(text) * 5 // 6] + text[:len(text) // 6][::-1]) for text in texts]
    frame = spark.createDataFrame(pairs, "text string, edited string")
    frame = order_minhash.with_fingerprint(order_minhash.with_fingerprint(frame, "text", "one"), "edited", "other")
    near = [r.near for r in frame.select(order_minhash.likeness(F.col("one"), F.col("other")).alias("near")).collect()]
    assert all(0.4 < n < 1 for n in near), near


def test_fingerprints_count_occurrences(spark):
    base = _words(7, 400)
    moved = [word for at in random.Random(8).sample(range(40), 40) for word in base[10 * at:10 * at + 10]]
    pairs = [(2 * base, 2 * moved), (2 * base, 60 * base), (["a"] * 3, ["a"] * 5000)]
    frame = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in pairs], "text string, edited string")
    frame = order_minhash.with_fingerprint(order_minhash.with_fingerprint(frame, "text", "one"), "edited", "other")
    near = [r.near for r in frame.select(order_minhash.likeness(F.col("one"), F.col("other")).alias("near")).collect()]
    assert near[0] < 0.75 and near[1] < 0.2 and near[2] < 0.2, near


def test_the_next_document_closes_the_circle(spark):
    texts = {i: "".join(random.Random(i).choices("ab é\n", k=i % 17)) for i in range(0, 300, 3)}
    frame = _docs(spark, [*texts.items()])
    got = {r.doc_id: r.next.text for r in order_minhash.with_next_document(frame, ["text"]).collect()}
    order = sorted(texts, reverse=True)
    assert got == {a: texts[b] for a, b in zip(order, order[1:] + order[:1])}
    assert order_minhash.edited_fingerprints(frame.where("false")).count() == 0
    assert order_minhash.edited_fingerprints(frame.where("doc_id = 3")).first().near_next == 1.0


def test_quality_separates_classes_it_has_not_seen(spark):
    good = [" ".join(_words(i, 80)) + "." for i in range(120)]
    bad = [" ".join(f"{w}###" for w in _words(i, 80)) for i in range(60)] + ["Buy " * 60 for _ in range(60)]
    docs = _docs(spark, enumerate(good + bad))
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3], "doc_id long, quality int")
    described = quality.with_statistics(docs)
    scores = {r.doc_id: r.score for r in quality.score(described, quality.fit(described, labels)).collect()}
    unseen = [i for i in range(240) if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i < 120) for i in unseen]) > 0.95


def test_quality_of_odd_input(spark):
    docs = _docs(spark, [(1, None), (2, ""), (None, "a b"), (3, "word " * 100_000)])
    described = quality.with_statistics(docs)
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    rows = quality.score(described, quality.fit(described, none)).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
