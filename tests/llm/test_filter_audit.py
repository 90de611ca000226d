"""The filter audit against a plain run of every order over small invented documents."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from newslens.llm.filter_audit import audit, failure_counts

# (doc_id, lang, text, a column whose name clashes); repeated rows, a null text, lang and doc_id.
DOCS = [(1, "en", "abc", 1), (2, "en", "abc", 2), (2, "en", "abc", 2), (3, "de", "abc", 3), (4, "de", None, 4),
        (5, None, "", 5), (6, "", "long text", 6), (7, "en", "x" * 100_000, 7), (None, "en", "abc", 8), (9, "en", "b", 9)]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, None), (4, 0, 1), (9, 1, None), (77, 1, 1)]


def plain_run(docs, labels):
    first = {}
    for doc_id, _, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    wanted, shapley = {}, Counter()
    for order in permutations("ABE"):
        for doc_id, lang, text, _ in docs:
            text, gone = text or "", False
            fails = {"A": len(text) < 3, "B": "b" in text, "E": doc_id is not None and first[text] < doc_id}
            marks = [any(row[0] == doc_id and row[kind] == 1 for row in labels) for kind in (1, 2)]
            for step, name in enumerate(order, 1):
                row = wanted.setdefault((lang or "", "".join(order), step), [0] * 6)
                row[3] += fails[name] and sum(fails.values()) == 1
                if gone:
                    row[2] += fails[name]
                elif fails[name]:
                    gone = True
                    shapley[lang or "", name] += 1
                    for place, add in zip((1, 4, 5), (1, *marks)):
                        row[place] += add
                else:
                    row[0] += 1
    return {key: [*row, shapley[key[0], key[1][key[2] - 1]]] for key, row in wanted.items()}


def test_every_order_matches_a_plain_run(spark):
    failures = {"A": F.length("text") < 3, "B": F.col("text").contains("b")}
    docs = spark.createDataFrame(DOCS, "doc_id long, lang string, text string, failed int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = audit(failure_counts(docs, labels, failures), "ABE").collect()
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost,
                                               r.shapley] for r in rows} == plain_run(DOCS, LABELS)
    assert len(rows) == 3 * 6 * 3
    assert audit(failure_counts(docs.where("false"), labels, failures), "ABE").count() == 0
    assert audit(failure_counts(docs, labels.where("false"), failures), "ABE").agg(F.sum("good_lost")).first()[0] == 0
