"""Outlier rules on invented documents: exact counts, and verdicts on planted outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm.robust_outliers import COUNTS, chi_squared, counts_of, judge, with_counts

WORD = re.compile("[^\x20\x09-\x0D]+")


def judged_by_length(docs):
    return judge(with_counts(docs), F.col("n_words") < 20)


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "[#*$%&|<>]"[1:-1]),
            len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("text", [
    None, "", " \n\t ", "one", "Ünï 日本語\x0b$5 <b>", "a b\n\na b\na b \n", "a b c d e f g h " * 3, "A b c d e f g h a b c d e f g h",
    "x " * 200_000, "y" * 600_000, "a b c d e f g a b c d e f g a"])
def test_counts_match_a_plain_statement_of_the_rules(text):
    other = "w1 w2 w3 w4 w5 w6 w7 w8 w9"
    assert counts_of([other, text, other]).tolist() == [list(plain_counts(t)) for t in (other, text, other)]


def prose(rng: random.Random, mark: str = "", words: int = 150) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) + mark for _ in range(words))


def test_planted_outliers_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    # One source holds most rows, one few; a source that always writes marks is no outlier to itself.
    rows = [(i, "en", "large" if i % 10 else None, prose(rng), "x") for i in range(400)]
    rows += [(i, "en", "marks", prose(rng, "#"), "x") for i in range(400, 900)]
    planted = [(900 + i, "en", "large", prose(rng, "###"), "x") for i in range(20)]
    short = [(1000, "en", "large", "too short", "x"), (1001, None, None, None, "x")]
    docs = spark.createDataFrame(rows + planted + short + rows[:1], "doc_id long, lang string, source string, text string, kept string")
    judged = judged_by_length(docs).collect()
    assert len(judged) == len(rows) + len(planted) + len(short) + 1
    assert {r.doc_id for r in judged if r.base_failed} == {1000, 1001}
    assert not any(r.kept for r in judged if r.doc_id >= 900)
    assert np.mean([r.kept for r in judged if r.doc_id < 900]) > 0.99


def test_tables_without_documents_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "en", "a", "short")], "doc_id long, lang string, source string, text string")
    assert judged_by_length(docs.where("false")).count() == 0
    assert [(r.base_failed, r.kept) for r in judged_by_length(docs).collect()] == [(True, False)]
    assert set(COUNTS) < set(with_counts(docs).columns)


def test_quantiles_of_squared_lengths():
    # Tabled quantiles of the chi-squared distribution.
    assert chi_squared(0.95, 4) == pytest.approx(9.488, rel=0.01)
    assert chi_squared(0.999, 4) == pytest.approx(18.467, rel=0.02)
