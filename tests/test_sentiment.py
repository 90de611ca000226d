"""The compound sentiment score: worked phrases, the rule set row by row, and the plan."""

from __future__ import annotations

import pandas as pd

from brute import compound, lexicon_dict, parse_record
from newslens.operators.sentiment import score_sentiment
from newslens.plans import landed as L

# An invented test lexicon (not a published one): valences, two boosters, three negators.
TEST_LEXICON = [
    ("good", 2.0, None, False), ("great", 3.0, None, False), ("win", 2.5, None, False),
    ("hope", 1.5, None, False), ("bad", -2.5, None, False), ("disaster", -3.0, None, False),
    ("fear", -2.0, None, False), ("loss", -1.5, None, False), ("worthless", -2.0, None, False),
    ("very", None, 0.293, False), ("slightly", None, -0.293, False),
    ("not", None, None, True), ("never", None, None, True), ("isnt", None, None, True),
]

PHRASES = {
    "Some hope.": 0.3612, "Fear and loss.": -0.6705, "GOOD news!!!": 0.4588, "Very good.": 0.5095,
    "Slightly bad.": -0.4951, "A very bad disaster!": -0.8431, "Not good.": -0.3570,
    "Not very bad.": 0.4708, "A loss, but a great win.": 0.8885, "(CNN) -- Another example.": 0.0,
    None: 0.0, "": 0.0, "?!": 0.0,
}


def test_worked_phrases(spark):
    lexicon = spark.createDataFrame(TEST_LEXICON, "word string, valence double, boost double, negates boolean")
    texts = spark.createDataFrame(list(enumerate(PHRASES)), "k int, summary string")
    got = {r["k"]: r["sentiment_score"] for r in score_sentiment(texts, ["k"], "summary", lexicon).collect()}
    assert got == dict(enumerate(PHRASES.values()))


def test_scores_follow_the_rules_on_odd_rows(spark, odd):
    lines = pd.read_parquet(f"{odd}/batch_lines.parquet")
    lex = lexicon_dict(pd.read_parquet(f"{odd}/lexicon.parquet"))
    expected = {}
    for r in lines.itertuples():
        rec = parse_record(r.line)
        if rec in ("blank", None):
            continue
        n = int(r.file_name.split("_")[-1].split(".")[0])
        expected[(n, r.line_no)] = (compound(rec.get("Summary"), lex), compound(rec.get("Content"), lex))
    got = {(r["batch_id"], r["line_no"]): (r["summary_score"], r["content_score"])
           for r in L.content_sentiment(spark, odd).collect()}
    assert got == expected
    single = {(r["batch_id"], r["line_no"]): r["sentiment_score"] for r in L.score_sentiment_records(spark, odd).collect()}
    assert single == {k: v[0] for k, v in expected.items()}


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    one = L.score_sentiment_records(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        other = L.score_sentiment_records(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(one) == sorted(other)
    assert all(-1.0 <= r["sentiment_score"] <= 1.0 for r in one)


def test_plan_is_jvm_only_with_a_broadcast_lexicon(spark, sf001):
    df = L.score_sentiment_records(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
