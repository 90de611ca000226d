"""Text normalisation, tokens, stop words, verdicts and score parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from newslens.functions.scores import parse_score
from newslens.functions.text import (lower_then_strip, remove_stop_words, strip_then_lower, tokenize_keep_empty,
                                     collection_key)
from newslens.functions.verdicts import verdict, verdict_sentence


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_normalisation_orders(spark):
    assert _one(spark, strip_then_lower(F.col("s")), "Café – it's U.S.-led") == "caf  its usled"
    assert _one(spark, lower_then_strip(F.col("s")), "Café – it's U.S.-led") == "caf  its usled"
    assert _one(spark, strip_then_lower(F.col("s")), "İx") == "x"
    assert _one(spark, lower_then_strip(F.col("s")), "İx") == "ix"
    assert _one(spark, lower_then_strip(F.col("s")), "K") == "k"
    assert _one(spark, strip_then_lower(F.col("s")), "K") == ""
    assert _one(spark, strip_then_lower(F.col("s")), None) is None


def test_tokenize_keeps_inner_empty_tokens(spark):
    cases = {"A  b ": ["a", "", "b"], " a": ["", "a"], "": [""], " ": [], None: None}
    for text, expected in cases.items():
        assert _one(spark, tokenize_keep_empty(strip_then_lower(F.col("s"))), text) == expected


def test_stop_words_ignore_case_and_keep_order(spark):
    extras = ["example", "another", "cnn", "", "-", "--", "–", "(cnn)", "the"]
    tokens = ["the", "dont", "CNN", "", "vote", "vote"]
    got = _one(spark, remove_stop_words(F.col("s"), extras), tokens, "s array<string>")
    assert got == ["dont", "vote", "vote"]


def test_verdicts(spark):
    df = spark.createDataFrame([(None,), (0.0,), (-0.5,), (0.5,), (-0.51,), (0.51,)], "m double")
    got = [r["v"] for r in df.select(verdict("m").alias("v")).collect()]
    assert got == ["unavailable", "neutral", "moderately negative", "moderately positive",
                   "strongly negative", "strongly positive"]
    sentence = df.select(verdict_sentence(verdict("m"), F.col("m")).alias("s")).collect()
    assert "0.51" in sentence[5]["s"] and "strongly positive" in sentence[5]["s"]
    assert _one(spark, verdict_sentence(F.lit("x"), F.col("m")), 0.125, "m double").endswith("0.12.")


def test_parse_score(spark):
    cases = {"0.4404": 0.4404, " -0.0777 ": -0.0777, "0.44040000438690186": 0.44040000438690186,
             "NaN": None, "n/a": None, "": None, None: None, "1e-3": 0.001, "+.5": 0.5}
    for text, expected in cases.items():
        assert _one(spark, parse_score(F.col("s")), text) == expected


def test_collection_key(spark):
    assert _one(spark, collection_key(F.col("s")), " WIRE_Central \t") == "wire_central"
    assert _one(spark, collection_key(F.col("s")), None) is None
