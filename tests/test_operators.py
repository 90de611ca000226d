"""Small operators: index columns, incomplete rows, dedupe, unions, means and label maps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newslens.operators.cleaning import combine, dedupe, dedupe_within, drop_incomplete, drop_index_columns
from newslens.operators.labels import label_map
from newslens.operators.reports import mean_sentiment


def test_drop_index_columns_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, "x", "d")], "`Unnamed: 0` int, `Unnamed: 0.1` int, id string, Dataset string")
    assert drop_index_columns(df).columns == ["id", "Dataset"]


def test_drop_incomplete_keeps_empty_strings(spark):
    df = spark.createDataFrame([("",), (None,)], "s string")
    assert [r["s"] for r in drop_incomplete(df).collect()] == [""]


def test_dedupe_within_keeps_copies_in_other_batches(spark):
    rows = [(1, "a", 3), (1, "a", 1), (2, "a", 5), (1, "b", 2)]
    df = spark.createDataFrame(rows, "batch_id int, text string, line_no int")
    got = sorted(map(tuple, dedupe_within(df, "batch_id", ["text"], order="line_no").collect()))
    assert got == [(1, "a", 1), (1, "b", 2), (2, "a", 5)]
    assert dedupe(df.select("text")).count() == 2


def test_combine_keeps_repeats(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert combine([df, df.select("b", "a")]).count() == 2
    with pytest.raises(ValueError):
        combine([])


def test_mean_sentiment_of_nothing_is_unavailable(spark):
    empty = spark.createDataFrame([], "sentiment_score double")
    row = mean_sentiment(empty).first()
    assert row["n_rows"] == 0 and row["mean_score"] is None and row["verdict"] == "unavailable"
    df = spark.createDataFrame([(1, 0.0), (1, 0.8), (2, None)], "b int, sentiment_score double")
    got = {r["b"]: (r["n_rows"], r["mean_score"], r["verdict"]) for r in mean_sentiment(df, "b").collect()}
    assert got == {1: (2, 0.4, "moderately positive"), 2: (1, None, "unavailable")}


def test_label_map_rejects_repeats(spark):
    df = spark.createDataFrame([([0.1, 0.9],), (None,)], "s array<double>")
    got = [r["m"] for r in df.select(label_map(["joy", "fear"], "s").alias("m")).collect()]
    assert got == [{"joy": 0.1, "fear": 0.9}, None]
    with pytest.raises(ValueError):
        label_map(["joy", "joy"], F.col("s"))
