"""Physical plans: JVM-only jobs, size-checked broadcasts and input spreading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newslens.operators.joins import broadcast_if_small, spread
from newslens.plans import articles as A
from newslens.plans import feed as FD
from newslens.plans import landed as L
from newslens.plans import scores as S

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_JOBS = [L.read_batch_records, L.batch_status, L.score_sentiment_records, L.content_sentiment, L.batch_tone,
            L.word_frequency, L.top_words_per_batch, L.article_tokens, L.lexicon_coverage, L.cross_batch_duplicates,
            A.sentiment_by_dataset, A.null_profile, A.duplicate_rate_by_dataset, A.republished_articles,
            A.ingest_csv_to_topic, S.sentiment_report, S.score_audit, S.approx_score_quantiles,
            FD.ingest_counts, FD.late_messages, FD.consumer_lag, FD.replayed_messages]


@pytest.mark.parametrize("job", JVM_JOBS, ids=lambda f: f.__name__)
def test_jobs_stay_in_the_jvm(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = S.sentiment_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<batch_no:bigint,sentiment_score:string>" in plan
    plan = FD.partition_offset_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_broadcast_only_under_the_size_limit(spark):
    big = spark.range(100_000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = big.join(broadcast_if_small(small, limit_bytes=1 << 20), "k")
        assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
        joined = big.join(broadcast_if_small(small, limit_bytes=8), "k")
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_when_splits_are_few(spark):
    many = spark.range(0, 1000, numPartitions=32)
    assert spread(many) is many
    few = spark.range(0, 1000, numPartitions=1).select(F.col("id"))
    assert spread(few, min_partitions=4).rdd.getNumPartitions() == 4
    medium = spark.range(0, 1000, numPartitions=600)
    assert spread(medium, min_partitions=4000) is medium
