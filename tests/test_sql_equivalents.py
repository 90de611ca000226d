"""Jobs against SQL statements of the same results, run in DuckDB on the regular and the odd tables."""

from __future__ import annotations

import pytest

from sql_check import compare, duckdb_rows, spark_rows
from newslens.plans import articles as A
from newslens.plans import feed as FD
from newslens.plans import keywords as K
from newslens.plans import labels as LB
from newslens.plans import landed as L
from newslens.plans import scores as S
from newslens.plans import streams as ST

PAIRS = {
    "dedupe_articles": (A.dedupe_articles, A.DISTINCT_ARTICLES_SQL),
    "clean_source_articles": (A.clean_source_articles, A.CLEAN_SOURCE_ARTICLES_SQL),
    "republished_articles": (A.republished_articles, A.REPUBLISHED_ARTICLES_SQL),
    "id_conflicts": (A.id_conflicts, A.ID_CONFLICTS_SQL),
    "null_profile": (A.null_profile, A.NULL_PROFILE_SQL),
    "duplicate_rate_by_dataset": (A.duplicate_rate_by_dataset, A.DUPLICATE_RATE_BY_DATASET_SQL),
    "dataset_name_variants": (A.dataset_name_variants, A.DATASET_NAME_VARIANTS_SQL),
    "text_length_stats": (A.text_length_stats, A.TEXT_LENGTH_STATS_SQL),
    "replayed_messages": (FD.replayed_messages, FD.REPLAYED_MESSAGES_SQL),
    "partition_offset_summary": (FD.partition_offset_summary, FD.PARTITION_OFFSET_SUMMARY_SQL),
    "late_messages": (FD.late_messages, FD.LATE_MESSAGES_SQL),
    "consumer_lag": (FD.consumer_lag, FD.CONSUMER_LAG_SQL),
    "commit_history_check": (FD.commit_history_check, FD.COMMIT_HISTORY_CHECK_SQL),
    "ingest_counts": (FD.ingest_counts, FD.INGEST_COUNTS_SQL),
    "read_batch_records": (L.read_batch_records, L.READ_BATCH_RECORDS_SQL),
    "quarantine_corrupt_lines": (L.quarantine_corrupt_lines, L.QUARANTINE_CORRUPT_LINES_SQL),
    "batch_status": (L.batch_status, L.BATCH_STATUS_SQL),
    "manifest_size_check": (L.manifest_size_check, L.MANIFEST_SIZE_CHECK_SQL),
    "nan_token_audit": (L.nan_token_audit, L.NAN_TOKEN_AUDIT_SQL),
    "clean_landed_batches": (L.clean_landed_batches, L.CLEAN_LANDED_BATCHES_SQL),
    "cleaning_row_counts": (L.cleaning_row_counts, L.CLEANING_ROW_COUNTS_SQL),
    "cross_batch_duplicates": (L.cross_batch_duplicates, L.CROSS_BATCH_DUPLICATES_SQL),
    "word_frequency": (L.word_frequency, L.WORD_FREQUENCY_SQL),
    "summary_word_frequency": (L.summary_word_frequency, L.SUMMARY_WORD_FREQUENCY_SQL),
    "top_words": (L.top_words, L.TOP_WORDS_SQL),
    "top_words_per_batch": (L.top_words_per_batch, L.TOP_WORDS_PER_BATCH_SQL),
    "lexicon_hits": (L.lexicon_hits, L.LEXICON_HITS_SQL),
    "lexicon_coverage": (L.lexicon_coverage, L.LEXICON_COVERAGE_SQL),
    "score_histogram": (S.score_histogram, S.SCORE_HISTOGRAM_SQL),
    "score_sentiment": (L.score_sentiment_records, L.SCORE_SENTIMENT_SQL),
    "score_batches": (L.score_batches, L.SCORE_BATCHES_SQL),
    "export_combined_scores": (L.export_combined_scores, L.EXPORT_COMBINED_SCORES_SQL),
    "most_extreme_articles": (L.most_extreme_articles, L.MOST_EXTREME_ARTICLES_SQL),
    "verdict_distribution": (L.verdict_distribution, L.VERDICT_DISTRIBUTION_SQL),
    "content_sentiment": (L.content_sentiment, L.CONTENT_SENTIMENT_SQL),
    "clean_then_score": (L.clean_then_score, L.CLEAN_THEN_SCORE_SQL),
    "word_frequency_by_dataset": (A.word_frequency_by_dataset, A.WORD_FREQUENCY_BY_DATASET_SQL),
    "batch_tone": (L.batch_tone, L.BATCH_TONE_SQL),
    "batch_tone_trend": (L.batch_tone_trend, L.BATCH_TONE_TREND_SQL),
    "sentiment_by_dataset": (A.sentiment_by_dataset, A.SENTIMENT_BY_DATASET_SQL),
    "daily_sentiment": (S.daily_sentiment, S.DAILY_SENTIMENT_SQL),
    "score_audit": (S.score_audit, S.SCORE_AUDIT_SQL),
    "normalised_summaries": (A.normalised_summaries, A.NORMALISED_SUMMARIES_SQL),
    "stream_corrupt_messages": (ST.stream_corrupt_messages, ST.STREAM_CORRUPT_MESSAGES_SQL),
    "messages_per_hour": (ST.messages_per_hour, ST.MESSAGES_PER_HOUR_SQL),
    "streaming_dataset_counts": (ST.streaming_dataset_counts, ST.STREAMING_DATASET_COUNTS_SQL),
    "streaming_word_counts": (ST.streaming_word_counts, ST.STREAMING_WORD_COUNTS_SQL),
    "stream_score_messages": (ST.stream_score_messages, ST.STREAM_SCORE_MESSAGES_SQL),
    "landing_file_sizes": (L.landing_file_sizes, L.LANDING_FILE_SIZES_SQL),
    "subscription_start_offsets": (FD.subscription_start_offsets, FD.SUBSCRIPTION_START_OFFSETS_SQL),
    "article_search": (K.article_search, K.ARTICLE_SEARCH_SQL),
    "article_keywords": (K.article_keywords, K.ARTICLE_KEYWORDS_SQL),
    "trending_words": (K.trending_words, K.TRENDING_WORDS_SQL),
    "cue_topic_sentiment": (LB.cue_topic_sentiment, LB.CUE_TOPIC_SENTIMENT_SQL),
    "stream_dedupe_payloads": (ST.stream_dedupe_payloads, ST.STREAM_DEDUPE_PAYLOADS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_its_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = PAIRS[name]
    assert compare(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir)) == []


def test_word_frequency_is_sorted(spark, sf001):
    rows = L.word_frequency(spark, sf001).collect()
    keys = [(-r["count"], r["word"]) for r in rows]
    assert keys == sorted(keys)
    assert all(r["word"].isascii() and r["word"].isalnum() and r["word"] == r["word"].lower() for r in rows)


def test_early_stop_list_counts(spark, sf001):
    from sql_check import compare, duckdb_rows, spark_rows
    sql = L.EARLY_STOP_LIST_WORD_FREQUENCY_SQL
    assert compare(spark_rows(L.early_stop_list_word_frequency(spark, sf001)), duckdb_rows(sql, sf001)) == []
