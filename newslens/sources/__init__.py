"""Readers and writers: Parquet tables, landed JSON-lines batches, the article
CSV, topic messages, and the JSON-lines / CSV sinks the jobs write."""
