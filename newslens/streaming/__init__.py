"""Structured Streaming jobs over the article topic: landing, quarantine,
running counts, windowed sentiment and cross-time deduplication."""
