"""DataFrame operators: batches, cleaning, words, sentiment, labels, reports,
topic bookkeeping, profiles and approximate summaries."""
