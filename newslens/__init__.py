"""newslens: Spark-native batch and streaming analytics for news articles.

Articles arrive as a CSV, travel through a message topic, land as numbered
JSON-lines batch files, get cleaned, tokenised, counted, scored for sentiment
against a lexicon table and labelled by a caller-supplied zero-shot model.
Every step is a DataFrame operator; jobs in ``newslens.plans`` compose them.
"""

__all__ = ["session"]
