"""Column expressions: text normalisation, tokens, verdicts and score parsing."""
