"""Text-corpus operators: scoring, filtering, deduplication, extraction,
search and formatting of training data for language models."""
