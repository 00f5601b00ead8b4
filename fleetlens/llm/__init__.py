"""Preparation of text corpora for language models: deduplication, filtering, mixing, encoding."""
