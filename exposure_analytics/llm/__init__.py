"""Preparation of language-model training data: cleaning, deduplication,
scoring, formatting and mixing of document tables."""
