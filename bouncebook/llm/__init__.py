"""Corpus preparation for language-model training: scoring, filtering, deduplication and mixing."""
