"""Corpus preparation for language-model training: filtering, deduplication, scoring, search and encoding of texts."""
