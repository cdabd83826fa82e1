"""Corpus preparation for language-model training: filters, deduplication, privacy, storage."""
