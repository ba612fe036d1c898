"""Preparation of text corpora for language-model training: deduplication, filtering, mixing and tokens."""
