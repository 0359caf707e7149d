"""Corpus preparation for language model training: filtering, scanning, deduplication, mixing and tokenization."""
