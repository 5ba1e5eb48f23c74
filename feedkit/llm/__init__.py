"""Operators for preparing language-model training data: scoring, deduplication and tokenisation."""
