"""Operators for building training text: language, toxicity, extraction, deduplication, tokens."""
