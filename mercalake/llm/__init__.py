"""Preparation of text corpora for language models: shuffle, score, deduplicate, filter, encode."""
