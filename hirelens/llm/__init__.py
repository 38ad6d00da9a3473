"""Operators for preparing language-model training text: tokens, duplicates, quality, shards."""
