"""Preparation of language-model training data: cleaning, deduplication, formatting, tokens, packing and search.

Nothing outside this package imports it.
"""
