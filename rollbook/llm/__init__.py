"""Prepare training data from a text corpus: filtering, deduplication, tokenization, packing, search.

Nothing else in the library depends on this package.
"""
