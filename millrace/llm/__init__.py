"""Operators that turn a text corpus into training data: filtering, deduplication, sharding, tokenization and packing.

Nothing else in the library depends on this package. See `documents` for the input contract shared by all operators.
"""
