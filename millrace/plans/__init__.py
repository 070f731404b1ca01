"""Helpers that tune a query plan without changing its result: lineage truncation, parallelism and broadcast hints."""
