"""Readers and writers for Parquet inputs, text files, catalog tables, wide-column cells and databases."""
