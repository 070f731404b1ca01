"""End-to-end jobs, with one package per domain.

Each package exports functions that take `(spark, data_dir)`, read input tables from that directory and return a result.
Jobs that write output also take a `Workspace` as `out`, defaulting to a new one. The underlying modules expose the same
logic for any DataFrame, directory or stream. Each package's `sql` module contains independent DuckDB reference queries
that the tests use to verify the results.
"""
