"""Millrace: batch, streaming and machine-learning data jobs on PySpark."""

__version__ = "0.1.0"
