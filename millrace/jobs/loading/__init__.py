"""Data ingestion and maintenance: file loads, databases, purges and health checks."""
