"""The input contract for document tables, and helpers for deduplicating and editing them.

A corpus is a table with an integer `doc_id` column and a `text` column. All operators follow the same rules:

- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the one whose text sorts last.
- Null text is treated as an empty string. Texts are never truncated.
- Other columns are ignored unless an operator explicitly uses them, so their names never cause collisions.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join

# Matches any text containing a word, defined as a run of characters other than ASCII whitespace.
WORD_CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`. Ids are checked first to avoid shuffling a table with no duplicates."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, **extra_columns: str) -> DataFrame:
    """Select each document's bigint `doc_id`, its `text` (empty if null), and `extra_columns` as `alias=column`."""
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        *[F.col(column).alias(name) for name, column in extra_columns.items()],
    )


def with_min_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Add `first_id`, the minimum `doc_id` per `key`. Uses an aggregation and a join to tolerate hot keys."""
    return lookup_join(
        df, df.groupBy(key).agg(F.min("doc_id").alias("first_id")), [key], how="inner"
    )


def compute_text_digests(texts: DataFrame) -> DataFrame:
    """Compute each document's `n_bytes` and SHA-256 `digest`, so duplicates can be found without shuffling text."""
    return texts.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
    )


def rewrite_texts(
    docs: DataFrame,
    edits: DataFrame,
    rewrite_fn: Callable[[Column], Column],
    how: str = "left",
) -> DataFrame:
    """Join `edits` on `doc_id` and replace each text with `rewrite_fn(text)`, leaving other columns unchanged."""
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    updated_row = F.col("row").withField("text", rewrite_fn(F.col("row.text")))
    return (
        rows.join(edits, "doc_id", how).select(updated_row.alias("row")).select("row.*")
    )
