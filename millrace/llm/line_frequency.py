"""Quality rules based on cross-document line frequency: remove per-host boilerplate and drop documents dominated by it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import rewrite_texts, select_texts
from millrace.llm.spans import remove_lines
from millrace.llm.text_measures import measure_texts
from millrace.plans.lineage import Store, scratch_tables, stored
from millrace.plans.shaping import with_column_computed_once


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents with too little other content.

    A line is boilerplate on a host if it appears in more than `max_documents` of the host's documents. To cover small
    hosts, it also qualifies if it appears in more than `max_share` of them and in at least `min_documents`. A document
    is rejected if less than `min_left_share` of its characters are in non-boilerplate lines.
    """

    max_documents: int = 10
    max_share: float = 0.1
    min_documents: int = 3
    min_left_share: float = 0.5


def normalize_line(line: Column) -> Column:
    """Lowercase the line, collapse whitespace and replace numbers with 0, so lines that differ only by date match."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"\s{2,}|[\x09-\x0D]", " "
        )
    )


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return one row per document with the `measure_texts` columns plus `kept`, `left_share` and `removed_lines`.

    A document is kept unless it fails the base rule or has too much boilerplate. `removed_lines` holds the zero-based
    indices of its boilerplate lines. Exact duplicates count once, so a widely copied article is left to deduplication
    instead of being mistaken for boilerplate. Documents with a null host are grouped as one host. Blank lines are
    never removed, and null or empty texts are rejected. See `documents` for how IDs, extra columns and empty tables
    are handled. Text is never shuffled.
    """
    texts = select_texts(docs, host=host_col)
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_hash_lines(texts))
        boilerplate_lines = lines.join(
            store(_find_boilerplate(lines, limits, store)),
            ["host", "line_hash"],
            "left_semi",
        )
        removal_stats = boilerplate_lines.groupBy("doc_id").agg(
            F.sum("chars").alias("lost"),
            F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
        )
        removal_stats = removal_stats.join(
            lines.groupBy("doc_id").agg(F.sum("chars").alias("total")), "doc_id"
        )
        removal_stats = stored(
            removal_stats.selectExpr(
                "doc_id", "(total - lost) / total AS left_share", "removed_lines"
            )
        )
    metrics = measure_texts(texts)
    retained_ratio = F.coalesce("left_share", F.lit(1.0))
    return metrics.join(removal_stats, "doc_id", "left").select(
        *metrics.columns,
        (~F.col("base_failed") & (retained_ratio >= limits.min_left_share)).alias(
            "kept"
        ),
        retained_ratio.alias("left_share"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with boilerplate lines removed and all columns preserved."""
    spans = F.transform(
        "removed_lines",
        lambda line_no: F.struct(line_no.alias("start"), (line_no + 1).alias("stop")),
    )
    passing_docs = (
        evaluate_quality(docs, host_col, limits)
        .filter("kept")
        .select("doc_id", "removed_lines")
    )
    return rewrite_texts(
        docs, passing_docs, lambda text: remove_lines(text, spans), "inner"
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    hashed_texts = texts.withColumns(
        {"host": F.xxhash64("host"), "version": F.xxhash64("text")}
    )
    lines = hashed_texts.select(
        "doc_id",
        "host",
        "version",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    lines = with_column_computed_once(
        lines, "line", normalize_line(F.col("line"))
    ).filter("line != ''")
    return lines.withColumns(
        {"line_hash": F.xxhash64("line"), "chars": F.length("line")}
    ).drop("line")


def _find_boilerplate(
    lines: DataFrame, limits: BoilerplateThresholds, store: Store
) -> DataFrame:
    doc_freq = F.col("holders")
    host_counts = store(
        lines.groupBy("host").agg(F.count_distinct("version").alias("documents"))
    )
    line_counts = lines.groupBy("host", "line_hash").agg(
        F.count_distinct("version").alias("holders")
    )
    line_counts = line_counts.filter(
        doc_freq >= min(limits.min_documents, limits.max_documents + 1)
    ).join(host_counts, "host")
    is_frequent = (doc_freq > limits.max_documents) | (
        doc_freq > limits.max_share * F.col("documents")
    )
    return line_counts.filter(is_frequent).select("host", "line_hash")
