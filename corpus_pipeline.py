"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All stages except the last
preserve the input columns. Every stage drops rows with a null `doc_id`, treats rows with the same `doc_id` as one
document, processes text without truncation, tolerates extra columns, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import decontaminate
from millrace.llm.documents import WORD_CHARACTER_PATTERN
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.line_dedup import remove_repeated_runs
from millrace.llm.line_frequency import apply_quality_rules
from millrace.llm.packing import tokenize_into_pieces, pack_pieces
from millrace.plans.lineage import unique_scratch_path, stored
from millrace.plans.shaping import spread
from millrace.sources.datasets import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, empty, short, repetitive or boilerplate-heavy documents."""
    return apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, then drop documents with no words."""
    return remove_repeated_runs(docs).filter(
        F.col("text").rlike(WORD_CHARACTER_PATTERN)
    )


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a Jaccard threshold of 0.8 on five-word shingles, keeping the lowest ID per cluster.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item or contain a shorter item in full."""
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token IDs and packed position, for use by `assemble_sequences`.

    Null text is encoded as a single end token.
    """
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage writes Parquet to `<folder>/<stage name>` for the next stage to read. `folder` must be a new directory.
    """
    folder = folder or unique_scratch_path(spark, "pipeline")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, spread(docs), sf_dir), f"{folder}/{name}")
    return docs
