"""Queries that run each operator on a full table in a data directory, returning counts and checksums for auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import WORD, find_contamination
from millrace.llm.documents import select_texts
from millrace.llm.jaccard_join import count_shingles, find_near_duplicates
from millrace.llm.language_id import fit_language_filters, identify_languages
from millrace.llm.line_dedup import find_repeated_runs
from millrace.llm.line_frequency import evaluate_quality
from millrace.llm.packing import tokenize_into_pieces, pack_pieces
from millrace.llm.parity_sketches import Similarity
from millrace.llm.sharding import assign_shards
from millrace.llm.spans import total_span_length, remove_lines
from millrace.llm.substring_dedup import find_repeated_bytes
from millrace.llm.token_files import read_token_files, write_token_files
from millrace.llm.url_rules import RULES_SCHEMA
from millrace.llm.url_templates import classify_urls, label_by_content
from millrace.plans.lineage import unique_scratch_path
from millrace.plans.shaping import spread
from millrace.sources.datasets import literal_table, load_table

__all__ = [
    "benchmark_overlap",
    "language_predictions",
    "near_duplicate_groups",
    "quality_verdicts",
    "repeated_line_runs",
    "repeated_substrings",
    "sequence_layout",
    "shard_assignments",
    "token_file_index",
    "url_verdicts",
]

CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `documents` table, repartitioning it across all cores if it is too small to be split on read."""
    return spread(load_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = unique_scratch_path(spark, "tokens")
    write_token_files(load_table(spark, data_dir, "documents"), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate lines and `kept` flag, using `source` as the host."""
    return evaluate_quality(load_documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts (50-byte minimum match) and a checksum of the remaining text."""
    return find_repeated_bytes(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each document's text and removal counts."""
    docs = load_documents(spark, data_dir)
    spans = F.coalesce("spans", F.array())
    return (
        select_texts(docs)
        .join(find_repeated_runs(docs), "doc_id", "left")
        .select(
            "doc_id",
            F.when(F.col("text") == "", 0)
            .otherwise(F.size(F.split("text", "\n")))
            .cast("bigint")
            .alias("n_lines"),
            total_span_length(spans).alias("n_removed"),
            F.size(spans).cast("bigint").alias("n_runs"),
            F.zeroifnull("longest_run").cast("bigint").alias("longest_run"),
            remove_lines(F.col("text"), spans).alias("text"),
        )
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign documents to shards balanced by row count. Changing the shard count reassigns all rows."""
    docs = load_table(spark, data_dir, "documents")
    checksums = select_texts(docs).selectExpr(
        "doc_id", "octet_length(text) + 1L AS size", "crc32(text) AS text_crc32"
    )
    assignments = checksums.withColumn("law", F.lit("rows")).join(
        assign_shards(docs, shards), "doc_id"
    )
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and checksum the IDs of the matching items."""
    docs = load_documents(spark, data_dir)
    word_counts = select_texts(docs).select(
        "doc_id", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words")
    )
    item_ids = F.coalesce("item_ids", F.array())
    return word_counts.join(
        find_contamination(docs, load_table(spark, data_dir, "benchmark")),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        F.isnotnull("n_hit").alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a 90% Jaccard threshold."""
    docs = load_documents(spark, data_dir)
    similarity = Similarity(shingle_words=3, percent=90)
    clustered = count_shingles(docs, similarity).join(
        find_near_duplicates(docs, similarity), "doc_id", "left"
    )
    return clustered.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token IDs."""
    pieces = tokenize_into_pieces(load_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict every document's language and flag the held-out third."""
    docs = load_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `CRAWL_RULES`, falling back to templates learned from page content."""
    pages = label_by_content(spread(load_table(spark, data_dir, "pages")))
    return classify_urls(pages, literal_table(spark, CRAWL_RULES, RULES_SCHEMA))
