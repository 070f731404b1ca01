"""Word counts, token sequences and word embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import extract_ascii_words, tokenize_sentence, words
from millrace.ml.spectral import compute_spectral_embedding
from millrace.operators.features import fit_vocabulary
from millrace.operators.text import count_cooccurrences, count_tokens, encode_sequences
from millrace.plans.lineage import checkpoint, scratch_tables, stored
from millrace.plans.shaping import spread
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace


def load_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Load the rows of a table whose `text` is not null."""
    return spread(load_table(spark, data_dir, table).filter("text IS NOT NULL"))


def train_word_embeddings(
    texts: DataFrame, vector_size: int, window_size: int, iterations: int = 4
) -> DataFrame:
    """Return the `occurrences` and `embedding` of each `word`. Words with similar contexts get similar embeddings.

    The embeddings are computed from log co-occurrence counts of words at most `window_size` positions apart. Counts and
    vectors both stay distributed, whereas MLlib's Word2Vec would replicate the whole vocabulary on every executor. A
    word with no co-occurrences falls back to a small vector derived from its hash.
    """
    word_counts = stored(
        count_tokens(texts, extract_ascii_words("text"), "word")
    ).withColumn("token", F.xxhash64("word"))
    cooccurrences = count_cooccurrences(
        texts,
        F.transform(extract_ascii_words("text"), lambda word: F.xxhash64(word)),
        window_size,
        word_counts,
    )
    with scratch_tables(texts.sparkSession) as materialize:
        context_weights = materialize(
            cooccurrences.selectExpr("token", "neighbour", "log1p(together) AS weight")
        )
        vectors = compute_spectral_embedding(
            context_weights, "token", "neighbour", "weight", vector_size, iterations
        )
    fallback_expr = f"transform(sequence(1, {vector_size}), i -> (pmod(xxhash64(word, i), 2000) - 999.5D) / 1e6)"
    return word_counts.join(vectors, "token", "left").selectExpr(
        "word",
        "occurrences",
        f"IF(exists(vector, x -> abs(x) > 1e-9), vector, {fallback_expr}) AS embedding",
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return count_tokens(load_texts(spark, data_dir), words("text"), "word")


def word_embeddings(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    vector_size: int = 10,
    window_size: int = 2,
    iterations: int = 4,
) -> DataFrame:
    """Train and export a low-dimensional embedding for each word in the documents."""
    output_dir = (out or Workspace.fresh(spark)).folder("word_embeddings")
    export(
        train_word_embeddings(
            load_texts(spark, data_dir), vector_size, window_size, iterations
        ),
        output_dir,
        "parquet",
    )
    return spark.read.parquet(output_dir)


def encode_token_sequences(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    min_length: int = 64,
) -> DataFrame:
    """Store a vocabulary of the conversations, and encode each turn as padded token ids for `decode_sequences`."""
    out = out or Workspace.fresh(spark)
    texts = load_texts(spark, data_dir, "conversations")
    turns = checkpoint(
        texts.select("conv_id", "turn", tokenize_sentence("text").alias("tokens"))
    )
    vocabulary = replace_table(
        fit_vocabulary(turns, F.explode("tokens"), first=1),
        out.table("token_vocabulary"),
    )
    return encode_sequences(
        turns, "tokens", vocabulary, "token_ids", min_length
    ).selectExpr(
        "conv_id",
        "turn",
        "array_join(tokens, ' ') AS normalized",
        "size(tokens) AS n_tokens",
        "token_ids",
    )
