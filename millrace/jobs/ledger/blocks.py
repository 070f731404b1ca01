"""Per-block totals of a public ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.nested import array_length, array_sum
from millrace.sources.datasets import load_table

SATOSHIS_PER_COIN = 100_000_000


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, totals and largest output of each block.

    The input and output arrays are aggregated within each row, as exploding both would produce their Cartesian product.
    """
    amounts = F.col("outputs.output_satoshis")
    transactions = load_table(spark, data_dir, "coin_transactions").select(
        "transaction_id",
        "block_id",
        "block_millis",
        array_length("inputs").alias("num_inputs"),
        array_length("outputs").alias("num_outputs"),
        F.array_max("inputs.input_sequence_number").alias("max_seq_number"),
        array_sum(amounts, "bigint").alias("satoshis"),
        F.array_max(amounts).alias("largest"),
        (F.array_position(amounts, F.array_max(amounts)) - 1)
        .cast("int")
        .alias("largest_offset"),
    )
    sort_key = F.when(
        F.isnotnull("largest"), F.struct(-F.col("largest"), "transaction_id")
    )
    blocks = transactions.distinct().groupBy("block_id")
    return blocks.agg(
        F.timestamp_millis(F.min("block_millis")).alias("block_time"),
        F.count("*").alias("num_transactions"),
        F.sum("num_inputs").alias("num_inputs"),
        F.sum("num_outputs").alias("num_outputs"),
        F.max("max_seq_number").alias("max_seq_number"),
        F.sum("satoshis").alias("total_satoshis"),
        F.min_by("transaction_id", sort_key).alias("top_transaction_id"),
        F.min_by("largest_offset", sort_key).alias("top_output_offset"),
        (F.max("largest") / SATOSHIS_PER_COIN).alias("top_coins"),
    )
