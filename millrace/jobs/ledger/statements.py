"""Per-address statements of spends and receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.aggregates import cogroup
from millrace.sources.datasets import load_table


def address_statements(
    spark: SparkSession, data_dir: str, page_size: int = 0
) -> DataFrame:
    """Return each address's outgoing transactions, incoming transactions and amounts received, oldest first.

    If `page_size` is set, the arrays are paginated across rows numbered by `page`, to support histories of any size.
    """
    ledger = load_table(spark, data_dir, "coin_transactions").dropDuplicates(
        ["transaction_id"]
    )

    def explode_entries(side: str, *extra_fields: str) -> DataFrame:
        exploded = ledger.select(
            "block_millis",
            "transaction_id",
            F.posexplode(f"{side}s").alias("position", "entry"),
        )
        entries = exploded.selectExpr(
            f"entry.{side}_pubkey_base58 AS address", "* EXCEPT (entry)", *extra_fields
        )
        return entries.filter("address IS NOT NULL")

    entries_by_side = {
        "spends": explode_entries("input"),
        "receipts": explode_entries("output", "entry.output_satoshis"),
    }
    return cogroup(["address"], entries_by_side, page_size).selectExpr(
        "* EXCEPT (spends, receipts)",
        "spends.transaction_id AS spent_in",
        "receipts.transaction_id AS received_in",
        "receipts.output_satoshis AS received_satoshis",
    )
