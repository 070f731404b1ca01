"""Trace money flows between addresses.

An edge links a transaction's input address to one of its outputs. The traversal goes from addresses to transactions
to addresses, so a transaction with m inputs and n outputs costs O(m + n). Edges are materialised only for visited
addresses. During a traversal the transactions stay cached and partitioned by id, so no iteration shuffles them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.graph import propagate_min_labels
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import top_k
from millrace.plans.lineage import cached, stored
from millrace.plans.shaping import before_expansion
from millrace.sources.datasets import literal_table, load_table

EDGE = ["block_millis", "input_key", "output_key", "satoshis"]
TILE_SIDE = 256


@dataclass(frozen=True)
class PaymentGraph:
    """Deduplicated transactions with their `payers` (input addresses) and `payments` (output address and `satoshis`)."""

    transactions: DataFrame

    @classmethod
    def of(cls, ledger: DataFrame, least_satoshis: int = 0) -> PaymentGraph:
        """Build the graph from a ledger scan, dropping null addresses and payments below `least_satoshis`."""
        payments_sql = f"""transform(
            filter(outputs, o -> o.output_pubkey_base58 IS NOT NULL AND o.output_satoshis >= {least_satoshis}),
            o -> named_struct('output_key', o.output_pubkey_base58, 'satoshis', o.output_satoshis))"""
        transactions = ledger.selectExpr(
            "transaction_id",
            "block_millis",
            "array_distinct(array_compact(inputs.input_pubkey_base58)) AS payers",
            f"array_distinct({payments_sql}) AS payments",
        )
        deduplicated = transactions.filter(
            "size(payers) > 0 AND size(payments) > 0"
        ).dropDuplicates(["transaction_id"])
        return cls(
            deduplicated.repartition(
                max(ledger.rdd.getNumPartitions(), 2), "transaction_id"
            )
        )

    @property
    def spends(self) -> DataFrame:
        """One row per transaction and input address (`node`)."""
        return self.transactions.select(
            "transaction_id", "block_millis", F.explode("payers").alias("node")
        )

    def starts(self, addresses: Sequence[str] | None, label: int) -> DataFrame:
        """Return `addresses` as labelled start nodes, or the payer of the largest payment if `addresses` is None."""
        if addresses is None:
            max_payments = self.transactions.selectExpr(
                "array_max(payments.satoshis) AS most", "array_min(payers) AS node"
            )
            nodes = top_k(max_payments, [F.desc("most"), "node"], 1)
        else:
            nodes = literal_table(
                self.transactions.sparkSession,
                [(node,) for node in addresses],
                "node string",
            )
        return nodes.select("node", F.lit(label).cast("bigint").alias("label"))

    def paid_by(self, spends: DataFrame) -> DataFrame:
        """Return the output addresses of labelled `spends`, each with its transaction's minimum label."""
        min_labels = spends.groupBy("transaction_id").agg(F.min("label").alias("label"))
        labelled_transactions = self.transactions.join(
            min_labels.hint("shuffle_hash"), "transaction_id"
        )
        return labelled_transactions.select(
            F.explode("payments.output_key").alias("node"), "label"
        )

    def edges(self, spends: DataFrame) -> DataFrame:
        """Return the distinct edges of labelled `spends`, tiling large transactions to explode them in parallel."""
        visited_payers = spends.groupBy("transaction_id").agg(
            F.expr("sort_array(collect_list((node, label))) AS reached")
        )
        tiles = self.transactions.join(
            visited_payers.hint("shuffle_hash"), "transaction_id"
        )
        for array_col in ("reached", "payments"):
            slices_sql = f"transform(sequence(1, size({array_col}), {TILE_SIDE}), first -> slice({array_col}, first, {TILE_SIDE}))"
            tiles = tiles.withColumn(array_col, F.explode(F.expr(slices_sql)))
        tiles = before_expansion(
            stored(tiles.select("block_millis", "reached", "payments"))
        )
        pairs = tiles.select("*", F.inline("reached")).select("*", F.inline("payments"))
        return (
            pairs.withColumnRenamed("node", "input_key")
            .select(*EDGE, "label")
            .distinct()
        )


def trace_coin_flows(
    spark: SparkSession,
    data_dir: str,
    addresses: Sequence[str] | None = None,
    depth: int = 2,
    least_satoshis: int = 0,
) -> DataFrame:
    """Return the payments within `depth` hops of the start addresses, regardless of payment time."""
    graph = PaymentGraph.of(
        load_table(spark, data_dir, "coin_transactions"), least_satoshis
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return graph.paid_by(graph.spends.join(frontier, "node")).selectExpr(
            "node", "label + 1 AS label"
        )

    with cached(graph.transactions, keep_partitioning=True):
        distances = propagate_min_labels(
            graph.starts(addresses, 0), expand_frontier, depth - 1
        ).filter(F.col("label") < depth)
        edges = graph.edges(lookup_join(graph.spends, distances, ["node"], how="inner"))
    return edges.selectExpr(*EDGE, "int(label + 1) AS hop")


def temporal_coin_flows(
    spark: SparkSession,
    data_dir: str,
    addresses: Sequence[str] | None = None,
    start: datetime = datetime(2022, 2, 10, tzinfo=UTC),
) -> DataFrame:
    """Aggregate, per address pair, the payments that funds held at `start` could have flowed through.

    Only payments made at or after an address's earliest arrival time are followed. A naive `start` is treated as UTC.
    """
    graph = PaymentGraph.of(load_table(spark, data_dir, "coin_transactions"))

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        later_spends = graph.spends.join(frontier, "node").filter(
            "block_millis >= label"
        )
        return graph.paid_by(later_spends.withColumn("label", F.col("block_millis")))

    start_millis = round(start.replace(tzinfo=start.tzinfo or UTC).timestamp() * 1000)
    with cached(graph.transactions, keep_partitioning=True):
        arrival_times = propagate_min_labels(
            graph.starts(addresses, start_millis), expand_frontier
        )
        edges = graph.edges(
            lookup_join(graph.spends, arrival_times, ["node"], how="inner").filter(
                "block_millis >= label"
            )
        )
    return edges.groupBy("input_key", "output_key").agg(
        F.count("*").alias("num_edges"),
        F.sum("satoshis").alias("total_satoshis"),
        F.min("block_millis").alias("first_millis"),
    )
