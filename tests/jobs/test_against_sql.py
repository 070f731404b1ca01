"""Compare every job that has reference SQL against DuckDB, and check its query plan for scalability problems."""

import importlib
import re

import pytest
from pyspark.sql import functions as F

from millrace.cli import get_data_dir_jobs
from millrace.jobs import flights, sales, visits
from millrace.jobs.ledger.flows import PaymentGraph
from millrace.jobs.sales.sql import STAR_COUNT_SQL
from millrace.plans.lineage import cached, stored
from millrace.sources.datasets import load_table
from tests.support import assert_matches_sql, assert_scalable_plan, get_physical_plan

JOBS = get_data_dir_jobs()

# Side outputs written by each job: (directory, format, whether the row count must match the returned DataFrame).
EXPECTED_OUTPUTS = {
    "article_dwell_time": [("article_dwell_times", "csv", True)],
    "cancel_decision_table": [("cancel_decisions", "csv", True)],
    "customer_value_features": [("tables/daily_sales", "parquet", False)],
    "delays_at_top_airports": [("top_airport_delays", "csv", True)],
    "density_raster_cells": [("density_cells/*.gz", "json", True)],
    "encode_token_sequences": [("tables/token_vocabulary", "parquet", False)],
    "flight_train_days": [("train_days", "csv", True)],
    "flight_training_set": [
        ("flight_examples/data_split=*", "csv", True),
        ("usual_delays", "csv", False),
    ],
    "grep_import_lines": [("matching_lines", "text", True)],
    "lightning_patch_features": [("lightning_examples", "csv", True)],
    "monthly_vegetation_index": [
        ("vegetation_index", "parquet", True),
        ("clearest_scenes", "csv", False),
    ],
    "ontime_sliced_metrics": [("ontime_sliced_metrics", "json", True)],
    "packages_needing_help": [("packages_needing_help/part-00000*", "csv", True)],
    "radar_anomalies": [("radar_anomalies", "csv", True)],
    "running_totals_to_daily": [("tables/gauge_latest", "parquet", False)],
    "taxi_hash_sample_split": [("taxi_sample/phase=*", "csv", True)],
}


def get_reference_sql(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), f"{job_name.upper()}_SQL", None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql_and_writes_outputs(
    spark, dirty_dir, out, checked_writes, name
):
    result_df = (
        JOBS[name](spark, dirty_dir, out)
        if name in EXPECTED_OUTPUTS
        else JOBS[name](spark, dirty_dir)
    )
    row_count = assert_matches_sql(result_df, dirty_dir, get_reference_sql(name))
    assert row_count > 0
    assert_scalable_plan(result_df)
    for output_dir, file_format, expect_same_count in EXPECTED_OUTPUTS.get(name, []):
        written_count = spark.read.load(
            out.folder(output_dir), file_format, header=True
        ).count()
        assert written_count == row_count if expect_same_count else written_count > 0


@pytest.mark.parametrize(
    "job, fragment",
    [
        (sales.star_count, "EqualTo(o_orderpriority,1-URGENT)"),
        (
            sales.star_count,
            "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint,l_suppkey:bigint>",
        ),
        (sales.yearly_sales_decline, "GreaterThanOrEqual(o_orderdate,1999-01-01"),
        (
            flights.ontime_posterior,
            "ReadSchema: struct<dep_delay:double,arr_delay:double>",
        ),
        (
            visits.return_visit_labels,
            "totals:struct<new_visits:bigint,transactions:bigint>",
        ),
        (
            visits.transaction_products,
            "hits:array<struct<transaction_id:string,products:",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, job, fragment
):
    assert fragment in get_physical_plan(job(spark, sample_dir))


def test_ledger_traversal_step_does_not_reshuffle_transactions(
    spark, sample_dir, frame
):
    graph = PaymentGraph.of(load_table(spark, sample_dir, "coin_transactions"))
    frontier_df = F.broadcast(frame("node string, label bigint", ("a", 0)))

    def get_shuffle_plan_ids(df):
        return set(
            re.findall(r"hashpartitioning\(.*plan_id=(\d+)", get_physical_plan(df))
        )

    with cached(graph.transactions, keep_partitioning=True):
        assert (
            get_shuffle_plan_ids(graph.paid_by(graph.spends.join(frontier_df, "node")))
            == get_shuffle_plan_ids(graph.transactions)
            != set()
        )


@pytest.mark.parametrize(
    "wrong",
    [
        "line_count + 1 AS line_count",
        "line_count::INT AS line_count",
        "line_count AS n",
    ],
)
def test_sql_comparison_detects_value_type_or_name_mismatch(spark, sample_dir, wrong):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            sales.star_count(spark, sample_dir),
            sample_dir,
            f"SELECT {wrong} FROM ({STAR_COUNT_SQL})",
        )


def test_plan_check_applies_to_intermediate_writes(spark, checked_writes):
    with pytest.raises(AssertionError):
        stored(spark.range(2).join(spark.range(2).toDF("other")))
