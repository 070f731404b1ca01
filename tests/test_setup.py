"""Tests for the shared checkpoint directory, session settings and CLI."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from millrace import cli
from millrace.plans.lineage import checkpoint, ensure_checkpoint_dir
from millrace.plans.shaping import broadcast_if_small, spread
from millrace.session import fallback_settings
from millrace.sources.catalog import replace_table
from millrace.streaming.sinks import append_stream, read_sink, write_revision_stream
from tests.support import assert_rows_equal


def test_checkpoints_and_workspaces_use_configured_directory(spark, out):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert (
        checkpoint_dir in spark.sparkContext.getCheckpointDir()
        and out.root.startswith(checkpoint_dir)
    )


def test_cluster_requires_shared_checkpoint_directory():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_context))


def test_fallback_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with fallback_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_large_inputs_are_not_repartitioned_or_broadcast(spark, out):
    spark.range(1000).repartition(spark.sparkContext.defaultParallelism).write.parquet(
        out.folder("wide")
    )
    large_df = spark.read.parquet(out.folder("wide"))
    assert spread(large_df) is large_df
    assert broadcast_if_small(large_df, rows=11, limit=10) is large_df


def test_cli_help_lists_every_job():
    assert set(cli.get_data_dir_jobs()) <= set(cli.build_parser().format_help().split())


def test_cli_passes_typed_options_and_workspace_to_job(spark, tables, out):
    source_file = {
        "repo_name": "r",
        "file_path": "A.java",
        "file_content": "import a.b;\nimport a.c;",
    }
    options = [
        "--data-dir",
        tables(source_files=[source_file]),
        "--k",
        "1",
        "--out",
        out.root,
        out.database,
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["popular_packages", *options, "--result", out.folder("result")]
        ),
    )
    assert_rows_equal(spark.read.parquet(out.folder("result")), [("a", 2, 1)])
    assert_rows_equal(spark.read.text(out.folder("popular_packages")), [("1\ta\t2",)])


def test_workspace_can_be_reused_with_empty_catalog(spark, feed, out):
    source = feed("web_logs")
    for session_id in (1, 2):
        # Simulate a new session's empty catalog by using another database with the same directory.
        workspace = replace(out, database=f"{out.database}_{session_id}")
        stream_df = source.deliver([{"message_id": session_id}])
        replace_table(spark.range(session_id), workspace.table("replaced"))
        append_stream(
            stream_df, workspace.table("appended"), workspace.stream("appended")
        ).awaitTermination()
        counts_df = stream_df.groupBy("message_id").count()
        write_revision_stream(
            counts_df, workspace.table("revised"), ["message_id"], workspace.stream("r")
        ).awaitTermination()
    assert [
        read_sink(spark, workspace.table(name)).count()
        for name in ("replaced", "appended", "revised")
    ] == [2, 2, 2]
