from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.sources import catalog, cells, mutations
from tests.support import assert_rows_equal, get_physical_plan, utc


def test_append_table_requires_existing_table_unless_create_is_set(frame, out):
    df = frame("a int, b string", (1, "x"))
    with pytest.raises(catalog.MissingTableError):
        catalog.append_table(df, out.table("t"))
    catalog.append_table(df, out.table("t"), create=True)
    assert_rows_equal(
        catalog.append_table(df.select("b", "a"), out.table("t")), [(1, "x"), (1, "x")]
    )
    assert_rows_equal(catalog.replace_table(df, out.table("t")), [(1, "x")])


def test_replace_partition_preserves_other_partitions(spark, frame, out):
    for partition, value in (("it's {a}", 1), ("b", 2), ("b", 3)):
        catalog.replace_partition(
            frame("v int", (value,)), out.table("t"), "part", partition
        )
    assert_rows_equal(spark.table(out.table("t")), [(1, "it's {a}"), (3, "b")])


def test_read_partitions_prunes_partitions_and_requires_a_bound(spark, out):
    table = out.table("t")
    catalog.replace_partitioned_table(
        spark.range(40).selectExpr("40 - id AS v", "id % 4 AS day"), table, "day", ["v"]
    )
    partition_df = catalog.read_partitions(spark, table, first=2, last=2)
    assert [row.v for row in partition_df.collect()] == list(range(2, 40, 4))
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(partition_df)
    with pytest.raises(ValueError, match="needs a bound"):
        catalog.read_partitions(spark, table)


def test_tables_excluded_by_suffix_filter_are_not_scanned(spark, frame, out):
    for name in ("rain_2021", "rain_2022", "snow_2022"):
        catalog.replace_table(frame("source string", (name,)), out.table(name))
    recent_df = catalog.read_wildcard_tables(
        spark, out.table("rain_*"), "table_suffix >= '2022'"
    )
    assert_rows_equal(recent_df, [("rain_2022", "2022")])
    assert "rain_2021" not in get_physical_plan(recent_df)


def test_snapshot_stores_descriptions_and_table_report_excludes_views(spark, out):
    catalog.define_view(spark, out.table("v"), "SELECT id FROM range(3)", "A view")
    catalog.snapshot_view(
        spark,
        out.table("v"),
        out.table("t"),
        "Today's rows",
        {"id": "The row's number"},
    )
    assert spark.catalog.getTable(out.table("t")).description == "Today's rows"
    assert (
        spark.catalog.listColumns(out.table("t"))[0].description == "The row's number"
    )
    report_df = catalog.describe_tables(spark, out.database)
    assert_rows_equal(
        report_df.withColumn("size_bytes", F.col("size_bytes") > 0),
        [("t", 3, 1, None, True, 1)],
    )


def test_delete_is_idempotent_and_keeps_rows_where_predicate_is_null(spark, frame, out):
    catalog.replace_table(
        frame("status string", ("F",), ("O",), (None,)), out.table("t")
    )
    for _ in range(2):
        assert_rows_equal(
            mutations.delete_where(spark, out.table("t"), "status = 'F'"),
            [("O",), (None,)],
        )
    assert_rows_equal(
        catalog.replace_table(frame("status string", ("P",)), out.table("t")), [("P",)]
    )


def test_delete_rewrites_only_affected_partitions(spark, frame, out):
    input_df = frame(
        "v int, day int", (1, 1), (2, 1), (1, 2), (3, 3), (1, None), (4, None)
    )
    original_df = catalog.replace_partitioned_table(input_df, out.table("t"), "day")
    unaffected_files = [path for path in original_df.inputFiles() if "day=3" in path]
    remaining_df = mutations.delete_where(spark, out.table("t"), "v = 1")
    assert_rows_equal(remaining_df, [(2, 1), (3, 3), (4, None)])
    assert [
        path for path in remaining_df.inputFiles() if ".versions" not in path
    ] == unaffected_files
    assert len(list(Path(out.folder("tables/t.versions")).iterdir())) == 1


def test_upsert_rewrites_only_affected_buckets_and_resumes_with_empty_catalog(
    spark, frame, out
):
    def upsert(batch_df, workspace):
        return mutations.upsert(
            batch_df, workspace.table("t"), ["k"], ["version"], buckets=4
        )

    files_before = set(
        upsert(spark.range(40).selectExpr("id AS k", "1 AS version"), out).inputFiles()
    )
    files_after = set(upsert(frame("k int, version int", (7, 2)), out).inputFiles())
    assert len(files_before) == 4 and len(files_before & files_after) == 3
    mutations.delete_where(spark, out.table("t"), "k > 8")
    # Simulate a new session's empty catalog by using another database with the same directory.
    resumed_df = upsert(
        frame("k bigint, version int", (8, 3)),
        replace(out, database=f"{out.database}_later"),
    )
    assert_rows_equal(resumed_df, [*[(k, 1) for k in range(7)], (7, 2), (8, 3)])


def test_upserts_are_order_independent_and_atomic(spark, frame, out):
    def upsert(batch_df):
        return mutations.upsert(batch_df, out.table("t"), ["k"], ["version"])

    schema = "k int, version int, note string"
    expected = [(1, 2, None), (2, 1, "b")]
    newer_df = frame(schema, (1, 2, None))
    older_df = frame(schema, (1, 1, "a"), (2, 1, "b"))
    upsert(newer_df)
    assert_rows_equal(upsert(older_df), expected)
    failing_df = spark.range(1).selectExpr(
        "int(id) AS k", "9 AS version", "string(raise_error('lost')) AS note"
    )
    with pytest.raises(SparkRuntimeException):
        upsert(failing_df)
    assert_rows_equal(upsert(newer_df), expected)


def test_cells_sort_newest_first_and_prefix_filter_is_pushed_down(spark, frame, out):
    records = [
        ("a", utc(2024, 1, 1), "1"),
        ("a", utc(2024, 1, 2), "2"),
        ("b", utc(2024, 1, 3), ""),
    ]
    readings_df = frame("road string, at timestamp, v string", *records)
    key = cells.row_key("road", cells.newest_first("at"))
    cells.replace_family(
        cells.to_cells(readings_df, key, "f", "at", {"v": "v"}), out.table("t"), "f"
    )
    scanned_df = cells.scan_prefix(spark, out.table("t"), "a#")
    assert [row.cell_value for row in scanned_df.collect()] == ["2", "1"]
    assert "StringStartsWith(row_key,a#)" in get_physical_plan(scanned_df)
    assert spark.table(out.table("t")).count() == 2
