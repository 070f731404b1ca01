import gzip
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from millrace.sources import files
from millrace.sources.storage import StorageConfig
from tests.support import assert_rows_equal, utc

EDGE_CASE_SCHEMA = "id int, note string, at timestamp"
EDGE_CASE_ROWS = [
    (1, ' a, "b" \\', utc(2024, 1, 2, 3, 4, 5, 6)),
    (2, "two\nlines", None),
    (3, "", None),
    (4, None, None),
]


def test_read_lines_reads_gzip_glob_as_lines_or_whole_files(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\r\n\ntwo"))
    (tmp_path / "b.txt").write_text("skipped")
    assert_rows_equal(
        files.read_lines(spark, f"{tmp_path}/*.gz"), [("one\r",), ("",), ("two",)]
    )
    assert_rows_equal(
        files.read_lines(spark, f"{tmp_path}/*.gz", whole_files=True),
        [("one\r\n\ntwo",)],
    )


def test_csv_and_json_exports_round_trip(spark, frame, out):
    original_df = frame(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS)
    files.export(original_df, out.folder("csv"), "csv", shards=2)
    files.export(original_df, out.folder("json"), "json")
    assert_rows_equal(
        files.read_csv(spark, out.folder("csv"), EDGE_CASE_SCHEMA, multiline=True),
        original_df,
    )
    assert_rows_equal(
        files.read_json(spark, out.folder("json"), EDGE_CASE_SCHEMA), original_df
    )


def test_export_writes_requested_number_of_shards(spark, out):
    files.export(spark.range(100), out.folder("shards"), "json", shards=3)
    assert len(list(Path(out.folder("shards")).glob("part-*"))) == 3


def test_read_csv_drops_headers_and_wrong_field_counts_even_when_columns_are_pruned(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "ID,Name,Size\n1,a,x\n2,b\n3,c,3,extra\nid,name,size\n4,d,4\n"
    )
    df = files.read_csv(spark, str(tmp_path), "id int, name string, size int")
    assert_rows_equal(df, [(1, "a", None), (4, "d", 4)])
    assert_rows_equal(df.select("id"), [(1,), (4,)])
    assert df.count() == 2


def test_read_csv_reports_rejected_rows_and_splits_input_unless_multiline(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    rejected_dfs, path = [], tmp_path / "a.csv"
    path.write_text('1,"a, ""b"""\n2,5" nail\n' * 40 + "3\n4,c,extra\n")
    valid_df = files.read_csv(
        spark, str(path), "id int, name string", rejects=rejected_dfs.append
    )
    assert valid_df.count() == 80 and valid_df.rdd.getNumPartitions() > 1
    assert_rows_equal(rejected_dfs[0], [("3",), ("4,c,extra",)])
    path.write_text('1,a\n2,"two ""\nlines"\n')
    assert_rows_equal(
        files.read_csv(spark, str(path), "id int, name string"),
        [(1, "a"), (2, 'two "\nlines')],
    )


# Synthetic CSV data with edge cases and malformed lines.
EDGE_CASE_CSV = '\ufeffID,Name\r\n1,a\r1,a\n\n \t\n,\nx,""\n2\n3,c,extra\n4," d, ""e"" "\n5,5" nail\n#6,\0\n'


@pytest.mark.parametrize(
    "text, records",
    [
        ("", 0),
        (EDGE_CASE_CSV, 7),
        ('1,a\n2,"two ""\nlines"\n', 2),
        ('"1\n2\n",a\n3,b\n', 2),
        ('id,"name\n1,a"\n', 1),
        ('1,"""\n2,b\n', 1),
        ("1,a\uffffb\n", 1),
    ],
)
def test_materialize_csv_matches_read_csv(spark, tmp_path, text, records):
    path = tmp_path / "a.csv"
    schema = "id int, name string"
    path.write_bytes(text.encode())
    result_df = files.materialize_csv(spark, str(path), schema, lambda df: df)
    assert result_df.columns == ["id", "name"] and result_df.count() == records
    assert_rows_equal(result_df, files.read_csv(spark, str(path), schema))


def test_materialize_csv_discovers_partition_columns(spark, frame, out):
    original_df = frame("id int, name string", (1, "a"), (2, "b"))
    files.export(original_df, out.folder("csv"), "csv", by=["name"], header=False)
    assert_rows_equal(
        files.materialize_csv(
            spark, out.folder("csv"), original_df.schema, lambda df: df
        ),
        original_df,
    )


def test_read_csv_rejects_header_option_with_mark_unparsed(spark, tmp_path):
    with pytest.raises(ValueError, match="neither header nor multiline"):
        files.read_csv(spark, str(tmp_path), "id int", header=True, mark_unparsed=True)


def test_storage_config_supports_spark_uris_and_s3a_settings(spark, settings):
    # These are dummy credentials.
    s3a_options = {
        "access.key": "made-up",
        "secret.key": "made-up",
        "bucket.pictures.endpoint.region": "eu-north-1",
    }
    settings({f"fs.s3a.{name}": value for name, value in s3a_options.items()})
    storage = StorageConfig.of(spark)
    filesystem, path = storage.locate("s3a://pictures/a b.png")
    assert (filesystem.type_name, filesystem.region, path) == (
        "s3",
        "eu-north-1",
        "pictures/a b.png",
    )
    assert {
        storage.locate(uri)[1] for uri in ("/data/x", "file:/data/x", "file:///data/x")
    } == {"/data/x"}


def test_infer_csv_schema_ignores_null_markers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,x,day,at,word,none\n1,1,2020-01-02,2020-01-02 03:04:05,a,\n?,2.5,,,1,\n"
    )
    schema = files.infer_csv_schema(spark, str(tmp_path), ["?"])
    assert (
        schema.simpleString()
        == "struct<n:bigint,x:double,day:date,at:timestamp,word:string,none:string>"
    )


def test_read_listed_files_preserves_bytes_and_fails_on_missing_file(frame, tmp_path):
    contents = {
        "empty.bin": b"",
        "packed.gz": gzip.compress(b"abc"),
        "a b%20.bin": b"\0\xff",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths_df = frame("path string", *[(str(tmp_path / name),) for name in contents])
    assert_rows_equal(
        files.read_listed_files(paths_df, "path").select("content"),
        [(data,) for data in contents.values()],
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        files.read_listed_files(
            frame("path string", (str(tmp_path / "gone"),)), "path"
        ).collect()
