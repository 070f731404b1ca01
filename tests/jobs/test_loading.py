from datetime import date

import pytest

from millrace.jobs.loading.files import load_csv, load_delimited
from millrace.operators.cleaning import UnhealthyDataError
from millrace.sources.catalog import MissingTableError, replace_table
from tests.support import assert_rows_equal


def test_load_delimited_appends_to_existing_table(spark, frame, tmp_path, out):
    (tmp_path / "in.txt").write_bytes(b'"1"|" a"b "\r\n"2"|""\r\n"3"\r\n')
    load_date = date(2024, 1, 31)
    table = out.table("t")
    with pytest.raises(MissingTableError):
        load_delimited(spark, str(tmp_path), "|", ["id", "name"], load_date, table)
    replace_table(
        frame(
            "id string, name string, filename string, load_dt date",
            ("0", "", "old", load_date),
        ),
        table,
    )
    loaded = load_delimited(spark, str(tmp_path), "|", ["id", "name"], load_date, table)
    new_rows = [
        (key, name, "in.txt", load_date)
        for key, name in (("1", " ab "), ("2", ""), ("3", None))
    ]
    assert_rows_equal(loaded, [("0", "", "old", load_date), *new_rows])


def test_load_csv_infers_schema_only_when_requested(spark, tmp_path, out):
    (tmp_path / "in.csv").write_text(
        'year,note,price\n1999," a,\n""b"" ",hidden\n,,2.5\n'
    )
    with pytest.raises(ValueError, match="declare a schema"):
        load_csv(spark, str(tmp_path), out.table("t"))
    declared = load_csv(
        spark,
        str(tmp_path),
        out.table("t"),
        "day date, note string, price double",
        ["hidden"],
    )
    assert_rows_equal(
        declared, [(date(1999, 1, 1), ' a,\n"b" ', None), (None, None, 2.5)]
    )
    inferred = load_csv(
        spark, str(tmp_path), out.table("t"), null_markers=["hidden"], infer_schema=True
    )
    assert inferred.dtypes == [
        ("year", "bigint"),
        ("note", "string"),
        ("price", "double"),
    ]
