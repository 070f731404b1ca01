import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from millrace.operators import custom
from tests.support import assert_rows_equal, rows


def test_sql_step_with_a_temporary_function(frame):
    functions = {"kib(n BIGINT) RETURNS DOUBLE": "n / 1024"}
    result = custom.run_sql_step(
        "SELECT kib(size) FROM {files}", functions, files=frame("size bigint", (512,))
    )
    assert_rows_equal(result, [(0.5,)])


def test_map_values_with_an_iterative_function(frame):
    def compute_total_fuel(mass: pd.Series) -> pd.Series:
        total = mass * 0
        while mass.any():
            mass = (mass // 3 - 2).clip(lower=0)
            total += mass
        return total

    masses = frame("mass bigint", (14,), (1969,), (100_756,))
    assert_rows_equal(
        masses.select(custom.map_values(compute_total_fuel, "bigint", "mass")),
        [(2,), (966,), (50_346,)],
    )


def test_flat_map_emits_zero_or_more_rows_per_input(frame):
    lines = frame("text string", ("a b",), ("",))
    words = custom.flat_map(
        lines,
        lambda batch: batch.text.str.split().explode().dropna().to_frame(),
        "text string",
    )
    assert_rows_equal(words, [("a",), ("b",)])


def test_grouped_apply_rejects_oversized_group(frame):
    df = frame("k int, v int", (1, 5), (1, 3), (2, 4))
    assert_rows_equal(
        custom.grouped_apply(
            df, ["k"], lambda group: group.nsmallest(1, "v"), df.schema
        ),
        [(1, 3), (2, 4)],
    )
    with pytest.raises(ValueError, match="group of 2 rows"):
        custom.grouped_apply(
            df, ["k"], lambda group: group, df.schema, max_group_rows=1
        )


@pytest.mark.parametrize("keys", [["k"], []])
def test_pandas_aggregate_shuffles_only_partial_states(spark, settings, keys):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    mean = custom.PandasAggregate(
        ["id"],
        add=lambda batch: (int(batch.id.sum()), len(batch)),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        extract=lambda state: state[0] / state[1],
        dtype="double",
    )
    df = spark.range(3000, numPartitions=4).selectExpr(
        "id", f"nullif(id % 3, 0) + {2**60} AS k"
    )
    assert_rows_equal(
        custom.combine_by_key(df, keys, mean, "mean"),
        df.groupBy(*keys).agg(F.avg("id")),
    )
    assert mean.partials(df, keys).count() <= 12


def test_annotate_batches_requests_and_retries_io_errors(frame):
    def connect():
        calls = []

        def flaky_service(values):
            calls.append(values)
            if len(calls) == 1:
                raise ConnectionError("try again")
            return [(len(value), len(values)) for value in values]

        return flaky_service

    images = frame(
        "id int, image binary", (1, b"a"), (2, b""), (3, b"abc"), (4, None)
    ).coalesce(1)
    annotated = custom.annotate(
        images,
        "image",
        connect,
        "size int, batch int",
        batch_size=2,
        first_wait_seconds=0,
    )
    assert rows(annotated.select("id", "answer.*")) == [(1, 1, 2), (2, 0, 2), (3, 3, 1)]


def test_annotate_rejects_incomplete_response(frame):
    with pytest.raises(PythonException, match="0 answers to 1 values"):
        custom.annotate(
            frame("text string", ("a",)), "text", lambda: lambda texts: [], "int"
        ).collect()
