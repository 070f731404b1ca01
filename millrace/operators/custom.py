"""Extension points for user-defined logic: SQL steps, vectorized UDFs, aggregates and external services.

Python functions receive Arrow batches, never single rows, and must be importable or picklable on the executors.
"""

import pickle
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Protocol, Self

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from millrace.functions.columns import ColumnOrName, Schema

Annotator = Callable[[list], Sequence]


def run_sql_step(
    query: str, functions: Mapping[str, str] | None = None, **tables: DataFrame
) -> DataFrame:
    """Run a SQL query on batch or streaming DataFrames referenced by placeholders, such as `FROM {logs}`.

    `functions` maps SQL UDF signatures, such as `kib(n BIGINT) RETURNS DOUBLE`, to their body expressions.
    """
    spark = next(iter(tables.values())).sparkSession
    for signature, body in (functions or {}).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return spark.sql(query, **tables)


def map_values(
    function: Callable[..., pd.Series], dtype: str, *columns: ColumnOrName
) -> Column:
    """Apply `function` as a pandas UDF that receives one Series per input column."""
    return F.pandas_udf(function, dtype)(*columns)


def flat_map(
    df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: Schema
) -> DataFrame:
    """Apply `function` to each batch of rows. It may return any number of rows."""
    return df.mapInPandas(lambda batches: map(function, batches), schema)


def grouped_apply(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: Schema,
    max_group_rows: int | None = 5_000_000,
) -> DataFrame:
    """Apply `function` to each group as a pandas DataFrame.

    Each group must fit in one task's memory, so this raises up front if any exceeds `max_group_rows`. Pass None to
    skip the check for inherently bounded groups. Use a `PandasAggregate` for groups of unbounded size.
    """
    if max_group_rows is not None:
        largest_group_rows = (
            df.groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
            .agg(F.max("_rows"))
            .first()[0]
            or 0
        )
        if largest_group_rows > max_group_rows:
            raise ValueError(
                f"A group of {largest_group_rows} rows exceeds the {max_group_rows} that one task may hold"
            )
    return df.groupBy(*keys).applyInPandas(lambda group: function(group), schema)


class MergeableAggregate(Protocol):
    """An aggregate whose partial results, held in a `state` column, can be persisted and merged in any order."""

    def partials(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Reduce rows to at most one partial state per key and task."""

    def results(
        self, partials: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Merge each key's partial states into a final result in `output_col`."""


@dataclass(frozen=True)
class SqlAggregate:
    """A mergeable aggregate in SQL: `add` aggregates rows into a state, and `merge` combines states into a result."""

    add: str
    merge: str

    def partials(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.expr(self.add).alias("state"))

    def results(
        self, partials: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        return partials.groupBy(*keys).agg(F.expr(self.merge).alias(output_col))


COUNT = SqlAggregate("count(*)", "sum(state)")


@dataclass(frozen=True)
class PandasAggregate:
    """A mergeable aggregate in Python.

    `add` reduces a pandas DataFrame of `columns` to a picklable state, `merge` combines two states, and `extract`
    converts a state to a result of type `dtype`. Only states are shuffled, so a key may have any number of rows.
    """

    columns: Sequence[str]
    add: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    extract: Callable[[Any], Any]
    dtype: str
    max_open_keys: int = 100_000

    @classmethod
    def accumulating(
        cls,
        columns: Sequence[str],
        create: Callable,
        add: Callable,
        merge: Callable,
        extract: Callable,
        dtype: str,
    ) -> Self:
        """Build an accumulator-style aggregate: `create()` returns an empty state and `add(state, rows)` updates it."""
        return cls(columns, lambda rows: add(create(), rows), merge, extract, dtype)

    def partials(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        add = self.add
        merge = self.merge
        max_open_keys = self.max_open_keys
        schema = StructType(
            [*df.select(*keys).schema, StructField("state", BinaryType())]
        )

        def aggregate_partition(batches):
            def flush_states():
                rows = [
                    dict(zip(arrow_schema.names, (*key, pickle.dumps(state))))
                    for key, state in states.items()
                ]
                states.clear()
                return pa.RecordBatch.from_pylist(rows, arrow_schema)

            states = {}
            for batch in batches:
                arrow_schema = batch.select(keys).schema.append(
                    pa.field("state", pa.binary())
                )
                values = pa.RecordBatch.from_struct_array(
                    batch.column("_values")
                ).to_pandas()
                indexed = pa.table(
                    batch.append_column("_row", pa.array(range(batch.num_rows)))
                )
                for group in (
                    indexed.group_by([*keys, "_all"])
                    .aggregate([("_row", "list")])
                    .to_pylist()
                ):
                    key, state = tuple(group[name] for name in keys), add(
                        values.take(group["_row_list"])
                    )
                    states[key] = merge(states[key], state) if key in states else state
                if len(states) > max_open_keys:
                    yield flush_states()
            if states:
                yield flush_states()

        inputs = df.select(
            *keys, F.lit(0).alias("_all"), F.struct(*self.columns).alias("_values")
        )
        return inputs.mapInArrow(aggregate_partition, schema)

    def results(
        self, partials: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        merge, extract = self.merge, self.extract

        def finalize(states: pd.Series) -> Any:
            return extract(reduce(merge, map(pickle.loads, states)))

        return partials.groupBy(*keys).agg(
            F.pandas_udf(finalize, self.dtype)("state").alias(output_col)
        )


def combine_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: MergeableAggregate, output_col: str
) -> DataFrame:
    """Apply a mergeable aggregate and return one row per key."""
    return aggregate.results(aggregate.partials(df, keys), keys, output_col)


def annotate(
    df: DataFrame,
    column: str,
    annotator_factory: Callable[[], Annotator],
    answer_type: str,
    *,
    batch_size: int = 64,
    attempts: int = 4,
    first_wait_seconds: float = 1.0,
) -> DataFrame:
    """Send each non-null text or image in `column` to an external service and replace it with the `answer`.

    Each task calls `annotator_factory` once to get a function that maps a list of at most `batch_size` values to one
    response of `answer_type` per value. I/O errors are retried with exponential backoff. Spark may rerun a task, so
    requests must be idempotent.
    """
    answer_field = StructField("answer", DataType.fromDDL(answer_type))
    arrow_type = to_arrow_type(answer_field.dataType)

    def annotate_partition(batches):
        def call_with_retries(values):
            for attempt in range(attempts - 1):
                try:
                    return annotator(values)
                except OSError:
                    time.sleep(first_wait_seconds * 2**attempt)
            return annotator(values)

        annotator = annotator_factory()
        for batch in batches:
            answers = []
            for start in range(0, batch.num_rows, batch_size):
                values = batch.column(column).slice(start, batch_size).to_pylist()
                responses = call_with_retries(values)
                if len(responses) != len(values):
                    raise ValueError(
                        f"The annotator gave {len(responses)} answers to {len(values)} values"
                    )
                answers.extend(responses)
            yield batch.append_column(
                answer_field.name, pa.array(answers, arrow_type)
            ).drop_columns(column)

    return df.where(F.isnotnull(column)).mapInArrow(
        annotate_partition, StructType([*df.drop(column).schema, answer_field])
    )
