from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from millrace.session import changed_settings
from millrace.sources.datasets import literal_table
from millrace.workspace import Workspace
from tests.support import (
    StreamingFileSource,
    InputTableWriter,
    assert_scalable_plan,
    get_sample_data_dir,
    start_spark,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of a sample dataset large enough to train models on."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of the largest sample dataset, for models of rare events."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(sample_dir) -> str:
    """Return the path of the sample dataset with extra nulls and duplicates, falling back to `sample_dir`."""
    return (
        get_sample_data_dir("odd")
        if Path(get_sample_data_dir("odd")).exists()
        else sample_dir
    )


@pytest.fixture
def out(spark) -> Workspace:
    return Workspace.fresh(spark)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, *rows: literal_table(spark, rows, schema)


@pytest.fixture
def tables(tmp_path) -> InputTableWriter:
    return InputTableWriter(tmp_path)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that builds a test-controlled streaming source with the schema of a sample table."""
    return lambda table_name: StreamingFileSource(
        spark, tmp_path / table_name, table_name
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session configuration until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small shuffles use multiple partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def checked_writes(monkeypatch):
    """Check the plan of each batch DataFrame a job writes or checkpoints, since the final plan shows only a scan."""

    def with_plan_check(method):
        def wrapper(df, *args, **kwargs):
            if not df.isStreaming:
                assert_scalable_plan(df)
            return method(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
    for method_name in ("checkpoint", "createOrReplaceTempView"):
        monkeypatch.setattr(
            DataFrame, method_name, with_plan_check(getattr(DataFrame, method_name))
        )
