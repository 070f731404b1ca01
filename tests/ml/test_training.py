from datetime import date, timedelta

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from millrace.jobs import flights
from millrace.ml import training


@pytest.fixture
def task_rows(monkeypatch) -> list[list[int]]:
    """Limit tasks to 100 rows and record the per-partition row counts of each `Pipeline.fit` call."""
    partition_sizes, original_fit = [], Pipeline.fit

    def record_and_fit(pipeline, train_df):
        partition_sizes.append(
            [
                size
                for _, size in train_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return original_fit(pipeline, train_df)

    monkeypatch.setattr(training, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(Pipeline, "fit", record_and_fit)
    return partition_sizes


def examples(spark, num_rows: int, num_partitions: int):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id", "int(id % 100 < 50) AS label"
    )


def test_repartitions_only_oversized_partitions_and_preserves_row_count(
    spark, task_rows
):
    for train_df in examples(spark, 500, 1).union(examples(spark, 10, 10)), examples(
        spark, 200, 2
    ):
        training.fit_on_expressions(
            train_df, ["id"], DecisionTreeClassifier(maxDepth=1)
        )
    repartitioned_sizes, unchanged_sizes = task_rows
    assert (
        sum(repartitioned_sizes) == 510
        and max(repartitioned_sizes) <= 100
        and unchanged_sizes == [100, 100]
    )


def test_tuning_trials_are_fitted_on_bounded_partitions(spark, task_rows):
    def build_pipeline():
        return Pipeline(
            stages=[
                VectorAssembler(inputCols=["id"], outputCol="features"),
                LinearRegression(),
            ]
        )

    training.tune(
        examples(spark, 500, 1), examples(spark, 10, 1), "label", build_pipeline, [{}]
    )
    assert sum(task_rows[0]) == 500 and max(task_rows[0]) <= 100


def test_tree_models_are_fitted_on_bounded_partitions(spark, tables, task_rows):
    num_rows = 300 * spark.sparkContext.defaultParallelism
    flight = {
        "cancelled": "0.00",
        "diverted": "0.00",
        "taxi_out": 10.0,
        "distance": 500.0,
    }
    days = [date(2023, 1, 1) + timedelta(i % 100) for i in range(num_rows)]
    data_dir = tables(
        flights=[
            flight | {"fl_date": day, "dep_delay": day.day, "arr_delay": day.day}
            for day in days
        ]
    )
    comparison = flights.ontime_tree_models(
        spark, data_dir, trees=2, boosting_steps=2
    ).first()
    assert (
        list(map(sum, task_rows))
        == [num_rows - comparison.total_cancel - comparison.total_noncancel] * 3
    )
    assert max(map(max, task_rows)) <= 100
