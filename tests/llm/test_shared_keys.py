import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import shared_keys
from tests.support import assert_rows_equal


@pytest.mark.parametrize("fan_out", [4, 4096])
def test_keeps_only_repeated_keys_and_spreads_hot_key_across_partitions(
    spark, many_tasks, monkeypatch, fan_out
):
    def make_hot_paired_and_unique_keys(batch):
        ids = batch["doc_id"].to_numpy()
        return {
            "key": np.concatenate([ids * 0 - 1, ids % 250, ids + 1000]),
            "doc_id": np.tile(ids, 3),
        }

    monkeypatch.setattr(shared_keys, "FAN_OUT", fan_out)
    texts = spark.range(400, numPartitions=3).selectExpr("id AS doc_id", "'' AS text")
    repeated_keys = shared_keys.find_repeated_keys(
        texts, make_hot_paired_and_unique_keys, [], 40 * shared_keys.BUCKET_KEYS
    )
    assert_rows_equal(
        repeated_keys,
        [(-1, doc_id) for doc_id in range(400)]
        + [(doc_id % 250, doc_id) for doc_id in range(400) if doc_id % 250 < 150],
    )
    assert (
        repeated_keys.filter("key = -1")
        .groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )
