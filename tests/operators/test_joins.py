import random

from pyspark.sql import functions as F

from millrace.functions.geo import bounding_box
from millrace.operators.joins import (
    as_of_join,
    box_join,
    lookup_join,
    many_to_many_join,
    nearest_angle_join,
    with_totals,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_lookup_defaults_apply_only_to_missing_keys(frame):
    facts = frame("k int", (1,), (2,), (3,), (None,))
    lookup_df = frame("k int, v string", (1, "one"), (2, None), (None, "none"))
    assert_rows_equal(
        lookup_join(facts, lookup_df, ["k"], {"v": "?"}),
        [(1, "one"), (2, None), (3, "?"), (None, "none")],
    )


def test_lookup_against_unmaterialized_aggregate_uses_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    facts = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS k", "md5(string(id)) AS v"
    )
    joined = (
        lookup_join(facts, facts.groupBy("k").count(), ["k"])
        .groupBy("k")
        .agg(F.max("v"), F.max("count"))
    )
    assert len(joined.collect()) == 60_001
    assert "skew=true" in get_physical_plan(joined)


def test_with_totals_avoids_join(frame):
    df = frame("v int", (1,), (3,))
    result = with_totals(df, df.selectExpr("sum(v) AS total", "count(*) AS n"))
    assert_rows_equal(result, [(1, 4, 2), (3, 4, 2)])
    assert "Join" not in get_physical_plan(result)


def test_as_of_join_matches_brute_force(frame, many_tasks):
    rng = random.Random(2)
    history = [
        (key, t, rng.choice([None, t]))
        for key in "ab"
        for t in rng.sample(range(10, 300), 40)
    ]
    probes = [(rng.choice("aabc"), rng.randrange(320)) for _ in range(200)]

    def get_value_as_of(key, t):
        return max(
            (
                (event_time, v)
                for k, event_time, v in history
                if k == key and event_time <= t
            ),
            default=(None, None),
        )[1]

    history_df = frame("k string, t int, v int", *history)
    joined = as_of_join(
        frame("k string, t int", *probes, ("a", None)), history_df, "t", ["k"]
    )
    assert_rows_equal(
        joined,
        [(key, t, get_value_as_of(key, t)) for key, t in probes] + [("a", None, None)],
    )


def test_nearest_angle_join_wraps_around_and_breaks_ties_by_greatest_candidate(
    frame, many_tasks
):
    rng = random.Random(3)
    rays = [
        (key, float(rng.randrange(-40, 400, 10)), i)
        for i, key in enumerate("a" * 25 + "b")
    ]
    probes = [(key, float(angle)) for key in "abc" for angle in range(-5, 370, 5)]

    def find_nearest_ray(key, angle):
        distances = [
            (min((angle - ray_angle) % 360, (ray_angle - angle) % 360), -i)
            for k, ray_angle, i in rays
            if k == key
        ]
        return (-min(distances)[1], min(distances)[0]) if distances else (None, None)

    candidates = frame("k string, angle double, ray int", *rays)
    joined = nearest_angle_join(
        frame("k string, angle double", *probes), candidates, "angle", ["k"]
    )
    assert_rows_equal(
        joined, [(key, angle, *find_nearest_ray(key, angle)) for key, angle in probes]
    )


def test_box_join_returns_each_intersecting_pair_once(frame):
    rng = random.Random(4)

    def generate_boxes():
        corners = [(rng.randrange(-20, 20), rng.randrange(-20, 20)) for _ in range(40)]
        return [
            (i, y, y + rng.randrange(12), x, x + rng.randrange(12))
            for i, (y, x) in enumerate(corners)
        ]

    def make_boxes_df(boxes, name):
        bounds_df = frame(f"{name}_id int, s int, n int, w int, e int", *boxes)
        return bounds_df.select(f"{name}_id", bounding_box(*"snwe").alias(name))

    left, right = generate_boxes(), generate_boxes()
    pairs = box_join(make_boxes_df(left, "a"), "a", make_boxes_df(right, "b"), "b", 5.0)
    intersecting_pairs = [
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] <= b[2] and b[1] <= a[2] and a[3] <= b[4] and b[3] <= a[4]
    ]
    assert_rows_equal(pairs.select("a_id", "b_id"), intersecting_pairs)


def test_many_to_many_join_spreads_single_key_across_partitions(spark):
    left, right = (
        spark.range(60, numPartitions=1).selectExpr("id div 60 AS k", f"id AS {name}")
        for name in "ab"
    )
    pairs = (
        many_to_many_join(left, right, "k")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        len(pairs) == len(pairs.drop_duplicates(["a", "b"])) == 3600
        and pairs.task.value_counts().max() < 1800
    )
