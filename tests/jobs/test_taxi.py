import math
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel

from millrace.jobs import taxi
from millrace.jobs.taxi import traffic
from millrace.jobs.taxi.sql import CLEAN_TRIPS_CTE, PICKUP_HASH_EXPR
from millrace.operators.custom import PandasAggregate
from millrace.sources.catalog import MissingTableError
from millrace.streaming.sinks import create_batch_table, latest_revisions, read_sink
from tests.support import (
    assert_rows_equal,
    delete_last_commit,
    rmse,
    compute_roc_auc,
    rows,
    query_pandas,
    query_rows,
    utc,
)

SPLIT_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT *, {PICKUP_HASH_EXPR} % 100 < 70 AS is_train FROM clean"


def make_trip(trip_id, offset_seconds, **fields) -> dict:
    pickup_time = utc(2024, 6, 3) + timedelta(seconds=offset_seconds)
    return {
        "trip_id": trip_id,
        "pickup_datetime": pickup_time,
        "publish_time": pickup_time,
    } | fields


def test_window_is_updated_until_allowed_lateness_expires(spark, feed, out):
    topic = feed("taxi_trips")
    table = out.table("pickups")
    deliveries = [
        [(1, 0), (2, 0), (3, 119)],
        [(4, 119)],
        [(5, 0), (1, 0), (6, 300)],
        [(7, 301)],
        [(8, 0)],
    ]
    for delivery in deliveries:
        traffic.count_pickups(
            topic.deliver([make_trip(*args) for args in delivery]),
            table,
            out.stream("s"),
        ).awaitTermination()
    revisions_df = read_sink(spark, table).selectExpr(
        "minute(window_start)", "taxi_rides"
    )
    assert_rows_equal(revisions_df, [(0, 2), (1, 1), (1, 2), (0, 3), (5, 1), (5, 2)])


def test_replayed_pickup_counts_include_all_on_time_trips(spark, dirty_dir):
    bounds = query_rows(
        dirty_dir,
        """SELECT minute, count(*) FILTER (newest < minute + INTERVAL 120 SECONDS), count(*) FROM (
               SELECT date_trunc('minute', pickup_datetime) AS minute,
                      max(pickup_datetime) OVER (ORDER BY publish_time, trip_id) AS newest
               FROM (SELECT DISTINCT * FROM taxi_trips)) GROUP BY minute""",
    )
    counts = dict(rows(taxi.stream_pickups_late_data(spark, dirty_dir)))
    assert (
        all(
            on_time <= counts.pop(minute, 0) <= total
            for minute, on_time, total in bounds
        )
        and not counts
    )


@pytest.mark.parametrize(
    "mode, counts", [("accumulating", [(2,), (3,)]), ("discarding", [(2,), (1,)])]
)
def test_early_counts_are_not_duplicated_after_crash(spark, feed, out, mode, counts):
    topic = feed("taxi_trips")
    table = out.table("rides")
    options = out.stream("rides")
    for delivery in (
        [make_trip(1, 0), make_trip(2, 5)],
        [make_trip(2, 5), make_trip(3, 59)],
    ):
        traffic.publish_early_counts(
            topic.deliver(delivery), table, options, mode, None
        ).awaitTermination()
        delete_last_commit(options.checkpoint)
    assert_rows_equal(read_sink(spark, table).select("rides"), counts)


def test_accumulating_and_discarding_counts_match_minute_totals(spark, dirty_dir):
    totals_sql = "SELECT date_trunc('minute', publish_time), count(DISTINCT trip_id) n, n AS m FROM taxi_trips GROUP BY 1"
    assert_rows_equal(
        taxi.stream_early_results(spark, dirty_dir).drop("firings"),
        query_rows(dirty_dir, totals_sql),
    )


def test_publish_traffic_requires_sink_table_and_accepts_custom_aggregate(
    spark, feed, out
):
    topic = feed("taxi_trips")
    table = out.table("traffic")
    max_fare = PandasAggregate(
        ["fare_amount"], lambda trips: trips.fare_amount.max(), max, float, "double"
    )

    def publish(*delivery):
        trips_df = topic.deliver(list(delivery))
        traffic.publish_traffic(
            trips_df, table, out.stream("s"), max_fare, "fare"
        ).awaitTermination()

    with pytest.raises(MissingTableError):
        publish()
    create_batch_table(
        spark, table, "window_start timestamp, window_end timestamp, fare double"
    )
    publish(make_trip(1, 285, fare_amount=9.0))
    publish(make_trip(2, 0, fare_amount=5.0))
    assert_rows_equal(
        latest_revisions(spark, table, ["window_start"]).groupBy("fare").count(),
        [(9.0, 20), (5.0, 19)],
    )


def test_traffic_at_pickup_uses_latest_window_regardless_of_age(spark, tables):
    data = tables(
        taxi_trips=[
            make_trip(1, 0),
            make_trip(1, 0),
            make_trip(2, 14),
            make_trip(3, 15),
            make_trip(4, 5000),
        ]
    )
    assert_rows_equal(
        taxi.taxi_latest_traffic(spark, data),
        [(1, None, 1), (2, None, 1), (3, 2, 1), (4, 1, 1)],
    )


def test_boosted_fare_model_beats_mean_baseline(spark, sample_dir, out):
    trips = query_pandas(
        sample_dir,
        f"SELECT *, fare_amount + tolls_amount AS y FROM ({SPLIT_TRIPS_SQL}) WHERE y IS NOT NULL",
    )
    predictions = taxi.taxi_fare_boosted_model(spark, sample_dir, out).toPandas()
    model_rmse = rmse(predictions.total_fare, predictions.predicted_fare)
    assert sorted(predictions.trip_id) == sorted(trips.trip_id[~trips.is_train])
    assert model_rmse <= 0.6 * rmse(
        predictions.total_fare, trips.y[trips.is_train].mean()
    )
    assert spark.table(out.table("boosted_fare_metrics")).first().rmse == pytest.approx(
        model_rmse
    )


def test_tuning_saves_model_with_lowest_rmse(spark, sample_dir, out):
    trips = query_pandas(sample_dir, SPLIT_TRIPS_SQL)
    trials = taxi.taxi_fare_tuning(spark, sample_dir, out).toPandas()
    (best_trial,) = trials[trials.is_best].itertuples()
    baseline_rmse = rmse(
        trips.fare_amount[~trips.is_train], trips.fare_amount[trips.is_train].mean()
    )
    assert (
        len(trials) == 12
        and best_trial.rmse == trials.rmse.min() <= 0.6 * baseline_rmse
    )
    assert best_trial.baseline_rmse == pytest.approx(baseline_rmse)
    assert (
        PipelineModel.load(out.folder("models/tuned_fare")).stages[-1].numFeatures
        == 1 + 2 * best_trial.nbuckets**2
    )


def test_dispute_model_uses_chronological_train_test_split(spark, large_dir):
    valid_filter = "fare_amount > 0 AND trip_distance > 0 AND payment_type IS NOT NULL"
    trips = query_pandas(
        large_dir,
        f"SELECT DISTINCT * FROM taxi_trips WHERE {valid_filter} ORDER BY pickup_datetime",
    )
    is_train = (
        trips.pickup_datetime
        <= trips.pickup_datetime[math.ceil(4 * len(trips) / 5) - 1]
    )
    dispute_rate = (trips.payment_type[is_train] == "DIS").mean()
    predictions = taxi.disputed_fare_weighted_model(spark, large_dir).toPandas()
    assert sorted(predictions.trip_id) == sorted(trips.trip_id[~is_train])
    class_balance = [
        100 * dispute_rate,
        0.5 / dispute_rate,
        0.5 / (1 - dispute_rate),
        math.log(dispute_rate / (1 - dispute_rate)),
    ]
    assert list(predictions.iloc[0, 3:]) == pytest.approx(class_balance)
    assert compute_roc_auc(predictions.disputed, predictions.probability) >= 0.75


def test_no_predictions_when_training_set_has_no_disputes(spark, tables):
    payment_types = ["CSH"] * 4 + ["DIS"]
    trips = [
        make_trip(i, i, fare_amount=5.0, trip_distance=1.0, payment_type=code)
        for i, code in enumerate(payment_types)
    ]
    assert (
        taxi.disputed_fare_weighted_model(spark, tables(taxi_trips=trips)).count() == 0
    )
