import gzip
import json
import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.jobs import flights
from millrace.jobs.flights import enrichment, sql, streams
from millrace.jobs.flights.models import compute_avg_departure_delays
from millrace.jobs.flights.records import TAKEOFF_FEATURES
from millrace.jobs.flights.timeline import correct_flight_files
from millrace.ml.scoring import WeightTables, score_from_weights
from millrace.operators.custom import COUNT
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.sources.files import read_csv
from millrace.streaming.options import StreamOptions
from millrace.streaming.sinks import latest_revisions
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_sample_data_dir,
    delete_last_commit,
    rmse,
    query_pandas,
)

LABELLED_FLIGHTS_SQL = f"""
    SELECT *, (arr_delay < 15)::INT AS ontime, {sql.TRAIN_DAY_CONDITION} AS is_train, {sql.DEP_HOUR_EXPR} AS dep_hour FROM flights
    WHERE {sql.COMPLETED_CONDITION} AND {sql.HAS_FEATURES_CONDITION} AND arr_delay IS NOT NULL ORDER BY flight_id"""


@pytest.fixture
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture
def halves(small_dir) -> list[list[dict]]:
    """Split the flights into two batches that each cover every day."""
    records = pq.read_table(f"{small_dir}/flights.parquet").to_pylist()
    return [records[::2], records[1::2]]


def test_overnight_flight_to_unknown_airport_arrives_next_day(spark, tmp_path, out):
    flight = "1,2023-03-12,ZZ,7,10,AAA,99,BBB,2300,2350,50,10,2400,0130,5,7:05,0135,40,0.00,,0.00,900"
    (tmp_path / "flights.csv").write_text(f"{flight}\n2,2023-03-12,ZZ\n")
    (tmp_path / "airports.csv").write_text(
        '10,AAA,"Field, North",40.0,-74.0,America/New_York\n'
    )
    corrected = correct_flight_files(
        spark, f"{tmp_path}/flights.csv", f"{tmp_path}/airports.csv", out.folder("utc")
    )
    expected = (
        datetime(2023, 3, 13, 4, 50),
        datetime(2023, 3, 13, 5),
        None,
        datetime(2023, 3, 13, 7, 35),
        37.52,
    )
    assert_rows_equal(
        corrected.select(
            "dep_time", "wheels_off", "crs_arr_time", "arr_time", "arr_lat"
        ),
        [expected],
    )
    assert_rows_equal(
        spark.read.csv(out.folder("utc"), header=True).select("fl_num", "arr_tzoffset"),
        [("7", "-21600")],
    )


def test_flight_files_are_read_once(spark, tmp_path, out):
    flight = "1,2023-03-12,ZZ,7,10,AAA,10,AAA,2300,2350,50,10,2400,0130,5,0055,0135,40,0.00,,0.00,900\n"
    file_size = (tmp_path / "flights.csv").write_text(flight * 20_000)
    (tmp_path / "airports.csv").write_text("10,AAA,Field,40.0,-74.0,America/New_York\n")

    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_bytes_read()
    corrected = correct_flight_files(
        spark, f"{tmp_path}/flights.csv", f"{tmp_path}/airports.csv", out.folder("utc")
    )
    assert file_size <= get_bytes_read() - bytes_before < 1.5 * file_size
    assert corrected.count() == 20_000


@pytest.mark.parametrize("number", ["7", "7\nB"])
def test_duplicate_and_empty_flights_are_preserved_with_or_without_multiline_fields(
    spark, tmp_path, out, number
):
    # Synthetic edge-case records.
    flight = (
        f'1,2023-01-05,ZZ,"{number}",10,AAA,,,0900,0930,,,,,,"",1100,,0.00,,0.00,\n'
    )
    (tmp_path / "flights.csv").write_text(flight * 2 + "\n" + "," * 21 + "\n")
    (tmp_path / "airports.csv").write_text("10,AAA,Field,,,\n")
    corrected = correct_flight_files(
        spark, f"{tmp_path}/flights.csv", f"{tmp_path}/airports.csv", out.folder("utc")
    )
    expected = [(1, number, None, None, datetime(2023, 1, 5, 17))] * 2 + [
        (None, None, 37.52, None, None)
    ]
    assert_rows_equal(
        corrected.select("flight_id", "fl_num", "dep_lat", "dep_time", "arr_time"),
        expected,
    )
    exported = spark.read.csv(out.folder("utc"), header=True, multiLine=True)
    assert (
        exported.columns == corrected.columns
        and len(exported.columns) == 22 + 6
        and exported.count() == 3
    )


def test_attribute_records_are_written_to_requested_number_of_files(
    spark, small_dir, out, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = flights.flight_attribute_records(spark, small_dir, out, files=3)
    assert len(list(Path(out.folder("flight_attributes")).glob("part-*"))) == 3
    assert spark.read.json(out.folder("flight_attributes")).count() == records.count()


def test_attribute_records_are_gzipped_unless_compression_is_disabled(
    spark, tables, out
):
    flight = {
        "fl_date": datetime(2023, 1, 5).date(),
        "carrier": "Z0",
        "origin": "A",
        "dest": "B",
        "cancelled": "0.00",
    }
    flight |= {
        "origin_airport_seq_id": 1,
        "dest_airport_seq_id": 2,
        "dep_time": "0930",
        "dep_delay": 12.0,
    }
    data_dir = tables(
        flights=[flight | {"flight_id": i} for i in range(200)], airports=[]
    )
    attributes = {
        "CARRIER": "Z0",
        "ORIGIN": "A",
        "DEST": "B",
        "CANCELLED": "0.00",
        "DEP_DELAY": "Delayed",
    }
    expected = [
        (i, *pair, "2023-01-05T15:30:00.000000Z")
        for i in range(200)
        for pair in attributes.items()
    ]

    def export_and_read(**options) -> list[bytes]:
        flights.flight_attribute_records(spark, data_dir, out, **options)
        return [
            path.read_bytes()
            for path in Path(out.folder("flight_attributes")).glob("part-*")
        ]

    compressed = export_and_read()
    plain = export_and_read(compression="none")
    assert len(compressed) == len(plain) == 10 and 5 * sum(map(len, compressed)) < sum(
        map(len, plain)
    )
    for contents in map(gzip.decompress, compressed), plain:
        assert_rows_equal(
            [
                tuple(json.loads(line).values())
                for part in contents
                for line in part.splitlines()
            ],
            expected,
        )


def test_custom_function_aggregates_by_date_and_carrier(spark, small_dir):
    def count_flights(group):
        return group.groupby(["fl_date", "carrier"], as_index=False).size()

    schema = "fl_date date, carrier string, size bigint"
    counts = flights.delays_at_top_airports(
        spark, small_dir, per_group=count_flights, per_group_schema=schema
    )
    assert_matches_sql(
        counts,
        small_dir,
        "SELECT fl_date, carrier, count(*) AS size FROM flights GROUP BY ALL",
    )
    assert_rows_equal(
        flights.delays_at_top_airports(spark, small_dir, aggregate=COUNT), counts
    )


def test_random_sample_is_reproducible_and_unbiased_across_groups(spark, sample_dir):
    all_flights = query_pandas(sample_dir, "SELECT * FROM flights")
    sample = flights.flight_random_sample(spark, sample_dir)
    all_flights["kept"] = all_flights.flight_id.isin(sample.toPandas().flight_id)
    for _, group in [
        (None, all_flights),
        *all_flights.groupby("carrier"),
        *all_flights.groupby("fl_date"),
    ]:
        assert (
            abs(group.kept.sum() - 0.02 * len(group))
            <= 5 * math.sqrt(0.0196 * len(group)) + 5
        )
    assert_rows_equal(sample, flights.flight_random_sample(spark, sample_dir))
    assert (
        sample.intersect(
            flights.flight_random_sample(spark, sample_dir, seed=21)
        ).count()
        < sample.count() / 5
    )


def test_delay_distribution_has_exact_moments_and_approximate_quantile(
    spark, dirty_dir
):
    groups = (
        query_pandas(dirty_dir, "SELECT dep_delay, arr_delay FROM flights")
        .dropna()
        .groupby("dep_delay")
        .arr_delay
    )
    distribution = flights.arrival_delay_distribution(spark, dirty_dir).collect()
    assert len(distribution) == (groups.size() > 370).sum() > 0
    for dep_delay, *moments, quantile in distribution:
        delays = groups.get_group(dep_delay)
        assert moments == pytest.approx(
            [
                len(delays),
                delays.mean(),
                delays.std(),
                delays.mean() + 0.52 * delays.std(),
            ]
        )
        assert (
            (delays < quantile).mean() - 0.01
            <= 70 / 101
            <= (delays <= quantile).mean() + 0.01
        )


@pytest.mark.parametrize("feature, error", [("distance", 0.02), ("dep_delay", 0.05)])
def test_decile_bins_have_approximate_edges_and_exact_counts(
    spark, dirty_dir, feature, error
):
    values = query_pandas(dirty_dir, f"SELECT {feature} FROM flights")[feature].dropna()
    bins = (
        flights.equal_frequency_bins(spark, dirty_dir)
        .where(f"feature = '{feature}'")
        .orderBy("bin_no")
        .collect()
    )
    edges = [row.lower_edge for row in bins] + [math.inf]
    assert len(bins) == 10 and edges[0] == values.min()
    for i, row in enumerate(bins):
        assert (
            (values < edges[i]).mean() - error
            <= i / 10
            <= (values <= edges[i]).mean() + error
        )
        assert (
            row.num_flights
            == values.between(edges[i], edges[i + 1], inclusive="left").sum()
        )


def test_logistic_model_matches_maximum_likelihood_fit(spark, sample_dir, out):
    data = query_pandas(sample_dir, LABELLED_FLIGHTS_SQL).dropna(subset="dep_hour")
    hour_indicators = [
        data.dep_hour.between(*hours) for hours in ((6, 9), (10, 16), (17, 20))
    ]
    features = np.column_stack(
        [np.ones(len(data)), data[TAKEOFF_FEATURES], *hour_indicators]
    ).astype(float)
    x = features[data.is_train]
    y = data.ontime[data.is_train].to_numpy()
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probability = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (probability * (1 - probability)) @ x, x.T @ (y - probability)
        )
    scored = (
        flights.ontime_logistic_model(spark, sample_dir, out)
        .toPandas()
        .sort_values("flight_id")
    )
    assert list(scored.flight_id) == list(data.flight_id[~data.is_train])
    assert (
        np.abs(
            scored.probability - 1 / (1 + np.exp(-features[~data.is_train] @ weights))
        ).mean()
        <= 0.001
    )
    losses = [
        row.loss
        for row in spark.table(out.table("ontime_logistic_loss"))
        .orderBy("iteration")
        .collect()
    ]
    assert len(losses) > 2 and losses == sorted(losses, reverse=True)
    assert (
        spark.table(out.table("ontime_logistic_metrics")).first().total_cancel
        == scored.cancel.sum()
    )


def test_neural_model_beats_training_mean_baseline_on_all_airports(spark, sample_dir):
    data = query_pandas(sample_dir, LABELLED_FLIGHTS_SQL)
    scored = flights.ontime_neural_model(spark, sample_dir).toPandas()
    assert (
        sorted(scored.flight_id) == list(data.flight_id[~data.is_train])
        and scored.probability.between(0, 1).all()
    )
    assert rmse(scored.ontime, scored.probability) <= 0.8 * rmse(
        scored.ontime, data.ontime[data.is_train].mean()
    )


def test_published_weights_reproduce_linear_model_predictions(spark, small_dir, out):
    scored = flights.arrival_delay_linear_model(spark, small_dir, out)
    weights = WeightTables(
        *(
            spark.table(out.table(f"delay_{kind}_weights"))
            for kind in ("numeric", "category")
        )
    )
    held_out = load_table(spark, small_dir, "flights").join(
        scored, "flight_id", "left_semi"
    )
    rescored = score_from_weights(
        held_out,
        weights,
        TAKEOFF_FEATURES,
        ["carrier", "origin", "dest"],
        "predicted_delay",
    )
    assert_rows_equal(rescored.select(scored.columns), scored)
    assert rescored.where("unknown_categories > 0").count() > 0
    delays = scored.toPandas()
    assert rmse(
        delays.arr_delay, delays.predicted_delay
    ) <= 0.55 * delays.arr_delay.std(ddof=0)


def test_all_tree_models_beat_training_mean_baseline(spark, sample_dir):
    data = query_pandas(sample_dir, LABELLED_FLIGHTS_SQL)
    metrics = flights.ontime_tree_models(spark, sample_dir).toPandas()
    assert (
        list(metrics.total_cancel + metrics.total_noncancel)
        == [(~data.is_train).sum()] * 3
    )
    assert metrics.rmse.max() <= 0.8 * rmse(
        data.ontime[~data.is_train], data.ontime[data.is_train].mean()
    )


def test_ablation_ranks_departure_delay_as_most_important_feature(spark, small_dir):
    errors = (
        flights.ontime_feature_ablation(spark, small_dir)
        .toPandas()
        .set_index("model")
        .rmse
    )
    assert (
        len(errors) == 5
        and errors.idxmax() == "without_dep_delay"
        and errors["all_inputs"] < 0.8 * errors.max()
    )


def test_flight_files_arriving_during_or_between_runs_are_counted_exactly_once(
    spark, small_dir, halves, feed, out
):
    source = feed("flights")
    options = StreamOptions(out.folder("checkpoint"), interval="0 seconds")
    source.deliver(halves[0][:100])
    query = streams.report_late_share(
        spark, str(source.folder), out.folder("streamed"), options
    )
    source.deliver(halves[0][100:])
    query.processAllAvailable()
    query.stop()
    source.deliver(halves[1])
    restart_options = StreamOptions(options.checkpoint)
    streams.report_late_share(
        spark, str(source.folder), out.folder("streamed"), restart_options
    ).awaitTermination()
    streams.report_late_share(spark, str(source.folder), out.folder("batch"))
    for folder in ("streamed", "batch"):
        report = read_csv(spark, out.folder(folder), streams.LATE_SHARE_SCHEMA)
        assert_matches_sql(report, small_dir, sql.STREAM_DAILY_LATE_SHARE_SQL)


def test_airport_delays_are_independent_of_micro_batch_boundaries(
    spark, small_dir, halves, feed, out
):
    topic = feed("flights")
    airports = load_table(spark, small_dir, "airports")
    table = out.table("delays")
    board_table = out.table("board")
    for batch in halves:
        streams.publish_airport_delays(
            topic.deliver(batch), airports, table, board_table, out.stream("s")
        ).awaitTermination()
        delete_last_commit(out.stream("s").checkpoint)
        assert spark.table(board_table).count() > 0
    windows = latest_revisions(spark, table, ["airport", "window_start"]).drop(
        "latitude", "longitude"
    )
    assert_matches_sql(windows, small_dir, sql.STREAM_AIRPORT_DELAYS_SQL)
    assert_matches_sql(
        spark.table(board_table), small_dir, sql.STREAM_AIRPORT_BOARD_SQL
    )


def test_streaming_enrichment_with_late_data_matches_batch(
    spark, small_dir, halves, feed, out
):
    all_flights, airports = (
        load_table(spark, small_dir, name) for name in ("flights", "airports")
    )
    topic = feed("flights")
    avg_delay_table = out.table("usual")
    table = out.table("streamed")
    replace_table(compute_avg_departure_delays(all_flights), avg_delay_table)
    for batch in halves:
        enrichment.enrich_takeoffs(
            topic.deliver(batch), airports, avg_delay_table, table, out.stream("s")
        ).awaitTermination()
        delete_last_commit(out.stream("s").checkpoint)
    enrichment.enrich_takeoffs(
        all_flights, airports, avg_delay_table, out.table("batch")
    )
    for result in (
        latest_revisions(spark, table, ["flight_id"]),
        spark.table(out.table("batch")),
    ):
        num_takeoffs = assert_matches_sql(
            result, small_dir, sql.STREAM_FLIGHT_ENRICHMENT_SQL
        )
    assert num_takeoffs < spark.table(table).count() < 1.2 * num_takeoffs
