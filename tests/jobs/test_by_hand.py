"""Test jobs on small inputs against hand-computed results, independently of the jobs' reference SQL."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from millrace.jobs import code, flights, imagery, ledger, sales, visits, weather
from millrace.jobs.flights.evaluation import DEFAULT_ONTIME_MODEL
from millrace.jobs.flights.streams import score_flight_events
from millrace.jobs.ledger import flows
from millrace.streaming.sinks import read_sink
from tests.support import assert_rows_equal, delete_last_commit, utc

TRAIN_DAY = date(2023, 3, 1)
EVAL_DAY = date(2023, 3, 4)
COMPLETED_FLIGHT_FLAGS = {"cancelled": "0.00", "diverted": "0.00"}


def make_flight(dep_delay, arr_delay, day=TRAIN_DAY, **overrides) -> dict:
    return {
        "fl_date": day,
        "dep_delay": dep_delay,
        "arr_delay": arr_delay,
        **COMPLETED_FLIGHT_FLAGS,
        **overrides,
    }


def test_cancel_decision_selects_first_delay_bin_with_enough_flights_and_under_70_percent_on_time(
    spark, tables
):
    def make_delay_bin(dep_delay, num_on_time, num_late, **overrides):
        return [
            make_flight(dep_delay, arr_delay, **{"distance": 368} | overrides)
            for arr_delay in [14] * num_on_time + [15] * num_late
        ]

    ineligible_flights = (
        make_delay_bin(0, 14, 6)
        + make_delay_bin(11, 0, 10)
        + make_delay_bin(12, 0, 11, day=EVAL_DAY)
    )
    data_dir = tables(
        flights=ineligible_flights
        + make_delay_bin(13, 6, 6)
        + make_delay_bin(14, 0, 11)
        + make_delay_bin(19, 0, 11, distance=1218)
    )
    assert_rows_equal(
        flights.cancel_decision_table(spark, data_dir),
        [(575, 14, 12, 0.5), (9999, 9999, 11, 0.0)],
    )


def test_contingency_counts_change_when_threshold_exceeds_delay(spark, tables):
    data_dir = tables(
        flights=[
            make_flight(0, 14),
            make_flight(12, 15),
            make_flight(20, 0),
            make_flight(None, 0),
            make_flight(30, 40, EVAL_DAY),
        ]
    )
    expected = [("train", t, 1, int(t > 12), 1, int(t <= 12)) for t in range(10, 21)]
    assert_rows_equal(
        flights.delay_contingency(spark, data_dir),
        expected + [("eval", t, 0, 0, 0, 1) for t in range(10, 21)],
    )


def test_posterior_includes_only_delays_with_over_100_flights(spark, tables):
    groups = [
        (0, 0, 150),
        (0, None, 50),
        (None, 0, 30),
        (None, 15, 120),
        (60, 60, 150),
        (5, 0, 100),
    ]
    data_dir = tables(
        flights=[
            make_flight(dep_delay, arr_delay)
            for dep_delay, arr_delay, n in groups
            for _ in range(n)
        ]
    )
    expected = [
        (0.0, 200, 150, 0.4, 150 / 180, 0.36, 0.75),
        (None, 150, 30, 0.3, 30 / 180, 0.36, 0.2),
    ]
    assert_rows_equal(flights.ontime_posterior(spark, data_dir), expected)


def test_average_delays_use_only_training_days(spark, tables):
    departures = [
        ("2400", 2, 14),
        ("0059", 6, None),
        ("0030", 90, 15, EVAL_DAY),
        ("0100", 1, 0, EVAL_DAY),
    ]
    records = [
        make_flight(
            *flight_args,
            flight_id=flight_id,
            dep_time=dep_time,
            taxi_out=10,
            origin="A",
        )
        for flight_id, (dep_time, *flight_args) in enumerate(
            [*departures, ("030", 50, 0, TRAIN_DAY)]
        )
    ]
    examples_df = flights.flight_training_set(spark, tables(flights=records))
    expected = [
        (0, "train", 1, 0, 14.0),
        (2, "eval", 0, 0, 14.0),
        (3, "eval", 1, 1, 0.0),
    ]
    assert_rows_equal(
        examples_df.select(
            "flight_id", "data_split", "ontime", "dep_hour", "avg_dep_delay"
        ),
        expected,
    )


def test_flight_events_are_scored_exactly_once_after_crash_recovery(spark, feed, out):
    source = feed("flights")
    options = out.stream("s")
    event_times = {"wheels_off": "0900", "arr_time": "1100"}
    zero_logit_flight = make_flight(
        0, 15, flight_id=1, taxi_out=33, distance=1000, **event_times
    )
    second_batch = [
        make_flight(None, None, flight_id=2, **event_times),
        make_flight(0, 0, flight_id=3, diverted="1.00", wheels_off="0900"),
    ]
    for batch in ([zero_logit_flight], second_batch):
        score_flight_events(
            source.deliver(batch), DEFAULT_ONTIME_MODEL, out.table("t"), options
        ).awaitTermination()
        delete_last_commit(options.checkpoint)
    takeoffs = [(1, "wheelsoff", 0.5), (2, "wheelsoff", None), (3, "wheelsoff", None)]
    assert_rows_equal(
        read_sink(spark, out.table("t")),
        [*takeoffs, (1, "arrived", 0.0), (2, "arrived", 1.0)],
    )


def test_airport_coverage_includes_unmatched_versions_from_both_tables(spark, tables):
    airport_rows = [
        {"airport": "A", "airport_seq_id": version} for version in range(11)
    ]
    flight_rows = [
        {
            "origin": "A",
            "origin_airport_seq_id": version,
            "dest": "A",
            "dest_airport_seq_id": 99,
        }
        for version in range(10)
    ]
    coverage_df = flights.airport_coverage(
        spark, tables(airports=airport_rows, flights=flight_rows)
    )
    assert_rows_equal(
        coverage_df,
        [
            *[("A", version, 1, 1) for version in range(10)],
            ("A", 10, 1, 0),
            ("A", 99, 0, 10),
        ],
    )


def test_covariances_are_numerically_stable_and_require_two_flights(
    spark, tables, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    delays = [("A", 1, 2), ("A", 2, 6), ("A", 3, 4), ("A", 9, None), ("B", 5, 5)]
    data_dir = tables(
        flights=[
            make_flight(
                1e9 + dep_delay, arr_delay, carrier=carrier, distance=1, taxi_out=1
            )
            for carrier, dep_delay, arr_delay in delays
        ]
    )
    covariances_df = flights.carrier_delay_covariances(spark, data_dir).filter(
        "column_b = 'dep_delay'"
    )
    expected = [
        row
        for column in ("arr_delay", "dep_delay")
        for row in [("A", column, 3, 1.0), ("B", column, 1, None)]
    ]
    assert_rows_equal(
        covariances_df.select("carrier", "column_a", "num_flights", "covariance"),
        expected,
    )


def make_order_tables(*line_items: tuple) -> dict:
    """Build input tables with one order for customer 1 per (date, part, quantity, price, return flag) line item."""
    columns = ["l_partkey", "l_quantity", "l_extendedprice", "l_returnflag"]
    return {
        "orders": [
            {"o_orderkey": i, "o_custkey": 1, "o_orderdate": datetime(*item[0])}
            for i, item in enumerate(line_items)
        ],
        "lineitem": [
            {"l_orderkey": i, **dict(zip(columns, item[1:]))}
            for i, item in enumerate(line_items)
        ],
    }


def test_customer_features_end_at_cutoff_and_target_ends_at_horizon(spark, tables):
    history = [
        ((2000, 8, day), 1, *measures)
        for day, *measures in [(1, 2, 10), (1, 4, None), (21, 2, 30), (30, 0, 5)]
    ]
    order_tables = make_order_tables(
        *history, ((2000, 11, 30), 1, 1, 100), ((2000, 12, 1), 1, 1, 1000)
    )
    features_df = sales.customer_value_features(
        spark, tables(**order_tables, customer=[{"c_custkey": 1, "c_nationkey": 7}])
    )
    assert_rows_equal(features_df, [(1, 7, 2, 4.0, 20.0, 20, 11, 140.0, "TEST")])


def test_sales_decline_is_net_of_returns_and_exceeds_10_percent(spark, tables):
    last_year = (1999, 12, 31)
    this_year = (2000, 1, 1)
    line_items = [(last_year, part, 10, 100) for part in (1, 2, 3)]
    line_items += [
        (this_year, 1, 8, 70),
        (this_year, 1, 5, 50, "R"),
        (this_year, 2, 9, 10),
    ]
    parts = [
        {"p_partkey": part, "p_brand": f"b{part}", "p_type": "t"} for part in (1, 2, 3)
    ]
    declines_df = sales.yearly_sales_decline(
        spark, tables(**make_order_tables(*line_items), part=parts)
    )
    assert_rows_equal(declines_df, [("b1", "t", 10.0, 8.0, -2.0, -30.0)])


def test_dwell_time_ends_at_next_page_view_regardless_of_content(spark, tables):
    def make_hit(hit_number, hit_time, *article_ids, hit_type="PAGE"):
        dimensions = [
            {"dim_index": 10, "dim_value": article_id} for article_id in article_ids
        ] + [{"dim_index": 7, "dim_value": "z"}]
        return {
            "hit_number": hit_number,
            "hit_time": hit_time,
            "hit_type": hit_type,
            "custom_dimensions": dimensions,
        }

    hits = [
        make_hit(5, 900, "last"),
        make_hit(1, 0, "10", "9"),
        make_hit(2, 50, "x", hit_type="EVENT"),
        make_hit(4, 300, "b"),
        make_hit(3, 300),
    ]
    data_dir = tables(
        web_sessions=[
            {"full_visitor_id": "01", "visit_id": 1, "hits": hits},
            {"visit_id": 2},
        ]
    )
    assert_rows_equal(
        visits.article_dwell_time(spark, data_dir),
        [("01", 1, 1, "9", 300), ("01", 1, 4, "b", 0)],
    )


def test_vegetation_index_uses_scene_with_lowest_cloud_cover(spark, tables):
    base_row = {
        "product": "land",
        "site": "s",
        "south_lat": -21,
        "north_lat": -20,
        "west_lon": 55,
        "east_lon": 56,
    }
    base_row |= {"row_no": 0, "acquired_at": utc(2022, 3, 1)}
    bands = {"red": [1, 3, 0, None, 1], "nir": [2, 1, 0, 1]}
    raster_rows = [
        {
            **base_row,
            "scene_id": scene_id,
            "cloud_cover": cloud_cover,
            "band": band,
            "pixels": pixels,
        }
        for scene_id, cloud_cover in ((1, 9), (2, 5), (3, 5), (4, None))
        for band, pixels in bands.items()
    ]
    ndvi_df = imagery.monthly_vegetation_index(spark, tables(raster_rows=raster_rows))
    assert_rows_equal(
        ndvi_df,
        [
            (2, 0, col_no, "2022-03", "s", ndvi)
            for col_no, ndvi in enumerate([33, 0, None, None])
        ],
    )


def test_storm_crop_includes_pixel_centres_within_10_degrees_in_same_hour(
    spark, tables
):
    base_row = {
        "product": "storm",
        "site": "s",
        "band": "rad",
        "north_lat": 5,
        "west_lon": 0,
        "cell_deg": 5,
        "row_no": 0,
    }
    base_row |= {
        "scene_id": 1,
        "acquired_at": utc(2022, 1, 1, 3, 59),
        "pixels": [9, -1, 100, None, 9000, 9],
    }
    track = {
        "site": "t",
        "scene_id": 2,
        "band": "ltg",
        "acquired_at": utc(2022, 1, 1, 3),
    }
    track |= {"track_lat": 0, "track_lon": 17.5}
    raster_rows = [
        base_row,
        base_row | track,
        base_row | {"row_no": 3},
        base_row | {"scene_id": 3, "acquired_at": utc(2022, 1, 1, 4)},
    ]
    crops_df = imagery.storm_track_crops(spark, tables(raster_rows=raster_rows))
    expected = [
        ("t", 1, 0, 1, 0.0),
        ("t", 1, 0, 2, math.sqrt(30 * math.pi / 663.274497)),
        ("t", 1, 0, 4, 1.0),
    ]
    assert_rows_equal(
        crops_df.select("track_site", "scene_id", "row_no", "col_no", "brightness"),
        expected,
    )


def make_transaction(
    transaction_id: str, block_millis: int, input_addresses: list, outputs: list[tuple]
) -> dict:
    return {
        "transaction_id": transaction_id,
        "block_id": "b",
        "block_millis": block_millis,
        "inputs": [
            {"input_pubkey_base58": address, "input_sequence_number": i}
            for i, address in enumerate(input_addresses)
        ],
        "outputs": [
            {"output_pubkey_base58": address, "output_satoshis": amount}
            for address, amount in outputs
        ],
    }


SAMPLE_TRANSACTIONS = [
    *[make_transaction("t2", 1000, ["x", "x", None], [("y", 50_000_000), ("x", None)])]
    * 2,
    make_transaction("t1", 2000, [], [("y", 7), ("y", 50_000_000)]),
    {"transaction_id": "t3", "block_id": "empty", "block_millis": 0},
]


def test_block_summary_deduplicates_transactions_and_breaks_ties_by_id(spark, tables):
    expected = [
        ("b", datetime(1970, 1, 1, 0, 0, 1), 2, 3, 4, 2, 100_000_007, "t1", 1, 0.5),
        ("empty", datetime(1970, 1, 1), 1, 0, 0, None, None, None, None, None),
    ]
    assert_rows_equal(
        ledger.block_summary(spark, tables(coin_transactions=SAMPLE_TRANSACTIONS)),
        expected,
    )


def test_address_statements_preserve_duplicates_nulls_and_order(spark, tables):
    expected = [
        ("x", ["t2", "t2"], ["t2"], [None]),
        ("y", [], ["t2", "t1", "t1"], [50_000_000, 7, 50_000_000]),
    ]
    assert_rows_equal(
        ledger.address_statements(spark, tables(coin_transactions=SAMPLE_TRANSACTIONS)),
        expected,
    )


def test_high_fanout_transaction_is_exploded_across_multiple_partitions(
    spark, tables, monkeypatch
):
    captured_dfs = []
    original_before_expansion = flows.before_expansion
    monkeypatch.setattr(flows, "TILE_SIDE", 8)
    monkeypatch.setattr(
        flows,
        "before_expansion",
        lambda tiles_df: captured_dfs.append(original_before_expansion(tiles_df))
        or captured_dfs[-1],
    )
    input_addresses = [f"in{i}" for i in range(30)]
    data_dir = tables(
        coin_transactions=[
            make_transaction(
                "t", 1, input_addresses, [(f"out{i}", i) for i in range(30)]
            )
        ]
    )
    assert (
        flows.trace_coin_flows(spark, data_dir, input_addresses, depth=1).count() == 900
    )
    assert (
        captured_dfs[0].count() == 16
        and captured_dfs[0].select(F.spark_partition_id()).distinct().count() > 4
    )


def make_daily_observations(element_code: str, *readings: tuple) -> list[dict]:
    return [
        {
            "station_id": "s",
            "element_code": element_code,
            "obs_date": date(2022, 1, day),
            "obs_value": value,
        }
        | {"qflag": quality_flag or None}
        for day, value, quality_flag in readings
    ]


def test_daily_deltas_span_date_gaps_and_can_be_negative(spark, tables):
    readings = make_daily_observations(
        "PACC",
        (1, 10, ""),
        (1, 12, ""),
        (2, 99, "X"),
        (5, 20, ""),
        (6, 18, ""),
        (7, None, ""),
    )
    deltas_df = weather.running_totals_to_daily(
        spark, tables(station_readings=readings)
    ).drop("station_id", "obs_date")
    assert_rows_equal(
        deltas_df,
        [(12.0, None, 18.0, False), (20.0, 8.0, 18.0, False), (18.0, -2.0, 18.0, True)],
    )


def test_exponential_smoothing_selects_alpha_with_lowest_forecast_error(spark, tables):
    readings = make_daily_observations(
        "TMAX", (9, 3, ""), (1, 0, ""), (2, 10, ""), (2, 4, ""), (3, 99, "X")
    )
    data_dir = tables(
        station_readings=[*readings, readings[0] | {"station_id": "lone"}]
    )
    expected = [
        (0.0, 0.3, None, 0.0),
        (10.0, 0.3, 0.0, 3.0),
        (3.0, 0.3, 3.0, 3.0),
        (3.0, 0.1, None, 3.0),
    ]
    assert_rows_equal(
        weather.station_smoothing_forecast(spark, data_dir).drop(
            "station_id", "obs_date"
        ),
        expected,
    )


def test_comment_delimiters_inside_literals_and_comments_are_ignored(spark, tables):
    lines = [
        'a = "// \\" /*"; // TODO one\r',
        "b = '\"'; /*/ // two",
        'FIXME */ c = "open \\',
        "/**/ // todo\n/* end",
    ]
    java_file = {
        "repo_name": "r",
        "file_path": "A.java",
        "file_content": "\n".join(lines),
    }
    other_files = [
        java_file | {"file_path": "A.py"},
        java_file | {"file_path": "B.java", "file_content": ""},
    ]
    data_dir = tables(source_files=[java_file, java_file, *other_files])
    expected = [
        (1, "// TODO one", True),
        (2, "/*/ // two\nFIXME */", True),
        (4, "/**/", False),
        (4, "// todo", False),
    ]
    comments_df = code.source_comments(spark, data_dir).drop("repo_name", "file_path")
    assert_rows_equal(
        comments_df,
        [
            (comment_no, *row)
            for comment_no, row in enumerate([*expected, (5, "/* end", False)], 1)
        ],
    )
