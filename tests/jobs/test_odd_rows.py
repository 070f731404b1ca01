"""Hand-written edge cases that the sample tables may not contain."""

from datetime import date, timedelta

import numpy as np
import pytest

from millrace.functions.geo import bounding_box
from millrace.jobs import code, imagery, ledger, sales, visits
from millrace.jobs.imagery.population import load_density_rows, compute_zonal_stats
from millrace.jobs.paths.crossings import find_path_crossings
from millrace.jobs.prices import features as prices
from millrace.operators.series import TimeSeries
from tests.support import assert_rows_equal, utc


def line(product, band, row_no, pixels, scene_id=1, **fields) -> dict:
    scene = {
        "scene_id": scene_id,
        "product": product,
        "site": "s",
        "acquired_at": utc(2022, 1, 1, scene_id),
    }
    georeference = {"north_lat": 1.0, "west_lon": -2.0, "cell_deg": 0.5}
    return (
        scene
        | georeference
        | {"band": band, "row_no": row_no, "pixels": pixels}
        | fields
    )


def make_transaction(transaction_id, millis, payers, *payments) -> dict:
    inputs = [{"input_pubkey_base58": payer} for payer in payers]
    outputs = [
        {"output_pubkey_base58": payee, "output_satoshis": amount}
        for payee, amount in payments
    ]
    return {
        "transaction_id": transaction_id,
        "block_id": "b",
        "block_millis": millis,
        "inputs": inputs,
        "outputs": outputs,
    }


def test_run_length_encoding_splits_at_nodata_and_keeps_zeros(spark, tables):
    raster_rows = [
        line("density", "people", 0, [0, 0, None, 0, -9999, 3, 3]),
        line("density", "people", 1, []),
    ] * 2
    runs = imagery.density_raster_rectangles(spark, tables(raster_rows=raster_rows))
    assert_rows_equal(
        runs.select("start_col", "end_col", "east"),
        [(0, 2, -1.0), (3, 4, 0.0), (5, 7, 1.5)],
    )


def test_zonal_stats_exclude_cells_that_only_touch_region_boundary(
    spark, tables, frame
):
    density_rows = load_density_rows(
        spark, tables(raster_rows=[line("density", "people", 0, [1, 2, 4, 8])])
    )
    overlapping = (1, 0.0, 9.0, -1.5, -0.75)
    touching = (2, 1.0, 2.0, -2.0, 0.0)
    bounds = frame(
        "id int, s double, n double, w double, e double", overlapping, touching
    )
    zonal_stats = compute_zonal_stats(
        density_rows, bounds.select("id", bounding_box(*"snwe").alias("region")), "id"
    )
    assert_rows_equal(zonal_stats.drop("area_sqkm"), [(1, 2, 3.0)])


def test_radar_ray_matching_wraps_azimuth_and_breaks_ties_by_later_ray(spark, tables):
    def make_ray(band, row_no, azimuth, pixels):
        return line(
            "radar",
            band,
            row_no,
            pixels,
            azimuth=azimuth,
            beam_width=4.0,
            first_gate=0.0,
            gate_size=100.0,
        )

    base_rays = [
        make_ray("ref0", 0, 359.0, [50, 50, 50]),
        make_ray("ref0", 1, 90.0, [50]),
    ]
    other_rays = [
        make_ray("vel0", 0, 357.0, [9, 9, 9]),
        make_ray("vel0", 1, 1.0, [9, 0, 0]),
        make_ray("ref1", 0, 0.0, [1, 1, None]),
    ]
    echoes = imagery.radar_anomalies(spark, tables(raster_rows=base_rays + other_rays))
    assert_rows_equal(echoes.select("row_no", "gate_no", "velocity"), [(0, 0, 0.0)])


def test_custom_size_patches_match_numpy_slices(spark, tables):
    rng = np.random.default_rng(10)
    rad = rng.integers(0, 99, (13, 11))
    ltg = rng.random((13, 11)) < 0.1
    next_ltg = rng.random((13, 11)) < 0.1
    bands = [("rad", rad, 1), ("ltg", ltg, 1), ("ltg", next_ltg, 2)]
    raster_rows = [
        line("storm", band, row_no, pixels, scene_id)
        for band, grid, scene_id in bands
        for row_no, pixels in enumerate(grid.astype(float).tolist())
    ]
    expected = []
    for cy in range(3, 10, 3):
        for cx in range(3, 8, 3):
            small, big = (
                np.s_[cy - r : cy + r + 1, cx - r : cx + r + 1] for r in (1, 2)
            )
            rad_stats = [
                rad[small].mean(),
                rad[small].max(),
                rad[big].mean(),
                rad[big].max(),
            ]
            features = [*rad_stats, ltg[small].sum(), ltg[big].sum()]
            if ltg[big].any():
                expected.append(
                    (1, cy, cx, *map(float, features), bool(next_ltg[small].any()))
                )
    patches = imagery.lightning_patch_features(
        spark, tables(raster_rows=raster_rows), big_radius=2, stride=3
    )
    assert_rows_equal(patches, expected)


def test_earlier_arrival_via_longer_path_makes_more_edges_reachable(spark, tables):
    transfers = [
        make_transaction(
            "direct", 50, ["a", "a", None], ("c", 1), (None, 9), ("x", -1)
        ),
        make_transaction("first leg", 10, ["a"], ("b", 2)),
        make_transaction("second leg", 10, ["b"], ("c", 3), ("a", 0)),
        make_transaction("onward", 20, ["c"], ("d", 4), ("d", 4)),
        make_transaction("too early", 19, ["d"], ("e", 5)),
    ]
    data_dir = tables(coin_transactions=transfers * 2)
    flows = ledger.temporal_coin_flows(spark, data_dir, ["a"], utc(1970, 1, 1))
    expected = [
        ("a", "c", 1),
        ("a", "b", 2),
        ("b", "c", 3),
        ("b", "a", 0),
        ("c", "d", 4),
    ]
    assert_rows_equal(
        flows.select("input_key", "output_key", "total_satoshis"), expected
    )
    hops = ledger.trace_coin_flows(spark, data_dir, ["a"], depth=3, least_satoshis=2)
    assert_rows_equal(hops.select("output_key", "hop"), [("b", 1), ("c", 2), ("d", 3)])


def test_last_package_declaration_determines_file_package(spark, tables):
    contents = {
        "A.java": "package old;\r\npackage a.b ;\r\nimport a.b.C;\r\nimport a.b.D;\n// TODO FIXME\n// TODO",
        "B.java": "package a.b;\npackage unfinished\n import a.E;\nimport a.F\nTODO\nTODO",
    }
    files = [
        {"repo_name": "r", "file_path": path, "file_content": text}
        for path, text in contents.items()
    ]
    scores = code.packages_needing_help(spark, tables(source_files=files * 2))
    assert_rows_equal(scores.drop("score"), [("a", 2, 2), ("a.b", 2, 2)])


def test_large_transactions_list_up_to_ten_product_names_or_null(spark, tables, out):
    visit = {"full_visitor_id": "01", "visit_date": "20170101", "currency_code": "USD"}
    visit["totals"] = {"total_transaction_revenue": 1_000_000_001}
    hit = {
        "transaction_id": "t",
        "products": [{"product_name": name} for name in [*"lkjihgfedcba", "a", None]],
    }
    data_dir = tables(
        web_sessions=[
            visit | {"visit_id": 1, "hits": [hit, None]},
            visit | {"visit_id": 2},
        ]
    )
    purchases = visits.large_transactions_view(spark, data_dir, out)
    assert_rows_equal(
        purchases.select("num_products", "products_ordered"),
        [(12, "a,b,c,d,e,f,g,h,i,j"), (0, None)],
    )
    assert (
        "1000 USD"
        in spark.catalog.getTable(out.table("large_transactions")).description
    )


def test_customers_without_orders_have_null_percent_change(spark, tables):
    changes = sales.customer_period_change(
        spark, tables(customer=[{"c_custkey": 1}], orders=[])
    )
    assert_rows_equal(changes, [(1, 0.0, 0.0, 0.0, None)])


def test_finds_path_crossings_for_short_and_very_long_moves(frame, many_tasks):
    paths = {
        ("short", True): "R8 U5 L5 D3",
        ("short", False): "U7 R6 D4 L4",
        ("apart", True): "R1 L1",
    }
    paths |= {
        ("apart", False): "U1 D1",
        ("long", True): "R9000",
        ("long", False): "U1 R8500 D2",
    }
    moves = [
        (*key, i, move[0], int(move[1:]))
        for key, path in paths.items()
        for i, move in enumerate(path.split())
    ]
    moves = frame(
        "pair string, first boolean, i int, direction string, length int", *moves
    )
    assert_rows_equal(
        find_path_crossings(moves, ["pair"], "first", ["i"]),
        [("short", 2, 6, 30), ("long", 1, 8500, 17_002)],
    )


@pytest.fixture
def closes(frame):
    def build_series(**series):
        rows = [
            (symbol, date(2024, 1, 1) + timedelta(day), close)
            for symbol, values in series.items()
            for day, close in values
        ]
        return TimeSeries(
            frame("symbol string, day date, close double", *rows),
            "symbol",
            "day",
            "close",
        )

    return build_series


def test_price_direction_is_relative_to_market(closes):
    rising_prices = closes(a=enumerate([100.0, 110.0]), b=enumerate([100.0, 104.0]))
    directions = prices.build_trend_features(rising_prices).select(
        "symbol", "direction"
    )
    assert_rows_equal(
        directions, [("a", "UP"), ("b", "DOWN"), ("a", None), ("b", None)]
    )
    assert_rows_equal(
        prices.compute_direction_distribution(rising_prices).select(
            "direction", "percent"
        ),
        [("UP", 50.0), ("DOWN", 50.0)],
    )


def test_weekly_return_after_gap_is_null_and_excluded_from_rolling_mean(closes):
    returns = prices.weekly_returns(
        closes(a=[(0, 1.0), (7, np.e), (21, 1.0), (28, np.e**3)]), weeks=2
    )
    assert_rows_equal(
        returns.select("weekly_return", "rolling_mean"),
        [(None, None), (1.0, None), (None, None), (3.0, 2.0)],
    )


def test_close_regression_matches_least_squares_fit(closes):
    y = 100 + np.random.default_rng(11).normal(size=50).cumsum()
    trend = [
        1 if (np.diff(y[max(t - 4, 0) : t]) > 0).sum() >= 2 else -1
        for t in range(1, 50)
    ]
    x = np.column_stack([y[:-1], trend])
    weights = np.linalg.lstsq(x[:39], y[1:40])[0]
    errors = [
        np.sqrt(np.mean((y[40:] - y_pred) ** 2))
        for y_pred in (x[39:] @ weights, y[39:-1])
    ]
    fitted = prices.fit_close_regression(
        closes(a=enumerate(y.tolist()), lone=[(0, 1.0)])
    ).collect()
    assert [row[1:] for row in fitted] == [pytest.approx((*weights, *errors))]
