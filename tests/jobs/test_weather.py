import json
from datetime import date

import numpy as np

from millrace.jobs import weather
from millrace.jobs.weather.sql import daily_maxima_cte
from millrace.jobs.weather.stations import (
    READING_SCHEMA,
    export_weather_records,
    pivot_yearly_tables,
    summarize_station_weather,
)
from millrace.sources.catalog import replace_table
from tests.support import assert_rows_equal, rmse, query_rows

TMAX_SERIES_SQL = f"""
    WITH {daily_maxima_cte("TMAX")}
    SELECT station_id, max(obs_date), list(x ORDER BY obs_date) FROM daily GROUP BY 1 HAVING min(x) < max(x)"""


def solve_yule_walker(values: list[float], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Solve the Yule-Walker equations directly and return the autocorrelations (from lag 0) and AR coefficients."""
    centred = np.array(values) - np.mean(values)
    acf = np.array(
        [centred[lag:] @ centred[: len(centred) - lag] for lag in range(order + 1)]
    ) / (centred @ centred)
    return acf, np.linalg.solve(
        acf[np.abs(np.subtract.outer(range(order), range(order)))], acf[1:]
    )


def test_autocorrelations_match_yule_walker_reference(spark, dirty_dir):
    expected = [
        (
            station_id,
            lag,
            *(
                float(coefficients[-1])
                for coefficients in solve_yule_walker(values, lag)
            ),
        )
        for station_id, _, values in query_rows(dirty_dir, TMAX_SERIES_SQL)
        for lag in range(1, 11)
        if len(values) >= 22
    ]
    assert_rows_equal(weather.series_autocorrelation(spark, dirty_dir), expected)


def test_forecasts_match_yule_walker_reference(spark, dirty_dir):
    expected = []
    for station_id, last_date, values in query_rows(
        dirty_dir, f"{TMAX_SERIES_SQL} AND count(*) >= 10"
    ):
        phi = solve_yule_walker(values, 3)[1]
        mean = np.mean(values)
        for _ in range(2):
            values.append(float(mean + phi @ (values[:-4:-1] - mean)))
        expected.append((station_id, last_date, *phi.tolist(), *values[-2:]))
    assert_rows_equal(weather.autoregressive_forecast(spark, dirty_dir), expected)


def test_random_forest_beats_naive_forecast(spark, sample_dir):
    predictions = weather.temperature_forecast_model(spark, sample_dir).toPandas()
    assert rmse(predictions.observed, predictions.forecast) < rmse(
        predictions.observed, predictions.naive_forecast
    )


def test_record_temperatures_are_in_fahrenheit(frame):
    daily_rows = [("x", 4.0, 7.5, 0.1), ("x", 3.5, 6.0, 0.3), ("y", 12.5, 17.5, 0.5)]
    summary_df = summarize_station_weather(
        frame("station_id string, tmin double, tmax double, prcp double", *daily_rows)
    )
    assert_rows_equal(summary_df, [("x", 38.3, 45.5, 0.4), ("y", 54.5, 63.5, 0.5)])


def test_export_excludes_flagged_and_duplicate_readings(spark, tmp_path, out):
    lines = [
        f"a,2021-01-01,{reading},,"
        for reading in ("PRCP,10,", "PRCP,30,", "TMAX,999,X")
    ] + ["b,2021-01-01,WT01,1,,,"]
    (tmp_path / "readings.csv").write_text("\n".join(lines))
    export_weather_records(spark, str(tmp_path), out.folder("records"))
    exported = [
        json.loads(row.value)
        for row in spark.read.text(out.folder("records")).collect()
    ]
    assert exported == [
        {
            "station_id": "a",
            "record_low": None,
            "record_high": None,
            "total_precip": 3.0,
        }
    ]


def test_pivot_keeps_days_with_only_a_weather_type(spark, frame, out):
    for year in (2021, 2022):
        replace_table(
            frame(READING_SCHEMA, ("a", date(year, 1, 1), "WT03")),
            out.table(f"readings{year}"),
        )
    pivoted_df = pivot_yearly_tables(spark, out.table("readings*"), "2022")
    assert_rows_equal(
        pivoted_df, [("a", date(2022, 1, 1), "2022", None, None, None, True)]
    )
