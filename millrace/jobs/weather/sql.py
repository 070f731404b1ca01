"""DuckDB reference queries for the weather jobs."""


def daily_maxima_cte(element: str) -> str:
    """Build the `daily` CTE, with the maximum unflagged value `x` of `element` per station and day."""
    return f"""
    daily AS (
        SELECT station_id, obs_date, max(obs_value) AS x FROM station_readings
        WHERE element_code = '{element}' AND qflag IS NULL AND obs_value IS NOT NULL GROUP BY ALL)"""


STATION_WINDOW_CLAUSE = "WINDOW w AS (PARTITION BY station_id ORDER BY obs_date)"

ROLLING_FORECAST_EXAMPLES_SQL = f"""
WITH {daily_maxima_cte("TMAX")},
examples AS (
    SELECT station_id, obs_date AS pred_date, list(x) OVER (w ROWS BETWEEN 15 PRECEDING AND 2 PRECEDING) AS history,
           x AS label_0, lead(x) OVER w AS label_1
    FROM daily {STATION_WINDOW_CLAUSE})
SELECT *, list_avg(history) AS hist_mean, list_stddev_samp(history) AS hist_std, list_min(history) AS hist_min,
       list_max(history) AS hist_max,
       {", ".join(f"list_aggregate(history, 'quantile_cont', 0.{p}) AS p{p}" for p in (10, 30, 50, 70, 90))},
       dayofyear(pred_date)::INT AS doy, day(pred_date)::INT AS dom, month(pred_date)::INT AS pred_month,
       year(pred_date)::INT AS pred_year,
       len([d FOR d IN range(7) IF strftime(pred_date + d::INT, '%m%d') IN ('0101', '0704', '1111', '1225')])::INT
           AS n_holidays
FROM examples WHERE len(history) = 14 AND label_1 IS NOT NULL"""

SEASONAL_DECOMPOSITION_SQL = f"""
WITH {daily_maxima_cte("TMAX")},
trended AS (
    SELECT station_id, obs_date, x AS observed, (row_number() OVER w - 1) % 365 AS phase,
           IF(count(*) OVER centred = 365, avg(x) OVER centred, NULL) AS trend
    FROM daily {STATION_WINDOW_CLAUSE}, centred AS (w ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY station_id) >= 730),
effects AS (SELECT station_id, phase, avg(observed - trend) AS effect FROM trended GROUP BY ALL),
seasons AS (SELECT station_id, phase, effect - avg(effect) OVER (PARTITION BY station_id) AS seasonal FROM effects)
SELECT station_id, obs_date, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trended JOIN seasons USING (station_id, phase)"""

SERIES_STATIONARITY_SQL = f"""
WITH {daily_maxima_cte("TMAX")},
steps AS (SELECT station_id, lag(x) OVER w AS level, x - level AS step FROM daily {STATION_WINDOW_CLAUSE}),
fits AS (
    SELECT station_id, count(step) AS num_steps, IF(min(level) < max(level), regr_slope(step, level), NULL) AS slope,
           avg(step) - slope * avg(level) AS intercept, regr_sxx(step, level) AS sxx
    FROM steps GROUP BY station_id HAVING count(*) >= 10),
errors AS (
    SELECT station_id, sum((step - intercept - slope * level) ** 2) AS ssr
    FROM steps JOIN fits USING (station_id) GROUP BY ALL)
SELECT station_id, num_steps, slope, IF(ssr > 1e-9, slope / sqrt(ssr / (num_steps - 2) / sxx), NULL) AS df_statistic
FROM fits JOIN errors USING (station_id)"""

RAINFALL_EXPONENTIALITY_SQL = f"""
WITH {daily_maxima_cte("PRCP")},
wet AS (SELECT *, x / avg(x) OVER (PARTITION BY station_id) AS y FROM daily WHERE x > 0)
SELECT station_id, count(*) AS wet_days, avg(x) AS mean_value, count(*) + sum((1 - y) * ln(y)) AS cox_oakes
FROM wet GROUP BY station_id HAVING wet_days >= 2"""

RUNNING_TOTALS_TO_DAILY_SQL = f"""
WITH {daily_maxima_cte("PACC")}
SELECT station_id, obs_date, x AS running_total, x - lag(x) OVER w AS daily_change,
       arg_max(x, obs_date) OVER (PARTITION BY station_id) AS latest_total, lead(x) OVER w IS NULL AS is_latest
FROM daily {STATION_WINDOW_CLAUSE}"""

NEAREST_STATIONS_SQL = """
WITH places AS (
    SELECT station_id, latitude, longitude,
           6371 * acos(least(1, sin(radians(42)) * sin(radians(latitude))
               + cos(radians(42)) * cos(radians(latitude)) * cos(radians(longitude + 87.9)))) AS dist_km
    FROM station_readings WHERE latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC, latitude DESC, longitude DESC) = 1)
SELECT *, (row_number() OVER (ORDER BY dist_km, station_id))::INT AS distance_rank
FROM places QUALIFY distance_rank <= 1000"""
