"""DuckDB reference queries for the taxi jobs."""

from millrace.jobs.sql import portable_hash_sql, rounded_ratio_sql

PICKUP_HASH_EXPR = portable_hash_sql(
    "strftime(pickup_datetime::TIMESTAMP, '%Y-%m-%d %H:%M:%S')"
)

CLEAN_TRIPS_CTE = """
clean AS (
    SELECT DISTINCT * REPLACE (pickup_datetime::TIMESTAMP AS pickup_datetime) FROM taxi_trips
    WHERE trip_distance > 0 AND passenger_count > 0 AND fare_amount >= 2.5 AND fare_amount < 200
      AND pickup_longitude > -78 AND pickup_longitude < -70 AND dropoff_longitude > -78 AND dropoff_longitude < -70
      AND pickup_latitude > 37 AND pickup_latitude < 45 AND dropoff_latitude > 37 AND dropoff_latitude < 45)"""

TRAFFIC_WINDOWS_CTE = """
trips AS (
    SELECT DISTINCT trip_id, publish_time::TIMESTAMP AS published, pickup_datetime::TIMESTAMP AS picked_up
    FROM taxi_trips),
windows AS (
    SELECT window_start, window_start + INTERVAL 300 SECONDS AS window_end, count(*) AS trips_last_5min
    FROM (SELECT time_bucket(INTERVAL 15 SECONDS, published) - to_seconds(unnest(range(0, 300, 15))) AS window_start
          FROM trips)
    GROUP BY ALL)"""

TAXI_FARE_FEATURES_SQL = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT trip_id, fare_amount + tolls_amount AS total_fare, (dayofweek(pickup_datetime) + 1)::INT AS day_of_week,
       hour(pickup_datetime)::INT AS hour_of_day, (day_of_week * 24 + hour_of_day)::VARCHAR AS day_hour,
       pickup_longitude - dropoff_longitude AS londiff, pickup_latitude - dropoff_latitude AS latdiff,
       sqrt(londiff * londiff + latdiff * latdiff) AS dist, passenger_count
FROM clean"""

TAXI_HASH_SAMPLE_SPLIT_SQL = f"""
WITH {CLEAN_TRIPS_CTE}, keyed AS (SELECT *, {PICKUP_HASH_EXPR} AS v FROM clean)
SELECT trip_id, CASE WHEN v % 1000 < 700 THEN 'TRAIN' WHEN v % 1000 < 850 THEN 'VALID' ELSE 'TEST' END AS phase,
       pickup_datetime, fare_amount
FROM keyed WHERE v % 10 = 1"""

TAXI_FITTED_TRANSFORM_SQL = f"""
WITH filled AS (
    SELECT DISTINCT trip_id, IF({PICKUP_HASH_EXPR} % 100 < 70, 'train', 'eval') AS data_split,
           coalesce(trip_distance, 0) AS d, coalesce(passenger_count, 0) AS p, coalesce(company, '') AS company
    FROM taxi_trips),
train AS (SELECT * FROM filled WHERE data_split = 'train'),
vocabulary AS (
    SELECT company, row_number() OVER (ORDER BY count(*) DESC, company) - 1 AS code FROM train GROUP BY company)
SELECT trip_id, data_split,
       coalesce((d - (SELECT avg(d) FROM train)) / (SELECT nullif(stddev_pop(d), 0) FROM train), 0) AS distance_z,
       coalesce((p - (SELECT avg(p) FROM train)) / (SELECT nullif(stddev_pop(p), 0) FROM train), 0) AS passengers_z,
       coalesce(code, (SELECT count(*) FROM vocabulary)) AS company_code
FROM filled LEFT JOIN vocabulary USING (company)"""

TAXI_FEATURE_CROSSES_SQL = f"""
WITH {CLEAN_TRIPS_CTE},
coordinates AS (
    UNPIVOT (SELECT trip_id, pickup_datetime, COLUMNS('.*itude') FROM clean) ON COLUMNS('.*itude') INTO NAME c VALUE x),
buckets AS (
    SELECT *, 1 + coalesce(floor(9 * ((x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0))), 0)::INT AS b
    FROM coordinates WINDOW w AS (PARTITION BY c)),
cells AS (
    SELECT trip_id, pickup_datetime, string_agg(b, '_' ORDER BY c) FILTER (c LIKE 'pickup%') AS pickup_cell,
           string_agg(b, '_' ORDER BY c) FILTER (c LIKE 'dropoff%') AS dropoff_cell
    FROM buckets GROUP BY ALL)
SELECT trip_id, pickup_cell, dropoff_cell,
       ({portable_hash_sql("pickup_cell || '_' || dropoff_cell")} % 10000)::INT AS route_bucket,
       ({portable_hash_sql("(dayofweek(pickup_datetime) + 1) || '_' || hour(pickup_datetime)")} % 168)::INT AS time_bucket
FROM cells"""

TAXI_BASELINE_METRICS_SQL = f"""
WITH {CLEAN_TRIPS_CTE}, scored AS (SELECT fare_amount AS y, 2.5 + 2.5 * trip_distance AS f FROM clean)
SELECT count(*) AS num_trips, sqrt(avg((y - f) ** 2)) AS rmse, avg(abs(y - f)) AS mae,
       avg(abs(ln(1 + f) - ln(1 + y))) AS malr
FROM scored"""

TYPED_PARQUET_EXPORT_SQL = """
SELECT trip_id, pickup_datetime::TIMESTAMP AS pickup_datetime, pickup_datetime::DATE AS pickup_date, passenger_count,
       trip_distance, fare_amount::DECIMAL(38, 9) AS fare, payment_type = 'CRD' AS paid_by_card, company
FROM taxi_trips"""

DELIVERY_LATENCY_SQL = f"""
WITH seconds AS (
    SELECT floor(epoch(pickup_datetime))::BIGINT AS sent, floor(epoch(publish_time))::BIGINT AS arrived FROM taxi_trips)
SELECT count(*) AS instance_count, max(arrived) - min(sent) AS total_time_sec, min(arrived - sent) AS min_latency_sec,
       max(arrived - sent) AS max_latency_sec, {rounded_ratio_sql("sum(arrived - sent)", "count(*)")} AS avg_latency_sec
FROM seconds"""

STREAM_TRIPS_LAST_5MIN_SQL = f"WITH {TRAFFIC_WINDOWS_CTE} SELECT * FROM windows"

TAXI_LATEST_TRAFFIC_SQL = f"""
WITH {TRAFFIC_WINDOWS_CTE}
SELECT trip_id, trips_last_5min,
       (SELECT arg_max(trips_last_5min, window_end) FROM windows
        WHERE window_end <= (SELECT max(published) FROM trips)) AS latest_trips_last_5min
FROM trips ASOF LEFT JOIN windows ON picked_up >= window_end"""
