"""DuckDB reference queries for the road sensor jobs."""

READINGS_CTE = r"""
fields AS (SELECT DISTINCT message_id, publish_time, string_split(payload, ',') AS f FROM lane_readings),
readings AS MATERIALIZED (
    SELECT message_id, publish_time, f, array_to_string(f[2:6], ',') AS sensor_id,
           array_to_string(f[2:5], ',') AS location_key, try_cast(f[1] AS TIMESTAMP) AS reading_time,
           try_cast(f[2] AS DOUBLE) AS latitude, try_cast(f[3] AS DOUBLE) AS longitude, f[4] AS highway,
           f[5] AS direction, try_cast(f[6] AS INTEGER) AS lane, try_cast(f[7] AS DOUBLE) AS speed
    FROM fields
    WHERE len(f) = 7 AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d') AND reading_time IS NOT NULL
      AND regexp_full_match(f[6], '[+-]?\d+') AND lane + latitude + longitude + speed IS NOT NULL),
windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, reading_time) - to_minutes(unnest([0, 30])) AS window_start
    FROM readings)"""

STREAM_CURRENT_CONDITIONS_SQL = f"""
WITH {READINGS_CTE}
SELECT message_id, sensor_id, reading_time, latitude, longitude, highway, direction, lane, speed
FROM readings QUALIFY reading_time = max(reading_time) OVER (PARTITION BY sensor_id)"""

STREAM_AVERAGE_SPEEDS_SQL = f"""
WITH {READINGS_CTE}
SELECT sensor_id, window_start, count(*) AS readings, avg(speed) AS avg_speed, max(speed) AS max_speed
FROM windowed GROUP BY ALL"""

STREAM_SLOWDOWN_ALERTS_SQL = f"""
WITH {READINGS_CTE}
SELECT window_start, message_id, location_key, reading_time, lane, speed, avg(speed) OVER w AS avg_speed
FROM windowed WINDOW w AS (PARTITION BY location_key, window_start)
QUALIFY 2 * f[7]::DECIMAL(18, 6) * count(*) OVER w < sum(f[7]::DECIMAL(18, 6)) OVER w"""

STREAM_SENSOR_CELLS_SQL = f"""
WITH {READINGS_CTE},
writes AS (
    SELECT concat_ws('#', highway, direction, f[6], 9223372036854775807 - epoch_ms(reading_time)) AS row_key,
           unnest(['timestamp', 'latitude', 'longitude', 'highway', 'direction', 'lane', 'speed', 'sensorId'])
               AS qualifier,
           unnest(list_append(f, sensor_id)) AS cell_value, reading_time, publish_time, message_id
    FROM readings)
SELECT row_key, qualifier, 'lane' AS family, reading_time AS cell_time, cell_value FROM writes WHERE cell_value != ''
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY publish_time DESC, message_id DESC) = 1"""
