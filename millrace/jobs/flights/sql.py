"""DuckDB reference queries for the flight jobs."""

from millrace.jobs.sql import portable_hash_sql

TRAIN_DAY_CONDITION = f"{portable_hash_sql('fl_date::VARCHAR')} % 100 < 70"
COMPLETED_CONDITION = "cancelled = '0.00' AND diverted = '0.00'"
HAS_FEATURES_CONDITION = "dep_delay + taxi_out + distance IS NOT NULL"
DEP_HOUR_EXPR = "IF(regexp_full_match(dep_time, '[0-9]{4}'), try_cast(dep_time[1:2] AS INT) % 24, NULL)"


def _ontime_probability_sql(
    dep_delay: str = "dep_delay", taxi_out: str = "taxi_out", distance: str = "distance"
) -> str:
    return f"(1 / (1 + exp(-(6 - 0.19 * {dep_delay} - 0.2 * {taxi_out} + 0.0006 * {distance}))))"


def _hhmm_to_utc_sql(column: str, prefix: str) -> str:
    seconds = f"try_cast({column}[1:2] AS INT) * 3600 + try_cast({column}[3:4] AS INT) * 60 - {prefix}_tzoffset"
    return f"IF(regexp_full_match({column}, '[0-9]{{4}}'), fl_date + to_seconds({seconds}), NULL) AS {column}"


def _airport_location_sql(prefix: str) -> str:
    is_unmatched = f"{prefix}.airport_seq_id IS NULL"
    midnight = f"timezone(IF({is_unmatched}, 'America/Chicago', {prefix}.time_zone), fl_date::TIMESTAMP)"
    return f"""IF({is_unmatched}, 37.52, {prefix}.latitude) AS {prefix}_lat,
        IF({is_unmatched}, -92.17, {prefix}.longitude) AS {prefix}_lon,
        (epoch(fl_date) - epoch({midnight}))::INT AS {prefix}_tzoffset"""


def _midnight_rollover_sql(column: str) -> str:
    return (
        f"IF({column} < dep_time, {column} + INTERVAL 24 HOURS, {column}) AS {column}"
    )


UTC_FLIGHTS_CTE = f"""
placed AS (
    SELECT flights.*, {DEP_HOUR_EXPR} AS dep_hour, {_airport_location_sql("dep")}, {_airport_location_sql("arr")}
    FROM flights LEFT JOIN airports dep ON origin_airport_seq_id = dep.airport_seq_id
                 LEFT JOIN airports arr ON dest_airport_seq_id = arr.airport_seq_id),
same_day AS (
    SELECT * REPLACE (
        {_hhmm_to_utc_sql("crs_dep_time", "dep")}, {_hhmm_to_utc_sql("dep_time", "dep")}, {_hhmm_to_utc_sql("wheels_off", "dep")},
        {_hhmm_to_utc_sql("wheels_on", "arr")}, {_hhmm_to_utc_sql("crs_arr_time", "arr")}, {_hhmm_to_utc_sql("arr_time", "arr")})
    FROM placed),
utc AS (
    SELECT * REPLACE ({_midnight_rollover_sql("wheels_off")}, {_midnight_rollover_sql("wheels_on")},
                      {_midnight_rollover_sql("crs_arr_time")}, {_midnight_rollover_sql("arr_time")})
    FROM same_day)"""

SCORED_FLIGHTS_CTE = f"""
scored AS (
    SELECT *, {_ontime_probability_sql()} AS p, (arr_delay < 15)::INT AS ontime FROM flights
    WHERE {COMPLETED_CONDITION} AND {HAS_FEATURES_CONDITION} AND arr_delay IS NOT NULL)"""

FLIGHT_LIFECYCLE_EVENTS_SQL = f"""
WITH {UTC_FLIGHTS_CTE},
events AS (
    SELECT flight_id, 'departed' AS event_name, dep_time AS notify_time, carrier, origin, dest, dep_time, dep_delay
    FROM utc
    UNION ALL BY NAME
    SELECT flight_id, 'wheelsoff' AS event_name, wheels_off AS notify_time, carrier, origin, dest, dep_time, dep_delay,
           taxi_out, wheels_off
    FROM utc
    UNION ALL BY NAME
    SELECT flight_id, 'arrived' AS event_name, arr_time AS notify_time, carrier, origin, dest, dep_time, dep_delay,
           taxi_out, wheels_off, wheels_on, taxi_in, arr_time, arr_delay, diverted
    FROM utc)
SELECT * FROM events WHERE notify_time IS NOT NULL"""

FLIGHT_ATTRIBUTE_RECORDS_SQL = f"""
WITH {UTC_FLIGHTS_CTE},
records AS (
    SELECT flight_id AS group_id,
           unnest(['CARRIER', 'ORIGIN', 'DEST', 'CANCELLED', 'DEP_DELAY', 'ARR_DELAY']) AS data_name,
           unnest([carrier, origin, dest, cancelled] || [
               CASE WHEN d < -10 THEN 'Early' WHEN d < 10 THEN 'Ontime' WHEN d < 20 THEN 'Delayed'
                    WHEN d >= 20 THEN 'Late' END FOR d IN [dep_delay, arr_delay]]) AS data_value,
           dep_time AS start_time
    FROM utc)
SELECT * FROM records WHERE data_value IS NOT NULL"""

FLIGHT_TRAIN_DAYS_SQL = f"""
SELECT fl_date, {TRAIN_DAY_CONDITION} AS is_train_day, count(*) AS num_flights FROM flights GROUP BY ALL"""

FLIGHT_MOVEMENTS_UNPIVOT_SQL = """
WITH movements (flight_id, movement, fl_date, airport, planned_clock, actual_clock, delay, taxi_minutes) AS (
    SELECT flight_id, 'departure', fl_date, origin, crs_dep_time, dep_time, dep_delay, taxi_out FROM flights
    UNION ALL
    SELECT flight_id, 'arrival', fl_date, dest, crs_arr_time, arr_time, arr_delay, taxi_in FROM flights)
SELECT * FROM movements WHERE planned_clock != '' AND actual_clock != '' AND delay + taxi_minutes IS NOT NULL"""

FLIGHT_TRAINING_SET_SQL = f"""
WITH used AS (
    SELECT *, {DEP_HOUR_EXPR} AS dep_hour, {TRAIN_DAY_CONDITION} AS is_train FROM flights
    WHERE {COMPLETED_CONDITION} AND dep_hour + dep_delay + taxi_out IS NOT NULL)
SELECT flight_id, IF(is_train, 'train', 'eval') AS data_split, (arr_delay < 15)::INT AS ontime, dep_delay, taxi_out,
       distance, dep_hour,
       coalesce(avg(dep_delay + taxi_out) FILTER (is_train) OVER (PARTITION BY origin, dep_hour), 0) AS avg_dep_delay,
       carrier, origin, dest
FROM used QUALIFY arr_delay IS NOT NULL"""

CANCEL_DECISION_TABLE_SQL = f"""
WITH rates AS (
    SELECT coalesce(list_min([e FOR e IN [368, 575, 838, 1218] IF e > distance]), 9999)::INT AS dist_bin,
           coalesce(list_min([e FOR e IN range(11, 20) IF e > dep_delay]), 9999)::INT AS delay_bin,
           count(*) AS num_flights, avg((arr_delay < 15)::INT) AS ontime_rate
    FROM flights WHERE {TRAIN_DAY_CONDITION} AND distance + dep_delay + arr_delay IS NOT NULL GROUP BY 1, 2)
SELECT * FROM rates WHERE num_flights > 10 AND ontime_rate < 0.7
QUALIFY delay_bin = min(delay_bin) OVER (PARTITION BY dist_bin)"""

DELAYS_AT_TOP_AIRPORTS_SQL = """
WITH outbound AS (SELECT fl_date, carrier, origin AS code, count(*) AS n FROM flights GROUP BY ALL),
inbound AS (SELECT fl_date, carrier, dest AS code, count(*) AS n FROM flights GROUP BY ALL),
busiest AS (
    SELECT fl_date, carrier, code AS dest FROM outbound JOIN inbound USING (fl_date, carrier, code)
    QUALIFY row_number() OVER (PARTITION BY fl_date, carrier ORDER BY outbound.n + inbound.n DESC, code) <= 10)
SELECT fl_date, carrier, count(*) AS num_flights, avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay
FROM flights JOIN busiest USING (fl_date, carrier, dest) GROUP BY ALL"""

DELAY_CONTINGENCY_SQL = f"""
SELECT IF({TRAIN_DAY_CONDITION}, 'train', 'eval') AS data_split, threshold::INT AS threshold,
       count(*) FILTER (dep_delay < threshold AND arr_delay < 15) AS correct_nocancel,
       count(*) FILTER (dep_delay < threshold AND arr_delay >= 15) AS wrong_nocancel,
       count(*) FILTER (dep_delay >= threshold AND arr_delay < 15) AS wrong_cancel,
       count(*) FILTER (dep_delay >= threshold AND arr_delay >= 15) AS correct_cancel
FROM (SELECT *, unnest(range(10, 21)) AS threshold FROM flights WHERE dep_delay + arr_delay IS NOT NULL)
GROUP BY 1, 2"""

ONTIME_POSTERIOR_SQL = """
WITH kept AS (
    SELECT dep_delay, count(*) AS num_flights, count(*) FILTER (arr_delay < 15) AS num_ontime
    FROM flights GROUP BY ALL HAVING num_flights > 100)
SELECT *, num_flights / sum(num_flights) OVER () AS evidence, num_ontime / sum(num_ontime) OVER () AS likelihood,
       sum(num_ontime) OVER () / sum(num_flights) OVER () AS prior, likelihood * prior / evidence AS posterior
FROM kept QUALIFY num_ontime > 0"""

AIRPORT_RATIO_CORRELATIONS_SQL = """
WITH origins AS (
    SELECT avg((arr_delay < 15)::INT) AS rate, unnest(['taxi_per_mile', 'delay_per_taxi']) AS feature,
           unnest([avg(taxi_out / nullif(distance, 0)), avg(dep_delay / nullif(taxi_out, 0))]) AS x
    FROM flights WHERE arr_delay IS NOT NULL GROUP BY origin HAVING count(*) > 100)
SELECT feature, count(x) AS num_airports, IF(isfinite(corr(x, rate)), corr(x, rate), NULL) AS correlation
FROM (VALUES ('taxi_per_mile'), ('delay_per_taxi')) features (feature) LEFT JOIN origins USING (feature) GROUP BY ALL"""

DELAY_SLOPE_RMSE_SQL = f"""
WITH split AS (
    SELECT IF({portable_hash_sql("fl_date::VARCHAR")} % 10 < 8, 'train', 'eval') AS data_split, dep_delay AS x, arr_delay AS y
    FROM flights WHERE x + y IS NOT NULL),
fitted AS (
    SELECT *, (SELECT sum(x * y) / nullif(sum(x * x), 0) FROM split WHERE data_split = 'train') AS alpha FROM split)
SELECT data_split, alpha, count(*) AS num_flights, sqrt(avg((y - alpha * x) ** 2)) AS rmse FROM fitted GROUP BY ALL"""

FLIGHT_COLUMN_PROFILE_SQL = """
WITH numbers AS (
    SELECT unnest(['dep_delay', 'taxi_out', 'taxi_in', 'arr_delay', 'distance']) AS column_name,
           unnest([dep_delay, taxi_out, taxi_in, arr_delay, distance]) AS v
    FROM flights),
texts AS (
    SELECT unnest(['carrier', 'origin', 'dest', 'cancellation_code']) AS column_name,
           nullif(unnest([carrier, origin, dest, cancellation_code]), '') AS v
    FROM flights)
SELECT column_name, count(v) AS num_present, count(*) - count(v) AS num_missing, count(DISTINCT v) AS num_distinct,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value, NULL AS top_value
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, count(v), count(*) - count(v), count(DISTINCT v), NULL, NULL, NULL, NULL,
       first(v ORDER BY uses DESC, v)
FROM (SELECT *, count(v) OVER (PARTITION BY column_name, v) AS uses FROM texts) GROUP BY column_name"""

FLIGHT_SCHEMA_ANOMALIES_SQL = f"""
WITH cells AS (
    SELECT {TRAIN_DAY_CONDITION} AS is_train,
           unnest(['carrier', 'origin', 'dest', 'cancelled', 'dep_delay', 'taxi_out', 'distance']) AS column_name,
           unnest([carrier, origin, dest, cancelled] || [dep_delay, taxi_out, distance]::VARCHAR[]) AS v
    FROM flights),
judged AS (
    SELECT *, column_name IN ('carrier', 'origin', 'dest', 'cancelled') AS is_text,
           bool_or(is_train) OVER (PARTITION BY column_name, v) AS seen
    FROM cells)
SELECT column_name, count(*) FILTER (is_train AND v IS NULL) = 0 AS required,
       count(*) FILTER (NOT is_train AND v IS NULL) AS eval_missing,
       IF(is_text, count(v) FILTER (NOT seen), NULL) AS unseen_rows,
       IF(is_text, count(DISTINCT v) FILTER (NOT seen), NULL) AS unseen_values,
       IF(is_text, avg(seen::INT) FILTER (NOT is_train AND v IS NOT NULL), NULL) AS domain_share,
       (required AND eval_missing > 0) OR coalesce(domain_share < IF(column_name = 'carrier', 0.9, 1), false) AS anomaly
FROM judged GROUP BY column_name, is_text"""

ONTIME_EXPLANATIONS_SQL = f"""
WITH swapped AS (
    SELECT flight_id, {_ontime_probability_sql()} AS probability,
           [abs({_ontime_probability_sql(dep_delay="13.3::DOUBLE")} - probability), abs({_ontime_probability_sql(taxi_out="16::DOUBLE")} - probability),
            abs({_ontime_probability_sql(distance="500::DOUBLE")} - probability)] AS impacts
    FROM flights WHERE {HAS_FEATURES_CONDITION})
SELECT flight_id, probability, list_max(impacts) AS max_impact,
       IF(max_impact > 0.3, ['dep_delay', 'taxi_out', 'distance'][list_position(impacts, max_impact)], 'typical')
           AS reason
FROM swapped"""

ONTIME_RESPONSE_CURVES_SQL = f"""
WITH used AS (SELECT dep_delay, taxi_out, distance FROM flights WHERE {HAS_FEATURES_CONDITION})
SELECT 'dep_delay' AS feature, g::INT AS grid_value, avg({_ontime_probability_sql(dep_delay="g")}) AS mean_probability
FROM (SELECT *, unnest(range(-20, 60)) AS g FROM used) GROUP BY g
UNION ALL
SELECT 'distance', g::INT, avg({_ontime_probability_sql(distance="g")})
FROM (SELECT *, unnest(range(10, 2000, 10)) AS g FROM used) GROUP BY g"""

ONTIME_SLICED_METRICS_SQL = f"""
WITH {SCORED_FLIGHTS_CTE},
sliced AS (
    SELECT unnest(['overall', 'carrier', 'origin', 'dest']) AS slice_column,
           unnest(['all', carrier, origin, dest]) AS slice_value, p, ontime
    FROM scored)
SELECT slice_column, slice_value, count(*) FILTER (p < 0.7) AS total_cancel,
       coalesce(avg(1 - ontime) FILTER (p < 0.7), 0) AS correct_cancel, count(*) FILTER (p >= 0.7) AS total_noncancel,
       coalesce(avg(ontime) FILTER (p >= 0.7), 0) AS correct_noncancel, sqrt(avg((p - ontime) ** 2)) AS rmse
FROM sliced GROUP BY ALL"""

ONTIME_ROC_CALIBRATION_SQL = f"""
WITH {SCORED_FLIGHTS_CTE},
bins AS (
    SELECT score_percent, count(*) FILTER (ontime = 1) AS num_ontime, count(*) FILTER (ontime = 0) AS num_late,
           avg(dep_delay) FILTER (ontime = (score_percent <= 50)::INT) AS mistake_dep_delay
    FROM (SELECT *, floor(100 * p + 0.5)::INT AS score_percent FROM scored) GROUP BY score_percent),
points AS (
    SELECT *, sum(num_ontime) OVER w / nullif(sum(num_ontime) OVER (), 0) AS tpr,
           sum(num_late) OVER w / nullif(sum(num_late) OVER (), 0) AS fpr
    FROM bins WINDOW w AS (ORDER BY score_percent DESC)),
strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER w) * (tpr + lag(tpr, 1, 0) OVER w) / 2 AS strip
    FROM points WINDOW w AS (ORDER BY score_percent DESC))
SELECT * EXCLUDE (strip), sum(strip) OVER () AS auc,
       CASE WHEN auc > 0.9 THEN 'good' WHEN auc > 0.8 THEN 'fair' WHEN auc > 0.7 THEN 'not great' ELSE 'poor' END
           AS grade
FROM strips"""

STREAM_DAILY_LATE_SHARE_SQL = """
SELECT fl_date, count(*) AS num_flights, count(*) FILTER (arr_delay >= 15) AS num_late,
       num_late / num_flights AS late_ratio
FROM flights WHERE arr_delay IS NOT NULL GROUP BY fl_date"""

STREAM_AIRPORT_DELAYS_SQL = f"""
WITH {UTC_FLIGHTS_CTE},
movements AS (
    SELECT origin AS airport, dep_time AS moved_at, dep_delay FROM utc
    UNION ALL BY NAME SELECT dest AS airport, arr_time AS moved_at, arr_delay FROM utc),
windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, moved_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM movements WHERE moved_at IS NOT NULL)
SELECT airport, window_start, count(*) AS num_flights, avg(dep_delay) AS dep_delay, avg(arr_delay) AS arr_delay
FROM windowed GROUP BY ALL"""

STREAM_AIRPORT_BOARD_SQL = f"""
WITH places AS (SELECT DISTINCT ON (airport) airport, latitude, longitude FROM airports ORDER BY airport_seq_id DESC)
SELECT DISTINCT ON (airport) * FROM ({STREAM_AIRPORT_DELAYS_SQL}) LEFT JOIN places USING (airport)
ORDER BY window_start DESC"""

STREAM_FLIGHT_ENRICHMENT_SQL = f"""
WITH {UTC_FLIGHTS_CTE}, streamed AS (SELECT * FROM utc WHERE {COMPLETED_CONDITION}),
usual AS (SELECT origin, dep_hour, avg(dep_delay + taxi_out) AS delay FROM streamed WHERE {TRAIN_DAY_CONDITION} GROUP BY ALL),
takeoffs AS (SELECT *, time_bucket(INTERVAL 5 MINUTES, wheels_off) AS e FROM streamed WHERE wheels_off IS NOT NULL)
SELECT flight_id, wheels_off AS notify_time, coalesce(delay, 0) AS avg_dep_delay,
       (SELECT avg(a.arr_delay) FROM streamed a
        WHERE a.dest = takeoffs.dest AND a.arr_time >= e - INTERVAL 60 MINUTES AND a.arr_time < e) AS avg_arr_delay
FROM takeoffs LEFT JOIN usual USING (origin, dep_hour)"""

STREAM_ONTIME_SCORING_SQL = f"""
SELECT flight_id, 'wheelsoff' AS event_name, IF({COMPLETED_CONDITION}, {_ontime_probability_sql()}, NULL) AS ontime
FROM flights WHERE regexp_full_match(wheels_off, '[0-9]{{4}}')
UNION ALL
SELECT flight_id, 'arrived', IF({COMPLETED_CONDITION}, IF(arr_delay >= 15, 0, 1), NULL)
FROM flights WHERE regexp_full_match(arr_time, '[0-9]{{4}}')"""

ARRIVAL_DELAY_DECILES_SQL = """
WITH sorted AS (
    SELECT dep_delay, count(*) AS num_flights, list(arr_delay ORDER BY arr_delay) AS delays, unnest(range(11)) AS decile
    FROM flights WHERE dep_delay + arr_delay IS NOT NULL GROUP BY dep_delay HAVING num_flights > 100)
SELECT dep_delay, num_flights, decile::INT AS decile, delays[greatest((decile * num_flights + 9) // 10, 1)] AS arr_delay
FROM sorted"""

AIRPORT_COVERAGE_SQL = """
WITH visits (airport, airport_seq_id) AS (
    SELECT origin, origin_airport_seq_id FROM flights UNION ALL SELECT dest, dest_airport_seq_id FROM flights),
used AS (SELECT *, count(*) AS n FROM visits GROUP BY ALL)
SELECT airport, airport_seq_id, (airports.airport IS NOT NULL)::BIGINT AS num_listings, coalesce(n, 0) AS num_uses
FROM airports FULL JOIN used USING (airport, airport_seq_id)"""

CARRIER_DELAY_COVARIANCES_SQL = f"""
WITH measures AS (
    UNPIVOT (SELECT * FROM flights WHERE {HAS_FEATURES_CONDITION} AND arr_delay IS NOT NULL)
    ON arr_delay, dep_delay, distance, taxi_out)
SELECT a.carrier, a.name AS column_a, b.name AS column_b, count(*) AS num_flights, avg(a.value) AS mean_a,
       avg(b.value) AS mean_b, covar_samp(a.value, b.value) AS covariance
FROM measures a JOIN measures b ON a.flight_id = b.flight_id AND a.name <= b.name GROUP BY ALL"""
