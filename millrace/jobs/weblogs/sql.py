"""DuckDB reference queries that compute the expected results of the web log jobs."""

VALID_LOGS_CTE = r"""
objects AS MATERIALIZED (
    SELECT * FROM web_logs WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END),
typed AS MATERIALIZED (
    SELECT * FROM objects
    WHERE list_sort(json_keys(payload)) = ['http_request', 'http_response', 'ip', 'lat', 'lng', 'num_bytes',
                                           'timestamp', 'user_agent', 'user_id']
      AND list_has_all(['VARCHAR', 'NULL'], json_type(payload, ['ip', 'user_id', 'http_request', 'user_agent']))
      AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(payload, ['http_response', 'num_bytes']))
      AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(payload, ['lat', 'lng']))
      AND regexp_full_match(payload->>'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')),
logs AS (
    SELECT message_id, publish_time::TIMESTAMP AS publish_time, sequence_num,
           payload->>'ip' AS ip, payload->>'user_id' AS user_id,
           (payload->>'lat')::DOUBLE AS lat, (payload->>'lng')::DOUBLE AS lng,
           payload->>'timestamp' AS event_timestamp, payload->>'http_request' AS http_request,
           (payload->>'http_response')::BIGINT AS http_response, (payload->>'num_bytes')::BIGINT AS num_bytes,
           payload->>'user_agent' AS user_agent,
           try_cast(payload->>'timestamp' AS TIMESTAMPTZ)::TIMESTAMP AS event_time
    FROM typed WHERE event_time IS NOT NULL)"""

STREAM_WEBLOG_INGEST_SQL = f"""
WITH {VALID_LOGS_CTE}
SELECT date_trunc('minute', publish_time) AS window_start, count(DISTINCT message_id) AS page_views
FROM logs GROUP BY ALL"""

STREAM_TRAFFIC_DEAD_LETTERS_SQL = f"""
WITH {VALID_LOGS_CTE}
SELECT IF(publish_time < date_trunc('minute', event_time) + INTERVAL 120 SECONDS, 'counted', 'too_late') AS outcome,
       date_trunc('minute', event_time) AS window_start, count(DISTINCT message_id) AS messages
FROM logs GROUP BY ALL
UNION ALL
SELECT 'dead_letter', time_bucket(INTERVAL 120 SECONDS, publish_time::TIMESTAMP), count(DISTINCT message_id)
FROM web_logs ANTI JOIN logs USING (message_id) GROUP BY ALL"""

STREAM_OUT_OF_ORDER_MESSAGES_SQL = f"""
WITH {VALID_LOGS_CTE},
arrivals AS (
    SELECT *, max(sequence_num) OVER (PARTITION BY user_id ORDER BY publish_time, message_id) AS greatest_so_far
    FROM (SELECT DISTINCT * FROM logs WHERE sequence_num IS NOT NULL))
SELECT user_id, count(*) AS messages, count(*) FILTER (sequence_num < greatest_so_far) AS out_of_order,
       max(sequence_num) AS max_sequence_num
FROM arrivals GROUP BY ALL"""

STREAM_WORDS_PER_WINDOW_SQL = """
WITH windowed AS (
    SELECT time_bucket(INTERVAL 30 SECONDS, publish_time::TIMESTAMP) - to_seconds(unnest([0, 30, 60, 90])) AS w,
           coalesce(len([word FOR word IN string_split(payload, ' ') IF word != '']), 0) AS words
    FROM (SELECT DISTINCT * FROM web_logs))
SELECT w AS window_start, count(*) AS messages, sum(words)::BIGINT AS num_words FROM windowed GROUP BY w"""

USER_RUNNING_BYTES_SQL = f"""
WITH {VALID_LOGS_CTE}
SELECT message_id, user_id, event_time, num_bytes, count(*) OVER w AS request_no,
       (sum(num_bytes) OVER w)::BIGINT AS bytes_so_far
FROM (SELECT DISTINCT * FROM logs) WINDOW w AS (PARTITION BY user_id ORDER BY event_time, message_id)"""
