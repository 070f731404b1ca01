"""DuckDB reference queries for the birth record jobs."""

STREAM_BIRTH_WEIGHT_SCORING_SQL = """
SELECT DISTINCT source_id, weight_pounds,
       (-4.205 + 0.29 * gestation_weeks + 0.01 * mother_age - 0.5 * (plurality - 1) + 0.25 * is_male::INT
        - 0.35 * coalesce(cigarette_use::INT, 0))::DOUBLE AS estimated_weight
FROM births"""

BIRTH_WEIGHT_BY_FACTOR_SQL = """
WITH usable AS (
    SELECT DISTINCT source_id, weight_pounds,
           COLUMNS(* EXCLUDE (source_id, weight_pounds, birth_year, birth_month))::VARCHAR
    FROM births
    WHERE birth_year > 2000 AND weight_pounds > 0 AND mother_age > 0 AND plurality > 0 AND gestation_weeks > 0
      AND birth_month > 0)
SELECT factor, factor_value, count(*) AS num_babies, avg(weight_pounds) AS mean_weight,
       stddev_samp(weight_pounds) AS stddev_weight
FROM (UNPIVOT usable ON COLUMNS(* EXCLUDE (source_id, weight_pounds)) INTO NAME factor VALUE factor_value)
GROUP BY ALL"""
