"""DuckDB reference queries for the site visit jobs."""

SESSIONS_PARTITIONED_TABLE_SQL = """
SELECT try_strptime(visit_date, '%Y%m%d')::DATE AS session_date, count(*) AS visits,
       coalesce(sum(len([h FOR h IN hits IF h.transaction_id IS NOT NULL])), 0)::BIGINT AS total_transactions
FROM web_sessions WHERE session_date >= DATE '2017-01-01' GROUP BY 1"""

TOP_PRODUCTS_BY_VISITORS_SQL = """
WITH hits AS (SELECT full_visitor_id, visit_id, unnest(hits) AS hit FROM web_sessions),
products AS (SELECT full_visitor_id, visit_id, unnest(hit.products).product_name AS product_name FROM hits)
SELECT product_name, count(DISTINCT full_visitor_id) AS visitors, count(DISTINCT (full_visitor_id, visit_id)) AS visits,
       (row_number() OVER (ORDER BY visitors DESC, product_name))::INT AS product_rank
FROM products WHERE product_name IS NOT NULL GROUP BY product_name QUALIFY product_rank <= 10"""

LARGE_TRANSACTIONS_VIEW_SQL = """
WITH purchases AS (
    SELECT full_visitor_id, visit_id, visit_date, totals.total_transaction_revenue / 1000000 AS revenue,
           list_sort(list_distinct(flatten(list(flatten(
               [[p.product_name FOR p IN h.products] FOR h IN hits IF h.transaction_id IS NOT NULL]))))) AS names
    FROM web_sessions WHERE currency_code = 'USD' AND revenue > 1000 GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (names), coalesce(len(names), 0) AS num_products,
       IF(len(names) > 0, array_to_string(names[1:10], ','), NULL) AS products_ordered
FROM purchases"""

DUPLICATE_VISITS_SQL = """
SELECT full_visitor_id, visit_id, sum(copies)::BIGINT AS num_records, count(*) AS distinct_records,
       min(visit_date) AS first_date, max(visit_date) AS last_date
FROM (SELECT *, count(*) AS copies FROM web_sessions GROUP BY ALL) GROUP BY 1, 2 HAVING num_records > 1"""

RETURN_VISIT_LABELS_SQL = """
SELECT full_visitor_id, visit_id, visit_date, coalesce(totals.bounces, 0) AS bounces,
       coalesce(totals.time_on_site, 0) AS time_on_site,
       (full_visitor_id IN (SELECT full_visitor_id FROM web_sessions
                            WHERE totals.transactions > 0 AND totals.new_visits IS NULL))::INT
           AS will_buy_on_return_visit,
       CASE WHEN visit_date BETWEEN '20160801' AND '20170430' THEN 'train'
            WHEN visit_date BETWEEN '20170501' AND '20170630' THEN 'eval' ELSE 'predict' END AS data_split
FROM web_sessions WHERE totals.new_visits = 1"""

ARTICLE_DWELL_TIME_SQL = """
WITH visits AS (SELECT *, row_number() OVER () AS visit FROM web_sessions),
hits AS (
    SELECT visit, full_visitor_id, visit_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM visits),
stays AS (
    SELECT full_visitor_id, visit_id, hit.hit_number AS hit_number,
           list_max([d.dim_value FOR d IN hit.custom_dimensions IF d.dim_index = 10]) AS content_id,
           lead(hit.hit_time) OVER (PARTITION BY visit ORDER BY hit.hit_time, place) - hit.hit_time AS time_on_page
    FROM hits WHERE hit.hit_type = 'PAGE' AND hit.hit_time IS NOT NULL)
SELECT * FROM stays WHERE content_id IS NOT NULL AND time_on_page IS NOT NULL"""

HITS_CTE = "hits AS (SELECT *, generate_subscripts(hits, 1) - 1 AS place, unnest(hits) AS hit FROM web_sessions)"

VISIT_HITS_FLAT_SQL = f"""
WITH {HITS_CTE}
SELECT full_visitor_id, visit_id, try_strptime(visit_date, '%Y%m%d')::DATE AS session_date, place::INT AS hit_offset,
       hit.hit_type AS hit_type, nullif(lower(regexp_extract(hit.page_path, '^/([^/]+)/', 1)), '') AS section,
       list_max([d.dim_value FOR d IN hit.custom_dimensions IF d.dim_index = 10]) AS article,
       list_max([d.dim_value FOR d IN hit.custom_dimensions IF d.dim_index = 7]) AS category
FROM hits"""

VISITORS_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT full_visitor_id) AS visitors,
       count(DISTINCT full_visitor_id) FILTER (totals.transactions > 0) AS buyers,
       count(DISTINCT (full_visitor_id, visit_id)) AS visits
FROM web_sessions GROUP BY country"""

PAGE_POPULARITY_SQL = f"""
WITH {HITS_CTE}
SELECT country, hit.page_path AS page_path, count(*) AS "views",
       rank() OVER (PARTITION BY country ORDER BY count(*) DESC) AS country_rank
FROM hits WHERE hit.hit_type = 'PAGE' AND hit.page_path LIKE '/%' GROUP BY 1, 2"""

TRANSACTION_PRODUCTS_SQL = f"""
WITH {HITS_CTE},
bought AS (SELECT DISTINCT hit.transaction_id AS transaction_id, unnest(hit.products).product_name AS name FROM hits)
SELECT transaction_id, count(*) AS num_products, list(name ORDER BY name)[1:10] AS product_names
FROM bought WHERE transaction_id IS NOT NULL AND name IS NOT NULL GROUP BY transaction_id"""
