"""DuckDB reference queries for the sales jobs."""

from millrace.jobs.sql import portable_hash_sql, rounded_ratio_sql

STAR_COUNT_SQL = """
SELECT count(*) AS line_count
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
              JOIN supplier ON l_suppkey = s_suppkey
WHERE o_orderpriority = '1-URGENT' AND p_size >= 30 AND s_acctbal > 0"""

STAR_ITEM_AVERAGES_SQL = """
SELECT p_partkey, avg(l_quantity) AS avg_quantity, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_discount,
       avg(l_tax) AS avg_tax
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
              JOIN supplier ON l_suppkey = s_suppkey JOIN part ON l_partkey = p_partkey
WHERE year(o_orderdate) = 2001 AND c_mktsegment = 'BUILDING' AND (s_acctbal > 0 OR o_orderpriority = '1-URGENT')
GROUP BY p_partkey ORDER BY p_partkey LIMIT 100"""

YEARLY_SALES_DECLINE_SQL = """
WITH years AS (
    SELECT p_brand, p_type, year(o_orderdate) AS y, sum(IF(l_returnflag = 'R', 0, coalesce(l_quantity, 0))) AS quantity,
           sum(IF(l_returnflag = 'R', 0, coalesce(l_extendedprice, 0))) AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey GROUP BY ALL)
SELECT p_brand, p_type, a.quantity AS prev_quantity, b.quantity AS curr_quantity,
       b.quantity - a.quantity AS quantity_diff, b.amount - a.amount AS amount_diff
FROM years a JOIN years b USING (p_brand, p_type)
WHERE a.y = 1999 AND b.y = 2000 AND a.quantity > 0 AND b.quantity / a.quantity < 0.9
ORDER BY quantity_diff, amount_diff, p_brand, p_type LIMIT 100"""

BEST_WORST_ITEMS_SQL = """
WITH lines AS (SELECT *, l_extendedprice * (1 - l_discount) AS revenue FROM lineitem),
items AS (
    SELECT l_partkey AS p_partkey, rank() OVER (ORDER BY round(avg(revenue), 4) DESC) AS from_top,
           rank() OVER (ORDER BY round(avg(revenue), 4)) AS from_bottom
    FROM lines WHERE l_partkey IS NOT NULL
    GROUP BY l_partkey HAVING avg(revenue) > 0.9 * (SELECT avg(revenue) FROM lines WHERE l_tax = 0)),
named AS (SELECT * FROM items JOIN part USING (p_partkey))
SELECT best.from_top::INT AS item_rank, best.p_partkey AS best_partkey, worst.p_partkey AS worst_partkey,
       best.p_name AS best_name, worst.p_name AS worst_name
FROM named best JOIN named worst ON best.from_top = worst.from_bottom WHERE best.from_top <= 10"""

CUSTOMER_PERIOD_CHANGE_SQL = f"""
WITH cents AS (
    SELECT c_custkey, coalesce(sum(o_totalprice::DECIMAL(18, 2) * 100) FILTER (year(o_orderdate) = 1999), 0) AS a,
           coalesce(sum(o_totalprice::DECIMAL(18, 2) * 100) FILTER (year(o_orderdate) = 2000), 0) AS b
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY c_custkey)
SELECT c_custkey, a / 100 AS total_1999, b / 100 AS total_2000, (b - a) / 100 AS amount_change,
       {rounded_ratio_sql("100 * (b - a)", "a")} AS percent_change
FROM cents"""

CUSTOMER_VALUE_FEATURES_SQL = f"""
WITH days AS (
    SELECT o_custkey AS customer_id, o_orderdate::DATE AS d, sum(l_quantity) AS size,
           sum(coalesce(l_extendedprice, 0)) AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_quantity > 0 AND o_custkey IS NOT NULL GROUP BY ALL),
targets AS (SELECT customer_id, sum(revenue) AS target_value FROM days WHERE d < DATE '2000-12-01' GROUP BY ALL)
SELECT customer_id, c_nationkey AS nation_key, count(*) AS n_purchases, avg(size) AS avg_purchase_size,
       avg(revenue) AS avg_purchase_revenue, (max(d) - min(d))::INT AS customer_age,
       (DATE '2000-09-01' - max(d))::INT AS days_since_last_purchase, target_value,
       CASE {portable_hash_sql("customer_id::VARCHAR")} % 10 WHEN 8 THEN 'TEST' WHEN 9 THEN 'VALIDATE' ELSE 'TRAIN' END
           AS data_split
FROM days JOIN targets USING (customer_id) LEFT JOIN customer ON c_custkey = customer_id
WHERE d <= DATE '2000-09-01' GROUP BY customer_id, c_nationkey, target_value"""
