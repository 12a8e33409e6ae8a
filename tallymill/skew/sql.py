"""DuckDB reference queries for the skew reports, used by tests to validate the Spark results."""

SKEW_JOIN_COUNT = """
SELECT product_id, count(*) AS plain_pairs, count(*) AS salted_pairs
FROM sales_orders JOIN product_changes USING (product_id) GROUP BY product_id
"""

JOIN_KEY_SKEW_PROFILE = """
WITH counts AS (
    SELECT 'product_id' AS key_column, product_id AS key_value, count(*) AS n_rows
    FROM sales_orders GROUP BY product_id
    UNION ALL
    SELECT 'seller_id', seller_id, count(*) FROM sales_orders GROUP BY seller_id
)
SELECT *, n_rows / sum(n_rows) OVER same AS share, n_rows / avg(n_rows) OVER same AS times_mean
FROM counts WINDOW same AS (PARTITION BY key_column)
QUALIFY n_rows * 100 >= sum(n_rows) OVER same
"""

JOIN_MATCH_AUDIT = """
WITH matches AS (
    SELECT 'product_id' AS key_column, product_id AS id,
           (SELECT count(*) FROM products p WHERE p.product_id = o.product_id) AS n
    FROM sales_orders o
    UNION ALL
    SELECT 'seller_id', seller_id, (SELECT count(*) FROM sellers s WHERE s.seller_id = o.seller_id)
    FROM sales_orders o
)
SELECT key_column, count(n) FILTER (id IS NULL) AS n_null_key,
       count(id) FILTER (n = 0) AS n_unlisted, count(id) FILTER (n = 1) AS n_matched_once,
       count(id) FILTER (n > 1) AS n_multiplied, coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM (VALUES ('product_id'), ('seller_id')) AS keys(key_column)
LEFT JOIN matches USING (key_column) GROUP BY key_column
"""

SALTED_KEY_REPLICATION = """
WITH hot AS (
    SELECT product_id, unnest(range(100)) AS salt FROM sales_orders
    GROUP BY product_id HAVING count(*) * 100 >= (SELECT count(*) FROM sales_orders)
)
SELECT change_id, product_id, product_id || coalesce('_' || salt, '') AS salted_key
FROM product_changes LEFT JOIN hot USING (product_id)
"""
