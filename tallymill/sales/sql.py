"""DuckDB reference queries for the sales reports, used by the tests to verify the Spark results."""

_PRICED_ORDERS_CTE = """priced AS (
    SELECT o.*, o.num_pieces_sold::BIGINT * p.price AS revenue
    FROM sales_orders o JOIN products p USING (product_id)
    WHERE o.num_pieces_sold IS NOT NULL AND p.price IS NOT NULL
)"""

SALES_TABLE_COUNTS = """
SELECT (SELECT count(*) FROM sales_orders) AS n_orders,
       (SELECT count(*) FROM products) AS n_products,
       (SELECT count(*) FROM sellers) AS n_sellers
"""

PRODUCTS_SOLD_AT_LEAST_ONCE = "SELECT DISTINCT product_id FROM sales_orders"

UNSOLD_PRODUCTS = """
SELECT * FROM products p
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.product_id = p.product_id)
"""

MOST_ORDERED_PRODUCT = """
SELECT product_id, count(*) AS n_orders FROM sales_orders
GROUP BY product_id ORDER BY n_orders DESC, product_id NULLS LAST LIMIT 1
"""

DISTINCT_PRODUCTS_PER_DAY = """
SELECT sale_date, count(DISTINCT product_id) AS no_of_products FROM sales_orders GROUP BY sale_date
"""

LAPSED_SELLER_PRODUCTS = """
WITH aged AS (
    SELECT *, (SELECT max(year(sale_date)) FROM sales_orders) - year(sale_date) AS years_ago
    FROM sales_orders WHERE product_id IS NOT NULL AND seller_id IS NOT NULL
)
SELECT product_id, seller_id, max(sale_date) AS last_sale_date,
       coalesce(sum(num_pieces_sold) FILTER (years_ago = 1), 0)::BIGINT AS previous_pieces
FROM aged GROUP BY product_id, seller_id
HAVING count(*) FILTER (years_ago = 1) > 0 AND count(*) FILTER (years_ago = 0) = 0
"""

SECOND_BEST_AND_WORST_SELLERS = """
WITH totals AS (
    SELECT product_id, seller_id, sum(num_pieces_sold) AS total
    FROM sales_orders JOIN sellers USING (seller_id) GROUP BY product_id, seller_id
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY product_id ORDER BY total DESC NULLS LAST) AS d,
              dense_rank() OVER (PARTITION BY product_id ORDER BY total NULLS FIRST) AS a
    FROM totals
)
SELECT product_id, seller_id, 'Only seller or multiple sellers with the same results' AS type
FROM ranked WHERE d = a
UNION ALL
SELECT product_id, seller_id, 'Second top seller' FROM ranked WHERE d = 2
UNION ALL
SELECT product_id, seller_id, 'Least seller' FROM ranked
WHERE a = 1 AND (product_id IS NULL OR (d <> a AND d <> 2))
"""

SELLER_TARGET_CONTRIBUTION = """
SELECT seller_id, avg(num_pieces_sold / nullif(daily_target, 0)) AS contribution
FROM sales_orders JOIN sellers USING (seller_id) GROUP BY seller_id
"""

SELLER_TARGET_ATTAINMENT = """
WITH targets AS (
    SELECT seller_id, max(daily_target) AS target FROM sellers GROUP BY seller_id HAVING target > 0
), days AS (
    SELECT seller_id, sale_date, coalesce(sum(num_pieces_sold), 0) AS pieces
    FROM sales_orders WHERE sale_date IS NOT NULL GROUP BY seller_id, sale_date
)
SELECT seller_id, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS active_days,
       count(*) FILTER (pieces >= target) AS days_on_target,
       sum(pieces) / (target * count(*)) AS attainment
FROM days JOIN targets USING (seller_id) GROUP BY seller_id, month_start, target
"""

QUARTERLY_SALES_PIVOT = """
SELECT year(sale_date)::INT AS year,
       (sum(pieces) FILTER (quarter(sale_date) = 1))::BIGINT AS q1_sales,
       (sum(pieces) FILTER (quarter(sale_date) = 2))::BIGINT AS q2_sales,
       (sum(pieces) FILTER (quarter(sale_date) = 3))::BIGINT AS q3_sales,
       (sum(pieces) FILTER (quarter(sale_date) = 4))::BIGINT AS q4_sales
FROM (SELECT sale_date, coalesce(num_pieces_sold, 0) AS pieces FROM sales_orders) GROUP BY 1
"""

QUARTERLY_SALES_ZERO_FILLED = f"""
SELECT year, coalesce(q1_sales, 0) AS q1_sales, coalesce(q2_sales, 0) AS q2_sales,
       coalesce(q3_sales, 0) AS q3_sales, coalesce(q4_sales, 0) AS q4_sales
FROM ({QUARTERLY_SALES_PIVOT})
"""

RUNNING_AVG_3_MONTHS = """
WITH months AS (
    SELECT product_id, month(sale_date)::INT AS month,
           sum(num_pieces_sold)::BIGINT AS total_pieces_sold
    FROM sales_orders GROUP BY 1, 2
)
SELECT *, avg(total_pieces_sold) OVER (
    PARTITION BY product_id ORDER BY month NULLS FIRST ROWS 2 PRECEDING
) AS running_avg
FROM months
"""

RUNNING_AVG_CALENDAR_MONTHS = """
WITH sold AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS month_start,
           sum(num_pieces_sold) AS pieces
    FROM sales_orders WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
), calendar AS (
    SELECT product_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM sold GROUP BY product_id
)
SELECT product_id, month_start, coalesce(pieces, 0)::BIGINT AS total_pieces_sold,
       avg(coalesce(pieces, 0)) OVER (PARTITION BY product_id ORDER BY month_start ROWS 2 PRECEDING)
           AS running_avg
FROM calendar LEFT JOIN sold USING (product_id, month_start)
"""

CUMULATIVE_PIECES_BY_MONTH = """
SELECT * EXCLUDE (bill_raw_text),
       (sum(num_pieces_sold) OVER (PARTITION BY product_id ORDER BY month(sale_date) NULLS FIRST))
           ::BIGINT AS cumulative_pieces
FROM sales_orders
"""

PRODUCT_SALES_TREND = """
WITH dated AS (
    SELECT product_id, num_pieces_sold, datediff('month', min(sale_date) OVER (), sale_date) AS x
    FROM sales_orders WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
), grid AS (
    SELECT product_id, unnest(range((SELECT max(x) + 1 FROM dated))) AS x
    FROM (SELECT DISTINCT product_id FROM dated)
), points AS (
    SELECT product_id, x, coalesce(sum(num_pieces_sold), 0) AS y
    FROM grid LEFT JOIN dated USING (product_id, x) GROUP BY product_id, x
)
SELECT product_id, if(count(*) > 1, regr_slope(y, x), 0) AS slope,
       avg(y) - slope * avg(x) AS intercept, intercept + slope * count(*) AS next_month_pieces
FROM points GROUP BY product_id
"""

AVERAGE_ORDER_REVENUE = f"""
WITH {_PRICED_ORDERS_CTE}
SELECT sign(sum(revenue)) * ((2000 * abs(sum(revenue)) + count(*)) // (2 * count(*))) / 1000
    AS average_orders_revenue
FROM priced
"""

ORDER_VALUE_BY_MONTH = """
WITH whole_orders AS (
    SELECT date_trunc('month', min(sale_date))::DATE AS month_start, count(*) AS n_lines,
           sum(num_pieces_sold::BIGINT * price)::BIGINT AS value
    FROM sales_orders
    JOIN (SELECT product_id, max(price) AS price FROM products GROUP BY 1) USING (product_id)
    WHERE sale_date IS NOT NULL AND num_pieces_sold IS NOT NULL AND price IS NOT NULL
    GROUP BY order_id
)
SELECT month_start, count(*) AS n_orders, sum(n_lines)::BIGINT AS n_lines,
       avg(value) AS mean_value, max(value) AS highest_value
FROM whole_orders GROUP BY month_start
"""

DAILY_REVENUE_TREND = f"""
WITH {_PRICED_ORDERS_CTE}, days AS (
    SELECT sale_date, sum(revenue)::BIGINT AS revenue
    FROM priced WHERE sale_date IS NOT NULL GROUP BY sale_date
)
SELECT *, revenue - lag(revenue) OVER (ORDER BY sale_date) AS revenue_change,
       avg(revenue) OVER (ORDER BY sale_date ROWS 2 PRECEDING) AS rolling_average,
       (sum(revenue) OVER (PARTITION BY year(sale_date) ORDER BY sale_date))::BIGINT AS year_to_date
FROM days
"""

MONTHLY_TOP_PRODUCTS = f"""
WITH {_PRICED_ORDERS_CTE}, months AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, product_id,
           sum(revenue)::BIGINT AS revenue
    FROM priced WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, (dense_rank() OVER (PARTITION BY month_start ORDER BY revenue DESC))::INT AS place
FROM months QUALIFY place <= 3
"""

PRODUCT_REVENUE_SHARE = f"""
WITH {_PRICED_ORDERS_CTE}, totals AS (
    SELECT product_id, sum(revenue)::BIGINT AS revenue FROM priced GROUP BY product_id
)
SELECT *, dense_rank() OVER (ORDER BY revenue DESC) AS place,
       (sum(revenue) OVER (ORDER BY revenue DESC))::BIGINT AS cumulative_revenue,
       cumulative_revenue / sum(revenue) OVER () AS cumulative_share
FROM totals WHERE revenue > 0
"""

SELLER_QUARTERLY_REVENUE = f"""
WITH {_PRICED_ORDERS_CTE}, years AS (
    SELECT seller_id, year(sale_date)::INT AS year,
           sum(if(quarter(sale_date) = 1, revenue, 0))::BIGINT AS q1_revenue,
           sum(if(quarter(sale_date) = 2, revenue, 0))::BIGINT AS q2_revenue,
           sum(if(quarter(sale_date) = 3, revenue, 0))::BIGINT AS q3_revenue,
           sum(if(quarter(sale_date) = 4, revenue, 0))::BIGINT AS q4_revenue,
           sum(revenue)::BIGINT AS year_revenue
    FROM priced WHERE seller_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT y.*, y.year_revenue - earlier.year_revenue AS year_change
FROM years y
LEFT JOIN years earlier ON earlier.seller_id = y.seller_id AND earlier.year = y.year - 1
"""

ORDERS_ENRICHED_SKEW_JOIN = """
SELECT order_id, product_id, seller_id, sale_date, num_pieces_sold, product_name, price,
       seller_name, num_pieces_sold::BIGINT * price AS revenue
FROM sales_orders JOIN products USING (product_id) JOIN sellers USING (seller_id)
"""

ORDERS_PRICE_AS_OF = """
WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * EXCLUDE (bill_raw_text) FROM sales_orders
), catalogue AS (
    SELECT product_id, max(price) AS price FROM products GROUP BY product_id
), priced AS (
    SELECT o.order_id, o.product_id, o.sale_date, o.num_pieces_sold,
           CASE WHEN c.op = 'append' THEN c.price WHEN c.op IS NULL THEN p.price END AS price,
           CASE WHEN c.op = 'append' THEN 'change' WHEN c.op = 'delete' THEN 'deleted'
                WHEN p.product_id IS NOT NULL THEN 'catalogue' ELSE 'unknown' END AS price_source
    FROM lines o
    LEFT JOIN catalogue p ON p.product_id = o.product_id
    LEFT JOIN product_changes c ON c.product_id = o.product_id AND c.op IN ('append', 'delete')
        AND make_timestamp(epoch_us(c.changed_at))::DATE <= o.sale_date
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY c.changed_at DESC, c.change_id DESC) = 1
)
SELECT *, num_pieces_sold::BIGINT * price AS revenue FROM priced
"""

ORDERS_CLEAN_AND_QUARANTINE = """
SELECT * EXCLUDE (bill_raw_text),
       CASE WHEN (product_id IN (SELECT product_id FROM products)) IS NOT TRUE
                THEN 'unknown_product'
            WHEN (seller_id IN (SELECT seller_id FROM sellers)) IS NOT TRUE THEN 'unknown_seller'
            WHEN sale_date IS NULL THEN 'no_date'
            WHEN coalesce(num_pieces_sold, 0) < 1 THEN 'bad_pieces'
            ELSE 'clean' END AS status
FROM (SELECT *, count(*) AS n_copies FROM sales_orders GROUP BY ALL)
"""

ORDERS_SORTED_EXPORT = """
SELECT row_number() OVER (
           ORDER BY product_id NULLS FIRST, seller_id NULLS FIRST, order_id NULLS FIRST,
                    sale_date NULLS FIRST, num_pieces_sold NULLS FIRST
       ) AS row_no,
       product_id, seller_id, order_id, sale_date, num_pieces_sold
FROM sales_orders
"""
