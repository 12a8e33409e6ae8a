"""DuckDB reference queries that the tests use to verify the bronze layer's Spark results."""

# CTEs that derive each row's lifetime as a version range, then a snapshot of each version.
_VERSIONS_CTE = """versions AS (
    SELECT 0::BIGINT AS version, NULL::INT AS batch_no
    UNION ALL
    SELECT row_number() OVER (ORDER BY batch_no), batch_no FROM product_changes GROUP BY batch_no
), changes AS (
    SELECT * FROM product_changes JOIN versions USING (batch_no)
), added AS (
    SELECT product_id, product_name, price, 0 AS added_in FROM products
    UNION ALL
    SELECT product_id, product_name, price, version FROM changes WHERE op = 'append'
), lifetimes AS (
    SELECT *, (
        SELECT min(version) FROM changes c
        WHERE c.op = 'delete' AND c.product_id = a.product_id AND c.version > a.added_in
    ) AS removed_in
    FROM added a
), contents AS (
    SELECT version, product_id, product_name, price
    FROM versions JOIN lifetimes ON added_in <= version AND coalesce(version < removed_in, true)
)"""

BRONZE_CHANGE_REPLAY = f"""
WITH {_VERSIONS_CTE}
SELECT * EXCLUDE (version) FROM contents WHERE version = (SELECT max(version) FROM versions)
"""

BRONZE_TIME_TRAVEL = f"""
WITH {_VERSIONS_CTE}
SELECT * FROM contents WHERE version = (SELECT max(version) // 2 FROM versions)
"""

BRONZE_HISTORY_COUNTS = f"""
WITH {_VERSIONS_CTE}
SELECT *, (SELECT count(*) FROM lifetimes WHERE added_in = v.version) AS n_added,
       (SELECT count(*) FROM lifetimes WHERE removed_in = v.version) AS n_removed,
       (SELECT count(*) FROM contents c WHERE c.version = v.version) AS n_rows
FROM versions v
"""

BRONZE_VERSION_DIFF = f"""
WITH {_VERSIONS_CTE}
SELECT * FROM (
    SELECT product_id, product_name, price, count(*) FILTER (version = 0) AS n_before,
           count(*) FILTER (version = (SELECT max(version) FROM versions)) AS n_after
    FROM contents GROUP BY 1, 2, 3
) WHERE n_before <> n_after
"""

BRONZE_VACUUM = f"""
WITH {_VERSIONS_CTE}, totals AS (
    SELECT version, count(*) AS n_rows, sum(price)::BIGINT AS total FROM contents GROUP BY version
)
SELECT version, version > max(version) OVER () - 3 AS readable,
       if(readable, coalesce(totals.n_rows, 0), NULL) AS n_rows,
       if(readable, coalesce(total, 0), NULL) AS total_price
FROM versions LEFT JOIN totals USING (version)
"""

BRONZE_PRODUCTS_UPSERT = """
WITH listed AS (
    SELECT * FROM products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY price DESC NULLS LAST, product_name DESC NULLS LAST
    ) = 1
), changed AS (
    SELECT * FROM product_changes WHERE product_id IS NOT NULL AND op IN ('append', 'delete')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_no DESC, change_id DESC) = 1
)
SELECT product_id, product_name, price, batch_no AS last_batch_no FROM changed WHERE op = 'append'
UNION ALL
SELECT *, NULL FROM listed ANTI JOIN changed USING (product_id)
"""

BRONZE_ORDERS_DELETE = """
SELECT version, sale_date, count(*) AS n_rows,
       count(*) FILTER (num_pieces_sold IS NULL) AS n_null_pieces,
       coalesce(sum(num_pieces_sold), 0)::BIGINT AS total_pieces
FROM (
    SELECT 0::BIGINT AS version, * FROM sales_orders
    UNION ALL
    SELECT 1, * FROM sales_orders WHERE num_pieces_sold IS NULL OR num_pieces_sold > 0
) GROUP BY version, sale_date
"""

PRODUCT_PRICE_PERIODS = """
SELECT product_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at, change_id) AS valid_to,
       product_name, price
FROM (SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM product_changes)
WHERE product_id IS NOT NULL AND op IN ('append', 'delete')
QUALIFY op = 'append' AND valid_to IS DISTINCT FROM valid_from
"""

BRONZE_DELETE_UNDO = """
WITH flagged AS (
    SELECT num_pieces_sold, sale_date IS NOT NULL AS dated,
           NOT dated OR product_id IS DISTINCT FROM 0 AS spared,
           coalesce(num_pieces_sold > 0, true) AS sound,
           [false, dated, dated AND spared, spared, spared AND sound, sound] AS held
    FROM sales_orders
), steps (version, operation, delete_condition) AS (
    VALUES (0::BIGINT, 'create', NULL), (1, 'delete', 'product_id = 0'), (2, 'append', NULL),
           (3, 'delete', 'num_pieces_sold <= 0'), (4, 'append', NULL)
)
SELECT version, operation, delete_condition,
       count(*) FILTER (held[version + 2] > held[version + 1]) AS n_added,
       count(*) FILTER (held[version + 2] < held[version + 1]) AS n_removed,
       count(*) FILTER (held[version + 2]) AS n_rows,
       coalesce(sum(num_pieces_sold) FILTER (held[version + 2]), 0)::BIGINT AS total_pieces
FROM steps LEFT JOIN flagged ON true GROUP BY ALL
"""
