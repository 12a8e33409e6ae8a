"""DuckDB reference queries for the feed reports, used by the tests to verify the Spark results."""

# CTEs: ``audit`` holds per-file validation results, ``accepted`` the data lines of accepted files.
AUDITED_FILES_CTE = r"""lines AS (
    SELECT *, string_split(line_text, '|') AS f,
           CASE WHEN starts_with(line_text, 'HEADER') THEN 'header'
                WHEN starts_with(line_text, 'FOOTER') THEN 'footer' ELSE 'data' END AS kind
    FROM feed_lines
), controls AS (
    SELECT file_name, arg_min(f, line_no) FILTER (kind = 'header') AS header,
           arg_min(f, line_no) FILTER (kind = 'footer') AS footer,
           count(*) FILTER (kind = 'data') AS n_data
    FROM lines GROUP BY file_name
), audit AS (
    SELECT file_name, nullif(header[2], '') AS header_value,
           if(regexp_full_match(footer[2], '\d{1,18}'), footer[2], NULL)::BIGINT AS footer_count,
           n_data,
           CASE WHEN header_value IS NULL THEN 'no_header' WHEN footer IS NULL THEN 'no_footer'
                WHEN footer_count IS NULL THEN 'bad_footer'
                WHEN footer_count <> n_data THEN 'count_mismatch' ELSE 'accepted' END AS status
    FROM controls
), accepted AS (
    SELECT lines.*,
           if(regexp_full_match(header_value, '\d{8}'), try_strptime(header_value, '%Y%m%d'), NULL)
               ::DATE AS date
    FROM lines JOIN audit USING (file_name) WHERE kind = 'data' AND status = 'accepted'
)"""

_REPORTED_AND_ORDERED_CTE = r"""numbers AS (
    SELECT file_name, line_no,
           [if(regexp_full_match(x, '-?\d{1,18}'), x, NULL)::BIGINT FOR x IN f] AS n
    FROM accepted WHERE len(f) >= 5
), reported AS (
    SELECT n[1] AS order_id, n[2] AS product_id, n[4] AS feed_pieces FROM numbers
    WHERE n[1] IS NOT NULL AND n[2] IS NOT NULL AND n[4] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n[1], n[2] ORDER BY file_name DESC, line_no DESC) = 1
), ordered AS (
    SELECT order_id, product_id, coalesce(sum(num_pieces_sold), 0)::BIGINT AS order_pieces
    FROM sales_orders WHERE product_id IS NOT NULL GROUP BY order_id, product_id
)"""

CONTROL_FILE_VALIDATION = f"WITH {AUDITED_FILES_CTE} SELECT * FROM audit"

FEED_TYPE_INFERENCE = rf"""
WITH {AUDITED_FILES_CTE}, cells AS (
    SELECT file_name, field_no, nullif(f[field_no], '') AS v, regexp_full_match(v, '-?\d+') AS whole
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS field_no FROM lines WHERE kind = 'data')
)
SELECT file_name, field_no,
       CASE WHEN bool_and(whole) AND count(try_cast(v AS INT)) = count(v) THEN 'int'
            WHEN bool_and(whole) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(v) AS n_values
FROM cells GROUP BY file_name, field_no
"""

FEED_LATEST_WEEK_READ = f"""
WITH {AUDITED_FILES_CTE}, records AS (SELECT * FROM accepted WHERE len(f) >= 5)
SELECT date, count(*) AS n_records, count(DISTINCT nullif(f[1], '')) AS n_orders,
       count(*) FILTER (list_contains(f[1:5], '')) AS n_incomplete
FROM records WHERE date >= (SELECT max(date) FROM records) - 6 GROUP BY date
"""

FEED_RECORD_QUARANTINE = rf"""
WITH {AUDITED_FILES_CTE}
SELECT file_name, line_no, line_text,
       CASE WHEN len(f) < 5 THEN 'short' WHEN f[1] = '' OR f[2] = '' THEN 'missing_key'
            WHEN list_contains([regexp_full_match(x, '(-?\d{{1,18}})?') FOR x IN f[1:4]], false)
                THEN 'bad_number' END AS reason
FROM accepted WHERE reason IS NOT NULL
"""

FEED_ORDERS_RECONCILIATION = f"""
WITH {AUDITED_FILES_CTE}, {_REPORTED_AND_ORDERED_CTE}
SELECT *, CASE WHEN order_pieces IS NULL THEN 'feed_only'
               WHEN order_pieces = feed_pieces THEN 'equal' ELSE 'different' END AS status
FROM reported LEFT JOIN ordered USING (order_id, product_id)
"""

FEED_ORDERS_MERGE = f"""
WITH {AUDITED_FILES_CTE}, {_REPORTED_AND_ORDERED_CTE}
SELECT order_id, product_id, coalesce(feed_pieces, order_pieces) AS pieces,
       CASE WHEN feed_pieces IS NULL THEN 'kept'
            WHEN order_pieces IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM ordered FULL JOIN reported USING (order_id, product_id)
"""

CONTROL_FILE_EXPORT = """
SELECT sale_date, 'HEADER|' || strftime(sale_date, '%Y%m%d') AS header_line,
       'FOOTER|' || count(*) AS footer_line,
       sum(length(concat(order_id, '|', product_id, '|', seller_id, '|', num_pieces_sold, '|',
                         bill_raw_text)))::BIGINT AS data_chars
FROM sales_orders WHERE sale_date IS NOT NULL GROUP BY sale_date
"""
