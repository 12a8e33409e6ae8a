"""DuckDB reference queries for the log reports, used in tests to validate the Spark results."""

# Shared CTEs: ``lines`` with their tokens (1-indexed), and the ``errors`` extracted from them.
PARSED_LINES = r"""messages AS (
    SELECT file_name, line_no,
           CASE WHEN json_valid(line_text) THEN
               CASE WHEN json_type(line_text, '$.message') = 'VARCHAR'
                    THEN json_extract_string(line_text, '$.message') END
           END AS message
    FROM cdn_log_lines
), lines AS (
    SELECT file_name, line_no, string_split_regex(message, '[\s\x0B]+') AS t, t[13] AS url,
           regexp_extract(url, '(.*?/errors)/(.*?)/(.*?)/(\d+/\d+)',
                          ['fqdn', 'cpe_id', 'action', 'code']) AS parts,
           if(regexp_full_match(t[2] || ' ' || t[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
              try_strptime(t[2] || ' ' || t[3], '%Y-%m-%d %H:%M:%S'), NULL) AS error_time
    FROM messages
), errors AS (
    SELECT file_name, url, error_time, t[5] AS address, parts.*
    FROM lines WHERE contains(url, 'omwssu') AND parts.code <> ''
)"""

LOG_LINE_QUALITY = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (t IS NULL) AS n_no_message,
       count(*) FILTER (len(t) < 13) AS n_short,
       count(*) FILTER (NOT marked) AS n_other,
       count(*) FILTER (marked AND parts.code = '') AS n_bad_url,
       count(*) FILTER (marked AND parts.code <> '') AS n_errors,
       count(*) FILTER (marked AND parts.code <> '' AND error_time IS NULL) AS n_bad_time
FROM (SELECT *, contains(url, 'omwssu') AS marked FROM lines) GROUP BY file_name
"""

EDGE_TRAFFIC_DAILY = rf"""
WITH {PARSED_LINES}
SELECT t[1] AS edge_host, try_cast(t[2] AS DATE) AS log_date, count(*) AS n_requests,
       count(*) FILTER (ends_with(t[20], 'HIT')) AS n_cache_hits,
       count(*) FILTER (regexp_full_match(t[19], '5\d\d')) AS n_server_errors,
       sum(if(regexp_full_match(t[21], '\d{{1,12}}'), t[21], '0')::BIGINT)::BIGINT AS total_bytes
FROM lines
WHERE len(t) >= 21 AND regexp_full_match(t[2], '\d{{4}}-\d\d-\d\d') AND log_date IS NOT NULL
GROUP BY 1, 2
"""

EDGE_LATENCY_DAILY = rf"""
WITH {PARSED_LINES}, timed AS (
    SELECT t[1] AS edge_host, try_cast(t[2] AS DATE) AS log_date,
           if(regexp_full_match(t[4], '\d+(\.\d*)?|\.\d+'),
              try_cast(try_cast(t[4] AS DECIMAL(22, 3)) * 1000 AS BIGINT), NULL) AS millis
    FROM lines WHERE regexp_full_match(t[2], '\d{{4}}-\d\d-\d\d') AND log_date IS NOT NULL
)
SELECT edge_host, log_date, nullif(count(millis), 0) AS n_requests,
       quantile_disc(millis, 0.5) AS p50_ms, quantile_disc(millis, 0.95) AS p95_ms,
       quantile_disc(millis, 0.99) AS p99_ms, count(*) - count(millis) AS n_unreadable
FROM timed GROUP BY edge_host, log_date
"""

MALFORMED_ERROR_REPORTS = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no, url, if(url LIKE '%/errors/%', 'no_code', 'no_error_path') AS reason
FROM lines WHERE contains(url, 'omwssu') AND parts.code = ''
"""

ERROR_CODES_DAILY = f"""
WITH {PARSED_LINES}
SELECT error_time::DATE AS log_date, action, code, count(*) AS n_errors,
       count(DISTINCT cpe_id) AS n_devices
FROM errors GROUP BY 1, 2, 3
"""

TOP_ERROR_DEVICES = f"""
WITH {PARSED_LINES}
SELECT action, cpe_id, count(*) AS n_errors,
       (dense_rank() OVER (PARTITION BY action ORDER BY count(*) DESC))::INT AS place
FROM errors WHERE cpe_id <> '' GROUP BY action, cpe_id QUALIFY place <= 3
"""

ERROR_SPIKE_HOURS = f"""
WITH {PARSED_LINES}, hours AS (
    SELECT action, date_trunc('hour', error_time) AS hour_start, count(*) AS n_errors
    FROM errors WHERE error_time IS NOT NULL GROUP BY 1, 2
)
SELECT h.*, coalesce(sum(earlier.n_errors), 0) / 24 AS baseline
FROM hours h LEFT JOIN hours earlier ON earlier.action = h.action
    AND earlier.hour_start < h.hour_start AND earlier.hour_start >= h.hour_start - INTERVAL 24 HOUR
WHERE h.n_errors >= 5 AND h.hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 24 HOUR
GROUP BY h.action, h.hour_start, h.n_errors
HAVING h.n_errors * 24 > 3 * coalesce(sum(earlier.n_errors), 0)
"""

DEVICE_ADDRESS_GROUPS = f"""
WITH RECURSIVE {PARSED_LINES}, seen AS MATERIALIZED (
    SELECT DISTINCT cpe_id, address FROM errors WHERE cpe_id <> ''
), reachable AS (
    SELECT cpe_id, cpe_id AS other FROM seen
    UNION
    SELECT r.cpe_id, b.cpe_id
    FROM reachable r JOIN seen a ON a.cpe_id = r.other JOIN seen b ON b.address = a.address
    WHERE a.address <> '-'
)
SELECT cpe_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY cpe_id
"""

EXACT_ERROR_DEVICES = f"""
WITH {PARSED_LINES}
SELECT action, error_time::DATE AS log_date, count(*) AS n_errors,
       count(DISTINCT cpe_id) AS n_devices
FROM errors WHERE error_time IS NOT NULL AND cpe_id <> '' GROUP BY action, ROLLUP (log_date)
"""

LAST_DAY_OUTCOMES = f"""
WITH {PARSED_LINES}, days AS (
    SELECT cpe_id, error_time::DATE = max(error_time::DATE) OVER () AS is_last
    FROM errors WHERE error_time IS NOT NULL AND cpe_id <> ''
)
SELECT cpe_id, count(*) FILTER (NOT is_last) AS prior_errors, bool_or(is_last) AS failed
FROM days GROUP BY cpe_id HAVING prior_errors > 0
"""
