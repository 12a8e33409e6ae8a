"""DuckDB reference queries for the window reports, used by tests to verify the Spark results."""

_DATED_SALES = r"""dated AS (
    SELECT region, product, sales_amount,
           if(regexp_full_match(sale_date, '\d{4}-\d\d-\d\d'), try_cast(sale_date AS DATE), NULL)
               AS sale_date
    FROM regional_sales
)"""

WARMER_THAN_PREVIOUS_READING = """
SELECT id, record_date, temperature FROM temperatures
QUALIFY temperature > lag(temperature, 1, 0) OVER (ORDER BY record_date NULLS FIRST, id)
"""

WARMER_THAN_PREVIOUS_DAY = r"""
WITH highs AS (
    SELECT station_id, try_cast(day AS DATE) AS reading_date, max(temperature) AS temperature
    FROM (SELECT *, replace(record_date, '–', '-') AS day FROM temperatures)
    WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') GROUP BY 1, 2
)
SELECT today.*, yesterday.temperature AS prev_temperature
FROM highs today JOIN highs yesterday
    ON yesterday.station_id = today.station_id AND yesterday.reading_date = today.reading_date - 1
WHERE today.temperature > yesterday.temperature
"""

PURCHASES_BY_CATEGORY = """
SELECT category, sum(purchases)::BIGINT AS total_purchases FROM item_purchases GROUP BY category
"""

CUMULATIVE_PURCHASES_BY_CATEGORY = """
SELECT *, (sum(purchases) OVER (PARTITION BY category ORDER BY purchases NULLS FIRST))::BIGINT
    AS total_purchases
FROM item_purchases
"""

STUDENTS_WITH_FAILING_MARK = (
    "SELECT DISTINCT stud_id FROM student_marks WHERE marks < 50"
)

STUDENTS_ABOVE_50_IN_ALL_SUBJECTS = """
SELECT stud_id FROM student_marks GROUP BY stud_id HAVING bool_and(marks > 50)
"""

REGIONAL_ROLLING_AVG_3_ROWS = f"""
WITH {_DATED_SALES}
SELECT region, product, sale_date, sales_amount,
       avg(sales_amount) OVER (
           PARTITION BY region, product ORDER BY sale_date NULLS FIRST, sales_amount NULLS FIRST
           ROWS 2 PRECEDING
       ) AS rolling_average_3_days
FROM dated
"""

REGIONAL_ROLLING_AVG_3_DAYS = f"""
WITH {_DATED_SALES}
SELECT DISTINCT region, product, sale_date, count(sales_amount) OVER recent AS n_amounts,
       avg(sales_amount) OVER recent AS rolling_average
FROM dated WHERE sale_date IS NOT NULL
WINDOW recent AS (PARTITION BY region, product ORDER BY sale_date RANGE INTERVAL 2 DAY PRECEDING)
"""

DEPARTMENT_HIGH_EARNERS = """
SELECT department_name AS department, employee_name AS employee, salary
FROM employees e JOIN departments d ON d.id = e.department_id
QUALIFY dense_rank() OVER (PARTITION BY d.id ORDER BY salary DESC NULLS LAST) <= 3
"""

WINDOW_REPORTS_JOB = f"""
SELECT 'warmer_than_previous_reading' AS report, count(*) AS n_rows
FROM ({WARMER_THAN_PREVIOUS_READING})
UNION ALL SELECT 'purchases_by_category', count(*) FROM ({PURCHASES_BY_CATEGORY})
UNION ALL SELECT 'cumulative_purchases_by_category', count(*)
FROM ({CUMULATIVE_PURCHASES_BY_CATEGORY})
UNION ALL SELECT 'students_with_failing_mark', count(*) FROM ({STUDENTS_WITH_FAILING_MARK})
UNION ALL SELECT 'regional_rolling_avg_3_rows', count(*) FROM ({REGIONAL_ROLLING_AVG_3_ROWS})
UNION ALL SELECT 'department_high_earners', count(*) FROM ({DEPARTMENT_HIGH_EARNERS})
"""

HELD_OUT_DAYS = f"""
WITH {_DATED_SALES}, days AS (
    SELECT region, product, sale_date, avg(sales_amount) AS actual,
           sale_date > max(sale_date) OVER () - 14 AS is_held_out
    FROM dated
    WHERE sales_amount > 0 AND region IS NOT NULL AND product IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY 1, 2, 3
), baselines AS (
    SELECT region, product, list_avg(list(actual ORDER BY sale_date DESC)[1:3]) AS baseline
    FROM days WHERE NOT is_held_out GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT region, product, sale_date, actual, baseline
FROM days JOIN baselines USING (region, product) WHERE is_held_out
"""
