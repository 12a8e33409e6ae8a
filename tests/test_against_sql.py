"""Test that each query returns the same columns, types and rows as its reference SQL in DuckDB."""

import pytest

from tallymill.bronze import queries as bronze
from tallymill.bronze import sql as bronze_sql
from tallymill.feeds import queries as feeds
from tallymill.feeds import sql as feeds_sql
from tallymill.logs import queries as logs
from tallymill.logs import sql as logs_sql
from tallymill.sales import queries as sales
from tallymill.sales import sql as sales_sql
from tallymill.skew import queries as skew
from tallymill.skew import sql as skew_sql
from tallymill.windows import queries as windows
from tallymill.windows import sql as windows_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    sales.sales_table_counts: sales_sql.SALES_TABLE_COUNTS,
    sales.products_sold_at_least_once: sales_sql.PRODUCTS_SOLD_AT_LEAST_ONCE,
    sales.unsold_products: sales_sql.UNSOLD_PRODUCTS,
    sales.most_ordered_product: sales_sql.MOST_ORDERED_PRODUCT,
    sales.distinct_products_per_day: sales_sql.DISTINCT_PRODUCTS_PER_DAY,
    sales.lapsed_seller_products: sales_sql.LAPSED_SELLER_PRODUCTS,
    sales.second_best_and_worst_sellers: sales_sql.SECOND_BEST_AND_WORST_SELLERS,
    sales.seller_target_contribution: sales_sql.SELLER_TARGET_CONTRIBUTION,
    sales.seller_target_attainment: sales_sql.SELLER_TARGET_ATTAINMENT,
    sales.quarterly_sales_pivot: sales_sql.QUARTERLY_SALES_PIVOT,
    sales.quarterly_sales_zero_filled: sales_sql.QUARTERLY_SALES_ZERO_FILLED,
    sales.running_avg_3_months: sales_sql.RUNNING_AVG_3_MONTHS,
    sales.running_avg_calendar_months: sales_sql.RUNNING_AVG_CALENDAR_MONTHS,
    sales.cumulative_pieces_by_month: sales_sql.CUMULATIVE_PIECES_BY_MONTH,
    sales.product_sales_trend: sales_sql.PRODUCT_SALES_TREND,
    sales.average_order_revenue: sales_sql.AVERAGE_ORDER_REVENUE,
    sales.order_value_by_month: sales_sql.ORDER_VALUE_BY_MONTH,
    sales.daily_revenue_trend: sales_sql.DAILY_REVENUE_TREND,
    sales.monthly_top_products: sales_sql.MONTHLY_TOP_PRODUCTS,
    sales.product_revenue_share: sales_sql.PRODUCT_REVENUE_SHARE,
    sales.seller_quarterly_revenue: sales_sql.SELLER_QUARTERLY_REVENUE,
    sales.orders_enriched_skew_join: sales_sql.ORDERS_ENRICHED_SKEW_JOIN,
    sales.orders_price_as_of: sales_sql.ORDERS_PRICE_AS_OF,
    sales.orders_clean_and_quarantine: sales_sql.ORDERS_CLEAN_AND_QUARANTINE,
    sales.orders_sorted_export: sales_sql.ORDERS_SORTED_EXPORT,
    windows.window_reports_job: windows_sql.WINDOW_REPORTS_JOB,
    windows.warmer_than_previous_reading: windows_sql.WARMER_THAN_PREVIOUS_READING,
    windows.warmer_than_previous_day: windows_sql.WARMER_THAN_PREVIOUS_DAY,
    windows.purchases_by_category: windows_sql.PURCHASES_BY_CATEGORY,
    windows.cumulative_purchases_by_category: windows_sql.CUMULATIVE_PURCHASES_BY_CATEGORY,
    windows.students_with_failing_mark: windows_sql.STUDENTS_WITH_FAILING_MARK,
    windows.students_above_50_in_all_subjects: windows_sql.STUDENTS_ABOVE_50_IN_ALL_SUBJECTS,
    windows.regional_rolling_avg_3_rows: windows_sql.REGIONAL_ROLLING_AVG_3_ROWS,
    windows.regional_rolling_avg_3_days: windows_sql.REGIONAL_ROLLING_AVG_3_DAYS,
    windows.department_high_earners: windows_sql.DEPARTMENT_HIGH_EARNERS,
    skew.skew_join_count: skew_sql.SKEW_JOIN_COUNT,
    skew.join_key_skew_profile: skew_sql.JOIN_KEY_SKEW_PROFILE,
    skew.join_match_audit: skew_sql.JOIN_MATCH_AUDIT,
    skew.salted_key_replication: skew_sql.SALTED_KEY_REPLICATION,
    logs.log_line_quality: logs_sql.LOG_LINE_QUALITY,
    logs.malformed_error_reports: logs_sql.MALFORMED_ERROR_REPORTS,
    logs.edge_traffic_daily: logs_sql.EDGE_TRAFFIC_DAILY,
    logs.edge_latency_daily: logs_sql.EDGE_LATENCY_DAILY,
    logs.error_codes_daily: logs_sql.ERROR_CODES_DAILY,
    logs.top_error_devices: logs_sql.TOP_ERROR_DEVICES,
    logs.error_spike_hours: logs_sql.ERROR_SPIKE_HOURS,
    logs.device_address_groups: logs_sql.DEVICE_ADDRESS_GROUPS,
    feeds.control_file_validation: feeds_sql.CONTROL_FILE_VALIDATION,
    feeds.feed_type_inference: feeds_sql.FEED_TYPE_INFERENCE,
    feeds.feed_latest_week_read: feeds_sql.FEED_LATEST_WEEK_READ,
    feeds.feed_record_quarantine: feeds_sql.FEED_RECORD_QUARANTINE,
    feeds.feed_orders_reconciliation: feeds_sql.FEED_ORDERS_RECONCILIATION,
    feeds.feed_orders_merge: feeds_sql.FEED_ORDERS_MERGE,
    feeds.control_file_export: feeds_sql.CONTROL_FILE_EXPORT,
    bronze.bronze_change_replay: bronze_sql.BRONZE_CHANGE_REPLAY,
    bronze.bronze_time_travel: bronze_sql.BRONZE_TIME_TRAVEL,
    bronze.bronze_version_diff: bronze_sql.BRONZE_VERSION_DIFF,
    bronze.bronze_vacuum: bronze_sql.BRONZE_VACUUM,
    bronze.bronze_products_upsert: bronze_sql.BRONZE_PRODUCTS_UPSERT,
    bronze.bronze_orders_delete: bronze_sql.BRONZE_ORDERS_DELETE,
    bronze.bronze_delete_undo: bronze_sql.BRONZE_DELETE_UNDO,
    bronze.product_price_periods: bronze_sql.PRODUCT_PRICE_PERIODS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)
