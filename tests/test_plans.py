"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallymill.bronze import queries as bronze
from tallymill.feeds import queries as feeds
from tallymill.logs import queries as logs
from tallymill.sales import queries as sales
from tallymill.windows import queries as windows


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(query):
        query(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        sales.average_order_revenue,
        sales.cumulative_pieces_by_month,
        sales.orders_enriched_skew_join,
        sales.orders_price_as_of,
        sales.second_best_and_worst_sellers,
        sales.seller_target_attainment,
        feeds.feed_orders_reconciliation,
    ],
)
def test_large_tables_use_shuffle_equi_joins_and_prune_bill_text(
    plan_of, as_if_large, query
):
    assert not re.search("Broadcast|Cartesian|Python|bill_raw_text", plan_of(query))


def test_small_lookups_are_broadcast_without_shuffle(plan_of):
    plan = plan_of(sales.orders_enriched_skew_join)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        windows.warmer_than_previous_reading,
        windows.regional_rolling_avg_3_rows,
        bronze.product_price_periods,
    ],
)
def test_sliding_window_uses_one_shuffle_and_one_sort(plan_of, query):
    plan, _, _subqueries = plan_of(query).partition("Subqueries")
    assert "SinglePartition" not in plan
    assert re.findall(r"^\(\d+\) (Exchange|Sort)", plan, re.MULTILINE) == [
        "Exchange",
        "Sort",
    ]


@pytest.mark.parametrize("query", [logs.error_codes_daily, logs.log_line_quality])
def test_log_lines_are_parsed_once(plan_of, query):
    plan = plan_of(query)
    assert plan.count("from_json(") == plan.count("regexp_replace(") == 1


def test_filters_are_pushed_down_to_parquet_scan(plan_of):
    assert "LessThan(marks,50)" in plan_of(windows.students_with_failing_mark)
    assert "GreaterThanOrEqual(sale_date," in plan_of(sales.lapsed_seller_products)
