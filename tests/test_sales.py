"""Test sales reports on worked examples, approximations against exact values, and sales jobs."""

from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallymill.sales import intake, jobs, queries, sellers, volumes
from tallymill.sales.revenue import compute_average_per_order, compute_monthly_quantiles
from tallymill.sales.sellers import (
    WORST_SELLER_LABEL,
    TIED_SELLER_LABEL,
    SECOND_BEST_SELLER_LABEL,
)
from tallymill.sources.tables import SCHEMAS, read_table, read_tables
from tests.brute_force import reference_kmeans
from tests.support import (
    arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_lines,
)

# Rows of (product_id, sale_date, num_pieces_sold).
MONTHLY_SALES = [
    (4, "2022-08-30", 70),
    (8, "2022-02-14", 2),
    (8, "2022-04-01", 12),
    (8, "2022-09-30", 30),
    (8, "2022-10-01", 3),
    (8, "2023-02-28", 4),
]


@pytest.fixture
def monthly_sales(frame):
    rows = [(product, date.fromisoformat(day), n) for product, day, n in MONTHLY_SALES]
    return frame("product_id bigint, sale_date date, num_pieces_sold int", rows)


@pytest.mark.parametrize(
    ("sales", "expected"),
    [
        ([(1, 1, 4), (1, 1, 4), (1, 2, 6)], [(1, 2, SECOND_BEST_SELLER_LABEL)]),
        ([(2, 1, 3), (2, 77, 5)], [(2, 1, TIED_SELLER_LABEL)]),
        (
            [(3, 1, 5), (3, 2, 9), (3, 3, -1)],
            [
                (3, 1, TIED_SELLER_LABEL),
                (3, 1, SECOND_BEST_SELLER_LABEL),
                (3, 3, WORST_SELLER_LABEL),
            ],
        ),
        (
            [(1, n, 10 * n) for n in range(1, 6)],
            [
                (1, 1, WORST_SELLER_LABEL),
                (1, 3, TIED_SELLER_LABEL),
                (1, 4, SECOND_BEST_SELLER_LABEL),
            ],
        ),
        (
            [(None, 1, 5), (None, 2, None)],
            [(None, 2, SECOND_BEST_SELLER_LABEL), (None, 2, WORST_SELLER_LABEL)],
        ),
    ],
    ids=[
        "two_totals",
        "one_listed_seller",
        "three_totals",
        "five_totals",
        "no_product",
    ],
)
def test_labels_sellers_by_rank(frame, sales, expected):
    orders_df = frame("product_id bigint, seller_id bigint, num_pieces_sold int", sales)
    assert_same_rows(
        sellers.label_sellers_by_rank(
            orders_df, frame("seller_id bigint", zip(range(6)))
        ),
        expected,
    )


def test_running_average_combines_years_and_skips_months_without_sales(monthly_sales):
    averages_df = volumes.compute_running_average(monthly_sales).filter(
        "product_id = 8"
    )
    expected = [(2, 6), (4, 9), (9, 16), (10, 15)]
    assert_same_rows(averages_df.select("month", "running_avg"), expected)


@pytest.mark.parametrize(("fill_missing", "idle"), [(False, None), (True, 0)])
def test_quarters_without_orders(monthly_sales, fill_missing, idle):
    expected = [(2022, 2, 12, 100, 3), (2023, 4, idle, idle, idle)]
    assert_same_rows(
        volumes.aggregate_by_quarter(monthly_sales, fill_missing), expected
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_average_revenue_rounds_half_away_from_zero(frame, sign):
    orders_df = frame(
        "product_id bigint, num_pieces_sold int", [(1, 2001 * sign)] + [(1, 0)] * 1999
    )
    products_df = frame("product_id bigint, price int", [(1, 1)])
    assert collect_sorted_rows(compute_average_per_order(orders_df, products_df)) == [
        (1.001 * sign,)
    ]


def test_approx_distinct_products_per_day_is_within_tolerance(spark, tables):
    sql = "SELECT sale_date, count(*), count(DISTINCT product_id) FROM sales_orders GROUP BY 1"
    estimates = collect_sorted_rows(
        queries.approx_distinct_products_per_day(spark, tables)
    )
    for (*day, estimate), (*expected_day, exact) in zip(
        estimates, collect_sorted_rows(run_sql(sql, tables)), strict=True
    ):
        assert day == expected_day and abs(estimate - exact) <= max(2, exact * 0.05)


def test_approx_quantiles_are_observed_revenues_within_rank_tolerance(spark, tables):
    sql = """
        SELECT date_trunc('month', sale_date)::DATE, list(revenue ORDER BY revenue) FROM (
            SELECT sale_date, num_pieces_sold::BIGINT * price AS revenue
            FROM sales_orders JOIN products USING (product_id)
        ) WHERE sale_date IS NOT NULL AND revenue IS NOT NULL GROUP BY 1
    """
    revenues_by_month = dict(collect_sorted_rows(run_sql(sql, tables)))
    for month, n_pairs, *estimates in collect_sorted_rows(
        queries.approx_revenue_quantiles(spark, tables)
    ):
        revenues = revenues_by_month.pop(month)
        tolerance = 0.005 * n_pairs + 1
        assert n_pairs == len(revenues) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = bisect_left(revenues, estimate) + 1
            max_rank = bisect_right(revenues, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n_pairs <= max_rank + tolerance
            )
    assert not revenues_by_month


def test_quantiles_handle_ten_billion_pairs_without_materializing_join(
    spark, either_size
):
    base_df = spark.range(100_000).selectExpr("0L AS product_id", "id")
    orders_df = base_df.selectExpr(
        "*", "DATE '2024-05-06' AS sale_date", "id % 100 AS num_pieces_sold"
    )
    products_df = base_df.selectExpr("*", "if(id < 50000, 1, 1000) AS price")
    revenues = sorted(pieces * price for pieces in range(100) for price in (1, 1000))
    expected = (date(2024, 5, 1), 10**10, revenues[99], revenues[179], revenues[197])
    assert collect_sorted_rows(compute_monthly_quantiles(orders_df, products_df)) == [
        expected
    ]


def test_unsold_products_do_not_affect_quantiles(spark, frame, sample_tables):
    orders_df, products_df = read_tables(
        spark, sample_tables, "sales_orders", "products"
    )
    orders_df = orders_df.withColumn("sale_date", lit(date(2024, 1, 1)))
    unsold_df = frame(
        SCHEMAS["products"], [(-99, "unsold", price) for price in range(101)]
    )
    expected = compute_monthly_quantiles(orders_df, products_df)
    assert_same_rows(
        compute_monthly_quantiles(orders_df, products_df.union(unsold_df)), expected
    )


def test_seller_ranking_profiles_all_keys_in_one_pass(spark, odd_tables, count_jobs):
    assert (
        count_jobs(lambda: queries.second_best_and_worst_sellers(spark, odd_tables))
        <= 12
    )


def test_loads_valid_files_and_reports_files_with_missing_columns(spark, tmp_path):
    header = "seller_id,order_id,product_id,date,num_pieces_sold,bill_raw_text"
    write_lines(tmp_path / "in" / "sound [1].csv", [header, "77,1,2,2024-01-02,3,x"])
    write_lines(
        tmp_path / "in" / "lacking.csv",
        ['"order_id",bill_raw_text', '1,"a', 'b"', "2,c"],
    )
    write_lines(tmp_path / "in" / "other.csv", ["something,else"])
    result = intake.load_layouts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(result.orders) == [
        (1, 2, 77, date(2024, 1, 2), 3, "x", header)
    ]
    rejected = [
        (Path(r.file_name).name, r.n_records, len(r[2]))
        for r in result.refused.collect()
    ]
    assert sorted(rejected) == [("lacking.csv", 2, 4), ("other.csv", 0, 6)]
    assert collect_sorted_rows(intake.build_layout_report(result))[0] == (
        "order_id,bill_raw_text",
        2,
        0,
        0,
        0,
        0,
        0,
    )


def test_season_clusters_match_reference_kmeans(spark, tables):
    sql = """
        SELECT seller_id, quarter(sale_date), sum(num_pieces_sold)::BIGINT FROM sales_orders
        WHERE seller_id IS NOT NULL AND sale_date IS NOT NULL AND num_pieces_sold > 0 GROUP BY 1, 2
    """
    pieces_by_seller = {}
    for seller, quarter, total in collect_sorted_rows(run_sql(sql, tables)):
        pieces_by_seller.setdefault(seller, [0] * 4)[quarter - 1] = total
    points = [
        [n / sum(quarters) for n in quarters] for quarters in pieces_by_seller.values()
    ]
    assignments = reference_kmeans(
        points, [[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]], 10
    )
    expected = [
        (seller, *assignment)
        for seller, assignment in zip(pieces_by_seller, assignments, strict=True)
    ]
    assert_same_rows(queries.seller_season_clusters(spark, tables), expected)


@pytest.mark.parametrize("infer_types", [False, True])
def test_report_job_writes_all_reports(spark, tmp_path, infer_types):
    order_lines = [
        "order_id,product_id,seller_id,date,num_pieces_sold,bill_raw_text",
        '1,0,0,2020-07-07,12,"two\nlines"',
        "2,0,1,2020-07-07,30,",
        "3,1,1,2020-07-08,10,x",
    ]
    product_lines = ["product_id,product_name,price", "0,a,2", "1,b,5"]
    seller_lines = ["daily_target,seller_id,seller_name", "24,0,a", "100,1,b"]
    inputs = [
        write_lines(tmp_path / "orders.csv", order_lines),
        write_lines(tmp_path / "products.csv", product_lines),
        write_lines(tmp_path / "sellers.csv", seller_lines),
    ]
    output = str(tmp_path / "reports")
    summary_df = jobs.run_sales_report(spark, *inputs, output, infer_types)
    assert collect_sorted_rows(summary_df) == [
        ("products", None, None, 2),
        ("sales_orders", None, None, 3),
        ("sellers", None, None, 2),
        ("standing", 0, SECOND_BEST_SELLER_LABEL, None),
    ]
    for name, expected in {
        "products_sold_at_least_once": [(0,), (1,)],
        "distinct_products_per_day": [(date(2020, 7, 7), 1), (date(2020, 7, 8), 1)],
        "average_order_revenue": [(44.667,)],
        "seller_target_contribution": [(0, 0.5), (1, 0.2)],
        "second_best_and_worst_sellers": [
            (0, 0, SECOND_BEST_SELLER_LABEL),
            (1, 1, TIED_SELLER_LABEL),
        ],
    }.items():
        assert_same_rows(pq.read_table(f"{output}/{name}"), expected)
    with pytest.raises(FileExistsError):
        jobs.run_sales_report(spark, *inputs, output)


def test_clean_and_quarantined_orders_reconcile_with_input(spark, odd_folder, tmp_path):
    tables = read_tables(spark, odd_folder, "sales_orders", "products", "sellers")
    outputs = jobs.clean_orders(*tables, str(tmp_path / "orders"))
    clean = collect_sorted_rows(outputs.clean)
    quarantined = collect_sorted_rows(outputs.quarantined)
    assert {status for *_, status in clean} == {"clean"}
    assert "clean" not in {status for *_, status in quarantined}
    restored = [
        row for *row, n_copies, _ in clean + quarantined for _ in range(n_copies)
    ]
    assert_same_rows(restored, tables[0])


def test_export_is_globally_sorted_in_file_name_order(spark, odd_folder, tmp_path):
    orders_df = read_table(spark, odd_folder, "sales_orders")
    jobs.export_sorted(orders_df, str(tmp_path / "sorted"))
    files = sorted(Path(tmp_path, "sorted").glob("*.parquet"))
    row_numbers = [
        number for file in files for number in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, orders_df.count() + 1))


def test_late_orders_are_aggregated_by_sale_date_after_restart(
    spark, frame, tmp_path, either_size
):
    monday = date(2024, 1, 1)
    friday = date(2024, 1, 5)
    targets_df = frame("seller_id bigint, daily_target int", [(1, 10), (1, 20), (2, 0)])
    (tmp_path / "orders").mkdir()
    for name, sales in {
        "first": [(1, monday, 4), (1, friday, 5), (2, friday, None), (9, friday, 1)],
        "late": [(1, monday, 6), (1, None, 7)],
    }.items():
        batch = arrow_table(
            SCHEMAS["sales_orders"], [(0, 0, *sale, "") for sale in sales]
        )
        pq.write_table(batch, tmp_path / "orders" / f"{name}.parquet")
        progress_df = jobs.stream_daily_progress(
            spark, str(tmp_path / "orders"), targets_df, str(tmp_path / "table")
        )
    expected = [
        (1, monday, 10, 20, 0.5),
        (1, friday, 5, 20, 0.25),
        (2, friday, 0, 0, None),
    ]
    assert_same_rows(progress_df, expected)
