"""Test that range-partitioned windows and rankings match a standard window over each series."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    count,
    dense_rank,
    desc,
    desc_nulls_first,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from tallymill.operators import series
from tallymill.operators.ranking import (
    get_latest_per_key,
    get_top_k_rows,
    with_rank_and_cumulative_sum,
    with_dense_ranks,
)
from tallymill.operators.series import with_running_totals, with_sliding_window
from tallymill.session import session_settings
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def draw(frame):
    """Generate a DataFrame with one hot key, several smaller keys, nulls and many duplicates."""

    def generate_df(n_rows):
        rng = Random(n_rows)
        keys = ["long"] * 6 + ["a", "b", "", None]
        values = [7] * 40 + [None, *range(-20, 60)]
        rows = [(rng.choice(keys), rng.choice(values)) for _ in range(n_rows)]
        return frame("key string, value int", rows)

    return generate_df


@pytest.fixture(
    params=[(0, 1), (1, 2), (9, 0), (9, 3), (300, 1), (5000, 2), (5000, 400)]
)
def rows_and_reach(request, draw):
    """Cover empty input, partitions smaller than the window offset, and more rows than are sampled."""
    n_rows, max_offset = request.param
    return draw(n_rows), max_offset


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_sliding_window_spans_partition_boundaries(rows_and_reach, keys):
    df, max_offset = rows_and_reach
    order_cols = ["value", "key"] if not keys else ["value"]

    def build_columns(window):
        return {
            "before": lag("value", max_offset, -99).over(window),
            "after": lead("value", max_offset).over(window),
            "around": F.sum("value").over(window.rowsBetween(-max_offset, max_offset)),
        }

    expected = df.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    assert_same_rows(
        with_sliding_window(df, keys, order_cols, max_offset, build_columns), expected
    )


@pytest.mark.parametrize("n_rows", [0, 3, 5000])
def test_running_totals_accumulate_across_partitions(draw, monkeypatch, n_rows):
    monkeypatch.setattr(series, "ROWS_PER_SLICE", 137)
    df = draw(n_rows)
    amounts = {"nth": lit(1), "total": F.col("value")}
    window = (
        Window.partitionBy("key")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = df.withColumns(
        {name: F.sum(col).over(window) for name, col in amounts.items()}
    )
    assert_same_rows(with_running_totals(df, ["key"], ["value"], amounts), expected)


def test_partitions_are_balanced_when_all_rows_are_identical(spark):
    duplicates_df = spark.range(40_000).select(lit(1).alias("value"))
    numbered_df = with_running_totals(duplicates_df, [], ["value"], {"nth": lit(1)})
    by_partition = numbered_df.withColumn("task", spark_partition_id()).groupBy("task")
    stats = sorted(by_partition.agg(F.min("nth"), F.max("nth"), count("*")).collect())
    assert len(stats) > 1
    assert max(size for *_, size in stats) < 1.5 * 40_000 / len(stats)
    assert [first for _, first, _, _ in stats] == [1] + [
        last + 1 for _, _, last, _ in stats[:-1]
    ]


def test_partition_boundaries_are_independent_of_file_splits(spark):
    numbered_df = with_running_totals(spark.range(40_000), [], ["id"], {"nth": lit(1)})

    def collect_partition_starts():
        by_partition = numbered_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        return collect_sorted_rows(by_partition.agg(F.min("nth")))

    baseline = collect_partition_starts()
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert collect_partition_starts() == baseline


def test_top_k_keeps_all_ties(draw, either_size):
    df = draw(40)
    rank = dense_rank().over(Window.partitionBy("key").orderBy(desc("value")))
    expected = df.withColumn("place", rank).filter("place <= 3")
    assert_same_rows(get_top_k_rows(df, ["key"], "value", 3), expected)


def test_dense_ranks_match_standard_window_for_hot_and_regular_keys(
    draw, frame, either_size
):
    small_groups = [(f"small {n % 100}", n % 7 or None) for n in range(300)]
    df = draw(1000).union(frame("key string, value int", small_groups))
    window = Window.partitionBy("key")
    ranks = (dense_rank().over(window.orderBy(order("value"))) for order in (asc, desc))
    assert_same_rows(with_dense_ranks(df, ["key"], "value"), df.select("*", *ranks))


@pytest.mark.parametrize("descending", [False, True])
def test_tied_rows_share_their_cumulative_sum(draw, either_size, descending):
    df = draw(500)
    order = desc_nulls_first("value") if descending else asc("value")
    window = Window.partitionBy("key").orderBy(order)
    expected = df.select("*", dense_rank().over(window), F.sum("value").over(window))
    result = with_rank_and_cumulative_sum(df, ["key"], "value", descending)
    assert_same_rows(result.select("key", "value", "place", "cumulative"), expected)


def test_latest_per_key_keeps_entire_latest_row(frame):
    df = frame(
        "id int, at int, name string", [(1, 1, "z"), (1, 2, None), (None, 0, "x")]
    )
    assert_same_rows(
        get_latest_per_key(df, ["id"], ["at"]), [(1, 2, None), (None, 0, "x")]
    )
