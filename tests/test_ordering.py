"""Tests for ordering operators against Spark window functions, which use one task per group."""

from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linemill.operators.ordering import number_rows, sort_rows, top_rows
from linemill.operators.scans import ScanSpec, scan_in_order, value_ranks
from linemill.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)

N_BLOCKS = 12


@pytest.fixture(autouse=True)
def many_blocks(spark):
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": str(N_BLOCKS)}
    ):
        yield


@pytest.fixture
def rows(spark):
    """Return skewed rows: 50% share a key, 25% have a null key; `sparse` has all-null blocks."""
    return spark.range(0, 6000, 1, 5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 4 = 1 THEN id % 101 END AS key",
        "CASE WHEN id % 7 > 0 THEN id % 13 - 6 END AS amount",
        "CASE WHEN id IN (2000, 2003, 4500) OR id % 8 = 1 THEN id END AS sparse",
    )


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "amount"]])
def test_scan_matches_window_functions(rows, keys):
    scan_spec = ScanSpec(
        running_sums={"pos": F.lit(1), "total": F.col("amount")},
        previous={"before": F.col("sparse")},
        following={"after": F.col("sparse")},
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    windowed_df = rows.select(
        "*",
        F.row_number().over(window).alias("pos"),
        F.zeroifnull(F.sum("amount").over(window)).alias("total"),
        F.expr("lag(sparse) IGNORE NULLS").over(window).alias("before"),
        F.expr("lead(sparse) IGNORE NULLS").over(window).alias("after"),
    )

    def collect_runs(df) -> set[tuple]:
        """Return the runs of consecutive rows with the same key."""
        return {
            tuple(run)
            for _, run in groupby(df.collect(), lambda row: [row[k] for k in keys])
        }

    scanned_df = scan_in_order(rows, [F.desc("id")], scan_spec, keys=keys)
    assert collect_runs(scanned_df) == collect_runs(
        windowed_df.orderBy(*keys, F.desc("id"))
    )
    assert scanned_df.count() == rows.count()


def test_scan_distributes_hot_key_across_partitions(rows):
    scanned_df = scan_in_order(
        rows, ["id"], ScanSpec(running_sums={"pos": F.lit(1)}), keys=["key"]
    )
    assert max_partition_fraction(scanned_df.where(F.col("pos") > 0)) < 2 / N_BLOCKS


def test_chained_scan_uses_filtered_output_of_previous_pass(rows):
    every_third = ScanSpec(running_sums={"pos": F.lit(1)}, keep=F.col("pos") % 3 == 0)
    passes = every_third, ScanSpec(running_sums={"third": F.lit(1)})
    scanned_df = scan_in_order(rows, ["id"], *passes, keys=["key"])
    expected = [(3 * n, n) for n in range(1, 501)]
    assert (
        collect_sorted_rows(scanned_df.where("key IS NULL").select("pos", "third"))
        == expected
    )

    unskewed_df = scan_in_order(rows.where("key != 50"), ["id"], *passes, keys=["key"])
    assert get_physical_plan(unskewed_df).count("Exchange") == 1


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 6000, 1, 3 * N_BLOCKS).select(
        F.lit("same").alias("line")
    )
    assert max_partition_fraction(sort_rows(duplicates_df, ["line"])) < 2 / N_BLOCKS


def test_compressible_duplicates_stay_distributed_with_aqe_coalescing(spark):
    duplicates_df = spark.range(0, 600_000, 1, 3 * N_BLOCKS).select(
        F.lit("same").alias("line")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert max_partition_fraction(sort_rows(duplicates_df, ["line"])) < 2 / N_BLOCKS


def test_row_numbers_are_consecutive_across_partitions(rows):
    numbered = number_rows(rows.select("key").dropna(), [F.desc("key")]).collect()
    assert [row.pos for row in numbered] == list(range(1, 4501))
    assert [row.key for row in numbered] == sorted(
        (row.key for row in numbered), reverse=True
    )


def test_equal_values_share_a_rank(rows):
    window = Window.orderBy(F.desc("key"))
    expected_df = rows.select(
        "key", F.rank().over(window), F.dense_rank().over(window)
    ).distinct()
    assert collect_sorted_rows(
        value_ranks(rows, "key").drop("n_rows")
    ) == collect_sorted_rows(expected_df)


def test_top_rows_applies_limit_before_shuffle(rows):
    top_per_key_df = top_rows(rows, [F.desc("id")], 2, keys=["key"])
    assert "row_number(), 2, Partial" in get_physical_plan(top_per_key_df)
    assert collect_sorted_rows(
        top_per_key_df.where("key IS NULL").select("pos", "id")
    ) == [(1, 5999), (2, 5995)]
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_rows(rows, [F.desc("id")], 2)
    )
