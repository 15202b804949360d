"""Tests that sketches and samples stay within their stated error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linemill.operators import sampling, sketches
from linemill.queries import estimates, jobs
from linemill.queries import sql_views as views
from linemill.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    counting_reads,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)


def get_keyed_rows(tables: str) -> tuple[list[tuple], list[tuple]]:
    """Return the (line_id, key, line) rows of the roster and of the records."""
    sides = views.KEYED_STUDENTS, views.KEYED_RECORDS
    return tuple(
        fetch_sql_rows(tables, f"SELECT line_id, key, line FROM {side}")
        for side in sides
    )


def test_approx_distinct_words(spark, tables):
    exact_counts = fetch_sql_rows(
        tables,
        f"""SELECT folder, count(*), count(DISTINCT word) FROM {views.WORDS}
            GROUP BY ROLLUP (folder) HAVING count(*) > 0""",
    )
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.05, abs=2)) for row in exact_counts
    ]
    assert (
        collect_sorted_rows(estimates.approx_distinct_words(spark, tables)) == expected
    )


def test_approx_frequent_words(spark, tables):
    counts = dict(
        fetch_sql_rows(
            tables, f"SELECT word, count(*) FROM {views.WORDS} GROUP BY word"
        )
    )
    assert_frequent_items(
        collect_sorted_rows(estimates.approx_frequent_words(spark, tables)),
        counts,
        1000,
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    zipf = F.floor(F.pow(F.lit(1e7), F.rand(1))).cast("string")
    values_df = spark.range(0, 300_000, 1, 6).select(zipf.alias("value"))
    counts = Counter(values_df.toArrow()["value"].to_pylist())
    assert_frequent_items(
        collect_sorted_rows(
            sketches.find_frequent_values(values_df, "value", one_in=200)
        ),
        counts,
        200,
    )


def assert_frequent_items(
    reported: list[tuple], counts: dict[str, int], one_in: int
) -> None:
    total = sum(counts.values())
    threshold = total / one_in
    assert {value for value, n in counts.items() if n >= threshold} <= {
        row[0] for row in reported
    }
    for value, estimate, n_values in reported:
        assert n_values == total
        assert abs(estimate - counts[value]) <= threshold / 2 <= counts[value]


def test_approx_range_bounds(spark, tables):
    values = [k for (k,) in fetch_sql_rows(tables, f"SELECT k FROM {views.SCORES}")]
    assert_valid_cut_points(
        collect_sorted_rows(estimates.approx_range_bounds(spark, tables)), values
    )


def test_quantiles_preserve_64_bit_precision(spark):
    hashes_df = spark.range(0, 200_000, 1, 6).select(F.xxhash64("id").alias("k"))
    values = sorted(hashes_df.toArrow()["k"].to_pylist())
    assert_valid_cut_points(
        collect_sorted_rows(sketches.estimate_quantiles(hashes_df, "k", 16)), values
    )


def assert_valid_cut_points(cut_points: list[tuple], values: list[int]) -> None:
    assert [row[0] for row in cut_points] == (list(range(1, 16)) if values else [])
    assert [row[1] for row in cut_points] == sorted(row[1] for row in cut_points)
    for index, cut_point, n_values in cut_points:
        n_below = bisect_left(values, cut_point)
        n_at_or_below = bisect_right(values, cut_point)
        assert n_values == len(values) and n_below < n_at_or_below
        assert n_below <= (index / 16 + 0.005) * n_values + 1
        assert n_at_or_below >= (index / 16 - 0.005) * n_values - 1


def test_sort_by_stored_bounds_balances_partitions_and_colocates_equal_values(
    spark, tables
):
    rows = collect_sorted_rows(estimates.sort_by_stored_bounds(spark, tables))
    assert [row[:3] for row in rows] == fetch_sql_rows(
        tables, jobs.SORT_GLOBAL_DESC_SQL
    )
    value_counts = Counter(row[2] for row in rows)
    partition_ids = [row[3] for row in rows]
    assert partition_ids == sorted(partition_ids)
    assert len({row[2:] for row in rows}) == len(value_counts)
    for size in Counter(partition_ids).values():
        assert size <= (1 / 16 + 0.01) * len(rows) + max(value_counts.values())


def test_bloom_filter_has_no_false_negatives(spark, tables):
    students, records = get_keyed_rows(tables)
    student_keys = {row[1] for row in students}
    record_keys = {row[1] for row in records}
    rows = collect_sorted_rows(estimates.approx_semi_filter(spark, tables))
    retained_keys = {row[1] for row in rows}
    assert rows == [
        row for row in records if row[1] in student_keys or row[1] in retained_keys
    ]
    assert (
        len(retained_keys - student_keys) <= 0.02 * len(record_keys - student_keys) + 5
    )


@pytest.mark.parametrize("session", [{}, LARGE_INPUT_CONF], ids=["whole", "in_shards"])
def test_bloom_filter_has_low_false_positive_rate(spark, tmp_path, session):
    sketches.write_bloom_filter(spark.range(50_000), "id", str(tmp_path))
    bloom_filter = sketches.read_bloom_filter(spark, str(tmp_path))
    with settings(spark, session):
        filtered_df = sketches.apply_bloom_filter(
            spark.range(150_000), "id", bloom_filter
        )
        n_members, n_retained = filtered_df.agg(
            F.count_if(F.col("id") < 50_000), F.count("*")
        ).first()
    assert n_members == 50_000 and n_retained - n_members < 0.01 * 100_000


def test_sharded_bloom_filter_avoids_shuffle(spark, tmp_path, monkeypatch):
    sketches.write_bloom_filter(spark.range(50_000), "id", str(tmp_path))
    bloom_filter = sketches.read_bloom_filter(spark, str(tmp_path))
    # Disable checkpointing so that the joins for all shards appear in a single plan.
    monkeypatch.setattr(sketches, "checkpoint", lambda df: df)
    with settings(spark, LARGE_INPUT_CONF):
        plan = get_physical_plan(
            sketches.apply_bloom_filter(spark.range(150_000), "id", bloom_filter)
        )
    assert plan.count("BroadcastHashJoin") == 3 and not re.search(r"\bExchange ", plan)


def test_approx_join_size(spark, tables):
    left_counts, right_counts = (
        Counter(row[1] for row in side) for side in get_keyed_rows(tables)
    )
    n_pairs = sum(n * right_counts[key] for key, n in left_counts.items())
    expected = (
        left_counts.total(),
        right_counts.total(),
        pytest.approx(n_pairs, rel=0.1, abs=100),
    )
    assert collect_sorted_rows(estimates.approx_join_size(spark, tables)) == [expected]


def test_small_sketch_estimates_join_size_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_JOIN_SKETCH_WIDTH", 2048)
    left_df = spark.range(-1, 100_000).select(F.greatest("id", F.lit(0)).alias("key"))
    right_df = spark.range(-150_000, 300_000).select(
        F.greatest(F.col("id") % 100_000, F.lit(0))
    )
    (left_df, left_reads), (right_df, right_reads) = map(
        counting_reads, (left_df, right_df.toDF("key"))
    )
    n_left, n_right, n_pairs = sketches.estimate_join_size(
        left_df, right_df, "key"
    ).first()
    assert n_pairs == pytest.approx(2 * 150_003 + 3 * 99_999, rel=0.1)
    assert (
        (left_reads.value, right_reads.value) == (n_left, n_right) == (100_001, 450_000)
    )


@pytest.mark.parametrize("n_dominant", [0, 200_000])
def test_approx_join_size_with_high_cardinality_keys(spark, tmp_path, n_dominant):
    keys_by_table = {
        "student_lines": spark.range(120_000),
        "record_lines": spark.range(-n_dominant, 300_000).selectExpr(
            "greatest(id, 0) % 150000 id"
        ),
    }
    for name, keys_df in keys_by_table.items():
        keys_df.selectExpr("id || ',x' AS line").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    estimate = estimates.approx_join_size(spark, str(tmp_path)).first().pairs_estimate
    assert estimate == pytest.approx(240_000 + n_dominant, rel=0.1)


def test_sampled_keys_retain_all_rows_on_both_join_sides(spark, tables):
    input_rows = [
        (tag, *row)
        for tag, side in enumerate(get_keyed_rows(tables), start=1)
        for row in side
    ]
    rows = collect_sorted_rows(estimates.sample_join_inputs(spark, tables))
    sampled_keys = {row[2] for row in rows}
    n_keys = len({row[2] for row in input_rows})
    assert rows == [row for row in input_rows if row[2] in sampled_keys]
    assert abs(len(sampled_keys) - n_keys / 10) <= 1.5 * math.sqrt(n_keys)


def test_sample_depends_on_seed_but_not_row_order(spark):
    keys_df = spark.range(1000)
    sample = collect_sorted_rows(sampling.sample_by_key(keys_df, "id", 0.1))
    assert sample == collect_sorted_rows(
        sampling.sample_by_key(keys_df.orderBy(F.desc("id")), "id", 0.1)
    )
    assert sample != collect_sorted_rows(
        sampling.sample_by_key(keys_df, "id", 0.1, seed=1)
    )
