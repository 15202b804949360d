"""Tests that the join operators match Spark's built-in join and mitigate hot-key skew."""

import pytest
from pyspark.sql import functions as F

from linemill.operators.as_of import as_of_join
from linemill.operators.joins import Lookup, salted_join, semi_join
from linemill.session import BROADCAST_LIMIT_SETTING, settings
from tests.support import (
    LARGE_INPUT_CONF,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)


def create_skewed_df(
    spark, value_col: str, key_counts: dict[str | None, int], n_cold_keys: int
):
    """Create (key, `value_col`) rows with the counts in `key_counts`, plus one per cold key."""
    df = spark.range(0, n_cold_keys, 1, 2).select(F.col("id").cast("string"), "id")
    for key, n_rows in key_counts.items():
        df = df.union(spark.range(0, n_rows, 1, 2).select(F.lit(key), "id"))
    return df.toDF("key", value_col)


def assert_same_rows(actual_df, expected_df):
    assert actual_df.columns == expected_df.columns
    order = [(name, "ascending") for name in actual_df.columns]
    assert (
        actual_df.toArrow().sort_by(order).columns
        == expected_df.toArrow().sort_by(order).columns
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_matches_builtin_join(spark, how):
    left_df = create_skewed_df(
        spark,
        "a",
        {"both": 700, "left": 3000, "alone": 3000, "right": 2, None: 2000},
        50,
    )
    right_df = create_skewed_df(
        spark,
        "b",
        {"both": 700, "left": 1, "lone": 3000, "right": 3000, None: 2000},
        70,
    )
    salted_df = salted_join(left_df, right_df, "key", how)
    assert "_column" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, left_df.join(right_df, "key", how))


@pytest.mark.parametrize("n_left, n_right", [(2, 50_000), (50_000, 1), (1500, 1500)])
def test_salted_join_distributes_hot_key_across_partitions(spark, n_left, n_right):
    left_df = create_skewed_df(spark, "a", {"hot": n_left}, 1000)
    right_df = create_skewed_df(spark, "b", {"hot": n_right}, 1000)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert max_partition_fraction(salted_join(left_df, right_df, "key")) < 2 / 16


def test_salted_join_skips_replication_without_hot_keys(spark):
    joined_df = salted_join(
        create_skewed_df(spark, "a", {}, 5000),
        create_skewed_df(spark, "b", {}, 5000),
        "key",
    )
    assert "explode" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark, how):
    facts_df = create_skewed_df(spark, "a", {"1": 3000, None: 5}, 30)
    narrow_df = create_skewed_df(spark, "b", {}, 20)
    wide_df = narrow_df.withColumn("b", F.array(F.struct(F.repeat(F.lit("é"), 500))))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        for lookup_df, strategy in (
            (narrow_df, "BroadcastHashJoin"),
            (wide_df, "SortMergeJoin"),
        ):
            joined_df = Lookup(lookup_df, "key").join(facts_df, how)
            assert f"{strategy} [key" in get_physical_plan(joined_df)
            assert joined_df.exceptAll(facts_df.join(lookup_df, "key", how)).isEmpty()
            assert joined_df.count() == facts_df.join(lookup_df, "key", how).count()


def test_semi_join_does_not_duplicate_rows(spark):
    left_df = create_skewed_df(spark, "a", {"1": 2}, 3)
    right_df = create_skewed_df(spark, "b", {"1": 5}, 0)
    assert collect_sorted_rows(semi_join(left_df, right_df, "key")) == [
        ("1", 0),
        ("1", 1),
        ("1", 1),
    ]


def test_rejects_unsupported_join_types(spark):
    df = create_skewed_df(spark, "a", {}, 1)
    with pytest.raises(ValueError, match="unsupported"):
        salted_join(df, df, "key", "left_anti")
    with pytest.raises(ValueError, match="unsupported"):
        Lookup(df, "key").join(df, "full")


def test_as_of_join_matches_brute_force_search(spark):
    events = [
        (key, time)
        for key in ("hot", "hot", "hot", "a", "b", None)
        for time in range(40)
    ]
    versions = [("hot", 5 + n // 3 * 4, n) for n in range(25)] + [
        ("a", 20, 0),
        (None, 0, 0),
    ]

    def get_version_as_of(key, time):
        candidates = [
            v[1:] for v in versions if key is not None and v[0] == key and v[1] <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = [(*event, get_version_as_of(*event)) for event in events]
    schema = "key string, time int, version int"
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = as_of_join(
            spark.createDataFrame(events, "key string, time int"),
            spark.createDataFrame(versions, schema),
            key="key",
            time="time",
            tie_break=["version"],
        )
        assert_same_rows(joined_df, spark.createDataFrame(expected, schema))
