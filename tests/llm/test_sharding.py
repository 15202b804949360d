"""Test shard assignment against the optimal contiguous partitioning from dynamic programming."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm import sharding
from linemill.llm.sharding import assign_shards
from linemill.session import settings
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import LARGE_INPUT_CONF, max_partition_fraction, get_physical_plan


def optimal_max_shard_size(sizes, n_shards):
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best, total - prefix_sums)[: n + 1].min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_valid_sharding(assignments, n_shards):
    """Assert that the (group, size, shard, slot) rows form an optimal contiguous sharding."""
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in sorted(assignments, key=lambda row: row[2:]):
        group_sizes[group] += size
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert list(group_sizes) == sorted(
        group_sizes, key=lambda group: (group is not None, group)
    )
    assert len({(row[0], row[2]) for row in assignments}) == len(group_sizes)
    assert list(slots_by_shard) == list(range(min(n_shards, len(group_sizes))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        group_sizes.values(), n_shards
    )


@pytest.mark.parametrize(
    "n_rows, n_shards, hot_share",
    [(3000, 7, 0), (3000, 40, 1 / 3), (60, 40, 0), (9, 40, 0), (9, 1, 0)],
)
def test_minimizes_max_shard_size(spark, monkeypatch, n_rows, n_shards, hot_share):
    # Use a coarse size histogram to force several refinement passes, as on large inputs.
    monkeypatch.setattr(sharding, "_STRETCHES_PER_SHARD", 2)
    monkeypatch.setattr(sharding, "_ZOOM_BITS", 3)
    rng = random.Random(n_rows)
    groups = [
        1500 if rng.random() < hot_share else rng.randrange(3000) for _ in range(n_rows)
    ]
    rows = [
        (n, group, int(rng.paretovariate(2) * 99)) for n, group in enumerate(groups)
    ]
    with settings(spark, LARGE_INPUT_CONF):
        df = spark.createDataFrame(rows, "doc_id bigint, group int, size int")
        sharded_df = assign_shards(
            df, n_shards, group=F.col("group"), size=F.col("size")
        )
        assert_valid_sharding([row[1:] for row in sharded_df.collect()], n_shards)


def test_edge_case_rows_get_unique_slots(spark):
    docs = (
        documents(spark, EDGE_CASE_ROWS)
        .withColumn("size", F.length("text"))
        .drop("text")
    )
    sharded_df = assign_shards(docs, 3, group=F.col("size"), size=F.col("size"))
    assert sharded_df.columns == [*docs.columns, "slot"]
    rows = [
        (row.size, row.size or 1, row.shard, row.slot) for row in sharded_df.collect()
    ]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_valid_sharding(rows, 3)
    assert assign_shards(
        docs.where("false"), 3, group=F.col("size"), size=F.lit(1)
    ).isEmpty()


def test_skewed_group_is_spread_across_partitions_without_python_udfs(spark):
    df = spark.range(0, 4000, 1, 16).toDF("doc_id")
    with settings(spark, LARGE_INPUT_CONF):
        sharded_df = assign_shards(df, 5, group=F.lit(0), size=F.lit(1))
        assert max_partition_fraction(sharded_df) < 0.4
    assert sharded_df.where("shard = 0 AND slot = doc_id").count() == 4000
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
