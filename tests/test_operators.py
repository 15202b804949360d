"""Tests for line, aggregate, graph and correlation operators against plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from linemill.operators import lines
from linemill.operators.aggregates import get_latest_per_key, sum_by_key
from linemill.operators.correlation import item_correlations
from linemill.operators.graphs import component_roots, page_rank
from linemill.session import settings
from tests.support import make_lines_df, collect_sorted_rows

MAX_LONG = 2**63 - 1


def test_strict_parsing_reports_invalid_number(spark):
    accepted_lines = ["a,7", "a,b,c", "a", None]
    assert (
        lines.with_long_key(make_lines_df(spark, accepted_lines)).where("k = 7").count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="' 8' is not a 64-bit integer"):
        lines.with_long_key(make_lines_df(spark, [*accepted_lines, "a, 8"])).collect()


def test_strict_bucketing_reports_out_of_range_value(spark):
    assert collect_sorted_rows(lines.with_bucket(spark.range(-33, -32), "id")) == [
        (-33, 0)
    ]
    with pytest.raises(SparkRuntimeException, match="-34 is in no range"):
        lines.with_bucket(spark.range(-34, 0), "id").collect()


def test_filter_field_count_requires_exact_or_minimum_count(spark):
    fields_df = lines.with_fields(make_lines_df(spark, ["a", "a,b,", "a,,b", None]))
    assert collect_sorted_rows(
        lines.filter_field_count(fields_df, exactly=2).select("line")
    ) == [("a,b,",)]
    assert lines.filter_field_count(fields_df, at_least=2).count() == 2
    with pytest.raises(ValueError):
        lines.filter_field_count(fields_df)


def test_only_final_sum_can_overflow(spark):
    in_range_rows = [("fits", value) for value in (MAX_LONG, MAX_LONG, -MAX_LONG)]
    df = spark.createDataFrame(
        [*in_range_rows, ("over", MAX_LONG), ("over", 1)], ["key", "k"]
    )
    lenient_df = sum_by_key(df.coalesce(1), "key", "k", strict=False)
    assert collect_sorted_rows(lenient_df) == [("fits", 3, MAX_LONG), ("over", 2, None)]
    with pytest.raises(
        SparkRuntimeException, match=f"'over' does not fit 64 bits: {2**63}"
    ):
        sum_by_key(df, "key", "k").collect()


def test_get_latest_per_key_takes_all_columns_from_same_row(spark):
    rows = [("z", "a", 1, 9), (None, "a", 2, 0), ("y", "b", 1, 1), ("x", "b", 1, 2)]
    df = spark.createDataFrame(rows, ["name", "key", "time", "id"])
    assert collect_sorted_rows(get_latest_per_key(df, "key", ["time", "id"])) == [
        rows[1],
        rows[3],
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(1000, 1200), 200)))
    star_edges = [(2250, leaf) for leaf in range(2000, 2500)]
    random_edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    edges = chain_edges + star_edges + random_edges + random_edges[:10]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert collect_sorted_rows(
        component_roots(spark.createDataFrame(edges, ["a", "b"]))
    ) == sorted(expected)


def test_splitting_high_degree_node_preserves_page_rank(spark):
    rng = random.Random(4)
    edges = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(40)) for _ in range(200)
    ]
    weights = Counter(edge for a, b in edges if a != b for edge in ((a, b), (b, a)))
    weighted_degrees = Counter(a for a, _ in weights.elements())
    scores = dict.fromkeys(weighted_degrees, 1 / len(weighted_degrees))
    for _ in range(7):
        contributions = Counter()
        for (a, b), weight in weights.items():
            contributions[b] += scores[a] * weight / weighted_degrees[a]
        scores = {
            node: 0.15 / len(scores) + 0.85 * contributions[node] for node in scores
        }

    ranks_df = page_rank(
        spark.createDataFrame(edges, ["a", "b"]), steps=7, slice_size=5
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize("block_size", [3, 256])
def test_correlations_match_numpy_regardless_of_block_size(spark, block_size):
    rng = random.Random(5)
    items = defaultdict(dict)
    for key in range(40):
        for item in rng.sample("abcdefghijk", rng.randint(1, 6)):
            items[item][key] = 50 if item == "a" else rng.randrange(1000)

    expected = []
    for a, b in combinations(sorted(items), 2):
        pairs = [
            (items[a][key], items[b][key]) for key in items[a].keys() & items[b].keys()
        ]
        if len(pairs) >= 3:
            r = (
                None
                if a == "a"
                else pytest.approx(np.corrcoef(*zip(*pairs))[0, 1], abs=1e-12)
            )
            expected.append((a, b, len(pairs), r))

    rows = [
        (key, item, value)
        for item, values in items.items()
        for key, value in values.items()
    ]
    values = spark.createDataFrame(rows, "key int, item string, value int")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        assert (
            collect_sorted_rows(item_correlations(values, block_size=block_size))
            == expected
        )
