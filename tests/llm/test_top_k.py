"""Tests for top-k search against a brute-force reference implementation."""

import random
from collections import Counter
from operator import mul

import pytest

from linemill.llm.top_k import quantize, top_inner_products

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def search(spark, queries, candidates, k, **options):
    input_dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (queries, candidates))
    dfs_with_name_conflicts = (
        df.selectExpr("*", "0 AS score", "0 AS block") for df in input_dfs
    )
    return Counter(
        map(tuple, top_inner_products(*dfs_with_name_conflicts, k, **options).collect())
    )


@pytest.mark.parametrize("size, n_lists", [(1, 3), (100, 2), (2**29, 9)])
def test_results_are_exact_with_ties_duplicates_and_large_values(spark, size, n_lists):
    rng = random.Random(size)
    vectors = [[rng.randint(-size, size) for _ in range(7)] for _ in range(400)]
    rows = [(n, vectors[n if n % 3 else 0]) for n in range(400)]
    actual = search(spark, rows[::4], rows, 5, n_lists=n_lists, block_rows=90)
    assert actual == Counter(brute_force_top_k(rows[::4], rows, 5))


def test_handles_all_negative_scores(spark):
    rows = [(n, [n, 50 - n % 7]) for n in range(1, 40)]
    queries = [(0, [-3, -1])]
    assert search(spark, queries, rows, 3) == Counter(
        brute_force_top_k(queries, rows, 3)
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (1, [5, 5]), (2, []), (3, [-4]), (4, [1, 1, 9])]
    rows = valid_rows + [
        valid_rows[0],
        (None, [1, 1]),
        (5, None),
        (6, [1, None]),
        (7, [2**40, 0]),
    ]
    assert search(spark, rows, rows, 5) == Counter(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )
    assert not search(spark, [], rows, 5) and not search(spark, rows, [], 5)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    invalid = [None, [None], [float("nan")], [1.0, float("-inf")], [1e30]]
    vectors_df = spark.createDataFrame(
        [(v,) for v in [[0.999, -0.001], [], *invalid]], "v array<float>"
    )
    actual = [row[0] for row in vectors_df.select(quantize("v", 256)).collect()]
    assert actual == [[255, -1], [], *[None] * len(invalid)]
