"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linemill.llm.arrays import lengths_to_offsets
from linemill.llm.bag_minhash import signatures
from linemill.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from linemill.session import settings
from tests.llm.support import EDGE_CASE_ROWS, documents, words
from tests.support import LARGE_INPUT_CONF, collect_sorted_rows


def sign(bags: list[dict], signature_size: int) -> np.ndarray:
    elements = np.array([element for bag in bags for element in bag], np.uint64)
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return signatures(
        elements, weights, lengths_to_offsets(list(map(len, bags))), signature_size
    )


def jaccard_similarity(a: Counter, b: Counter) -> float:
    intersection_size = (a & b).total()
    return intersection_size / (a.total() + b.total() - intersection_size)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    tokenized_texts = [re.findall(r"\w+", text.lower()) for text in texts]
    bags = [Counter(zip(*(tokens[n:] for n in range(5)))) for tokens in tokenized_texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)

    def replace_random_words(tokens: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(tokens)), n_edits)
        return [
            f"w{rng.random():.6f}"[3:] if n in positions else w
            for n, w in enumerate(tokens)
        ]

    corpus = [replace_random_words(words(150, 1), rng.randrange(8)) for _ in range(150)]
    corpus += [words(60, 2) + words(rng.randrange(40), 100 + n) for n in range(80)]
    corpus += [words(100, 3)] * 100
    # A transitive chain with disjoint endpoints, then pairs at and just below the 0.8 threshold.
    corpus += [words(300, 4)[start : start + 100] for start in range(0, 200, 8)]
    corpus += [words(n, 5) for n in (84, 104)] + [words(n, 6) for n in (83, 104)]
    # Texts with identical shingle sets but different shingle counts.
    corpus += [words(10, 7) * n for n in (2, 10, 11)]
    rng.shuffle(corpus)
    return [" ".join(tokens) for tokens in corpus]


@pytest.mark.parametrize(
    "a, b",
    [
        ({1: 1}, {1: 3}),
        ({1: 1000, 2: 5}, {1: 700, 2: 90, 3: 1}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(300, 1000), 1)),
        ({n: n % 7 + 1 for n in range(50)}, {n: n % 5 + 2 for n in range(50)}),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(a, b):
    signature_a, signature_b = sign([a, b], 8192)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        jaccard_similarity(Counter(a), Counter(b)), abs=0.02
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [{n * 31 + k: k % 9 + 1 for k in range(n)} for n in range(1, 60)]
    assert np.array_equal(
        sign(bags, 160), np.vstack([sign([bag], 160) for bag in bags])
    )
    element_signatures = sign(
        [{element: weight} for element, weight in bags[-1].items()], 160
    )
    assert np.array_equal(element_signatures.min(axis=0), sign(bags[-1:], 160)[0])


@pytest.mark.parametrize(
    "matching, session",
    [(MatchConfig(), {}), (MatchConfig(block_texts=4), LARGE_INPUT_CONF)],
    ids=["whole", "in_blocks"],
)
def test_clusters_are_connected_components_of_similar_pairs(
    spark, texts, matching, session
):
    with settings(spark, session):
        clusters = cluster_near_duplicates(documents(spark, enumerate(texts)), matching)
        assert collect_sorted_rows(clusters) == brute_force_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    extra_rows = [(8, "Two words"), (9, "two, WORDS!"), (10, "!?"), (None, "two words")]
    extra_rows += [(11, EDGE_CASE_ROWS[-1][1] + " and a little more")]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows)
    deduplicated_df = drop_near_duplicates(docs)
    expected = {*EDGE_CASE_ROWS, (8, "Two words"), (10, "!?")} - {(None, None), (0, "")}
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
