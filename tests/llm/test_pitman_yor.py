"""Test the Pitman-Yor sampler against exact distributions and the model against reference counts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from linemill.llm import seating
from linemill.llm.pitman_yor import (
    LanguageModel,
    SamplerConfig,
    fit_language_model,
    score_texts,
)
from tests.llm.support import EDGE_CASE_ROWS, documents

DISCOUNT = 0.6


def enumerate_seatings(n_customers: int):
    """Yield the table sizes of every Chinese restaurant process seating of `n_customers`."""
    if not n_customers:
        yield []
        return
    for sizes in enumerate_seatings(n_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:n], size + 1, *sizes[n + 1 :]] for n, size in enumerate(sizes)
        )


def stirling_number(n_customers: int, n_tables: int) -> float:
    seatings = (
        sizes for sizes in enumerate_seatings(n_customers) if len(sizes) == n_tables
    )
    return sum(
        math.prod(k - DISCOUNT for size in sizes for k in range(1, size))
        for sizes in seatings
    )


def draws(n_customers: int, weight: float, n_samples: int = 20_000) -> np.ndarray:
    state = np.full(n_samples, n_customers), np.full(n_samples, weight)
    return seating.sample_table_counts(*state, DISCOUNT, np.random.default_rng(0))


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("n_customers, weight", [(1, 5), (2, 0.3), (7, 2)])
def test_sampled_table_counts_match_exact_distribution(n_customers, weight):
    exact_weights = np.array(
        [stirling_number(n_customers, t) * weight**t for t in range(n_customers + 1)]
    )
    observed = np.bincount(draws(n_customers, weight), minlength=len(exact_weights))
    assert observed / observed.sum() == pytest.approx(
        exact_weights / exact_weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("weight", [1e-9, 3, 100, 1e4])
def test_normal_approximation_matches_exact_sampling_at_threshold(weight):
    exact = draws(1024, weight, 3000)
    approximate = draws(1025, weight, 3000)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.01, abs=0.3)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.1)


def test_chain_average_matches_exact_posterior_predictive(spark):
    # In "a a a a a", the bigram (a, a) occurs four times; (start, a) and (a, end) have one table each.
    def restaurant_factor(n_customers: int, n_tables: int) -> float:
        return math.prod(1 + DISCOUNT * t for t in range(n_tables)) / math.factorial(
            n_customers
        )

    total = expected = 0
    for n_tables, n_parent_tables in product(range(1, 5), range(1, 6)):
        weight = stirling_number(4, n_tables) * restaurant_factor(5, n_tables + 1)
        weight *= (
            stirling_number(n_tables + 1, n_parent_tables)
            * restaurant_factor(n_tables + 2, n_parent_tables + 1)
            / 3 ** (n_parent_tables + 1)
        )
        parent_end_prob = (
            1 - DISCOUNT + (1 + DISCOUNT * (n_parent_tables + 1)) / 3
        ) / (n_tables + 3)
        total = total + weight
        expected = expected + weight * (1 + DISCOUNT) / 2 * parent_end_prob

    config = SamplerConfig(DISCOUNT, strength=1, n_chains=300, n_sweeps=6)
    model = fit_language_model(documents(spark, [(1, "a a a a a")]), config)
    empty_doc = score_texts(documents(spark, [(1, "")]), model).first()
    assert 10**empty_doc.score == pytest.approx(expected / total, rel=0.03)


def test_edge_case_rows_match_reference_unigram_counts(spark):
    rows = [*EDGE_CASE_ROWS, (20, "hot " * 200_000)]
    unseen_rows = [(21, "never SEEN ka"), (22, "hot hot hot")]
    model = fit_language_model(
        documents(spark, rows), SamplerConfig(n_sweeps=1), tile_bytes=300_000
    )
    counts = Counter(token for _, text in rows for token in tokens(text))
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        total = counts.total() + len(counts) + 1
        base_score = math.fsum(math.log10((n + 1) / total) for n in token_counts)
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 4),
        )

    scored = score_texts(documents(spark, rows + unseen_rows), model).collect()
    actual = Counter((*doc[:3], round(doc.base_score, 4)) for doc in scored)
    assert actual == Counter(compute_expected_row(*row) for row in rows + unseen_rows)
    assert all(doc.score < 0 and 1 < doc.perplexity < math.inf for doc in scored)


def test_reloaded_model_is_normalized_and_sensitive_to_word_order(spark, tmp_path):
    rng = random.Random(0)
    training_rows = [
        (n, rng.choice(["", "", "a", "a b", "a b", "b"])) for n in range(600)
    ]
    config = SamplerConfig(DISCOUNT, strength=1, n_sweeps=2)
    fit_language_model(documents(spark, training_rows), config, tile_bytes=300).save(
        str(tmp_path)
    )
    model = LanguageModel.load(spark, str(tmp_path))
    texts = [
        " ".join(words)
        for n in range(8)
        for words in product(["a", "b", "unknown"], repeat=n)
    ]
    scored = score_texts(documents(spark, enumerate(texts)), model).collect()
    probabilities = {texts[doc.doc_id]: 10**doc.score for doc in scored}
    assert sum(probabilities.values()) == pytest.approx(1, abs=1e-5)
    assert probabilities["a b"] > 100 * probabilities["b a"]


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(documents(spark, []), SamplerConfig(n_sweeps=1))
    assert score_texts(documents(spark, [(1, "two words")]), model).first() == (
        1,
        3,
        0,
        0,
        0,
        1,
    )
    assert score_texts(documents(spark, []), model).collect() == []
