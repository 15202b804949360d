"""Tests for the toxicity tagger using brute-force enumeration and held-out texts. Insults are fictional."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from linemill.llm.crf import forward_backward
from linemill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import collect_sorted_rows

INSULTS = ["Grobnik", "snarfle", "zütface"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    doc_words = words(30 + seed % 90, seed)
    for insult in rng.choices(INSULTS, k=3):
        doc_words.insert(rng.randint(0, len(doc_words)), insult)
    return " ".join(doc_words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(30 + n % 90, n) if n % 5 else generate_toxic_text(n))
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows]
    labels += [
        (None, 1),
        (101, None),
        (100, 0),
        (100, 1),
        (-5, 0),
        (7, 0),
        (4, 0),
        (9999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), labels, sample_bytes=100_000
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    # Use 30 sequences of 9 words so that many of them cross a lane boundary.
    logits, pairwise_scores = rng.normal(0, 4, (2, 30, 9))
    pairwise_scores[:, 0] = 0
    logits[0, :4] = 80, -80, 150, -150
    tags = np.array(list(product([0, 1], repeat=9)))
    pair_indicators = tags * np.roll(tags, 1, axis=1)
    weights = np.exp(logits @ tags.T + pairwise_scores @ pair_indicators.T)
    probs = weights / weights.sum(axis=1, keepdims=True)

    unary_marginals, pairwise_marginals, log_partition = forward_backward(
        logits.ravel(), pairwise_scores.ravel()
    )
    assert unary_marginals.reshape(30, 9) == pytest.approx(probs @ tags)
    assert pairwise_marginals.reshape(30, 9)[:, 1:] == pytest.approx(
        (probs @ pair_indicators)[:, 1:]
    )
    assert log_partition == pytest.approx(np.log(weights.sum(axis=1)).sum())


def test_learns_toxic_words_from_document_labels(spark, model):
    rows = [
        (n, generate_text(n % 400, n) if n % 2 else generate_toxic_text(n))
        for n in range(1000, 1100)
    ]
    for doc in score_toxicity(documents(spark, rows), model).collect():
        assert (doc.score > 0.5) == (doc.doc_id % 2 == 0)
        flagged_text = " ".join(
            doc.text[span.start : span.end] for span in doc.toxic_spans
        )
        assert flagged_text.split() == [
            word for word in doc.text.split() if word in INSULTS
        ]


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (50, generate_toxic_text(50))])
    filtered_df = drop_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(EDGE_CASE_ROWS)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    rows, labels = [], []
    for n in range(200):
        prefix = generate_text(10, n)
        phrase = ["soggy turnip", "soggy field", "fresh turnip"][n % 3]
        rows.append((n, f"{prefix}{phrase} {generate_text(10, n + 999)}"))
        labels.append(
            (n, int(n % 3 == 0), [] if n % 3 else [(len(prefix), len(prefix) + 12)])
        )
    schema = "doc_id bigint, toxic int, spans array<struct<start: int, end: int>>"
    fitted_model = fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, schema)
    )
    text = "a fresh turnip in a soggy field, you soggy turnip"
    [span] = (
        score_toxicity(documents(spark, [(1, text)]), fitted_model).first().toxic_spans
    )
    assert text[span.start : span.end] == "soggy turnip"


def test_long_documents_do_not_dominate_training_sample(spark):
    rows = [
        (n, generate_text(60, n) if n % 2 else generate_toxic_text(n))
        for n in range(160)
    ]
    # Each of these nearly fills its class's sample budget and carries no training signal.
    rows += [(n, f"{n} {'x' * 59_990}") for n in range(1000, 1400)]
    labels = spark.createDataFrame(
        [(n, 1 - n % 2) for n, _ in rows], "doc_id bigint, toxic int"
    )
    fitted_model = fit_toxicity(documents(spark, rows), labels, sample_bytes=60_000)
    scored_df = score_toxicity(
        documents(spark, [(1, generate_text(60, 999)), (2, generate_toxic_text(998))]),
        fitted_model,
    )
    assert collect_sorted_rows(scored_df.selectExpr("doc_id", "score > 0.5")) == [
        (1, False),
        (2, True),
    ]


def test_model_fitted_without_labels_flags_nothing(spark):
    docs = documents(spark, [(1, generate_toxic_text(1)), (2, None)])
    untrained_model = fit_toxicity(
        docs, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    scored_df = score_toxicity(docs, untrained_model)
    assert (
        collect_sorted_rows(scored_df.selectExpr("score < 0.05", "size(toxic_spans)"))
        == [(True, 0)] * 2
    )
