"""Test language identification on synthetic languages."""

from collections import Counter
from statistics import fmean

import pytest

from linemill.llm.language import (
    drop_unidentified_languages,
    fit_language_filters,
    identify_languages,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import collect_sorted_rows

# Use more than eight languages so that one bit per language does not fit in a single byte.
LANGUAGES = {f"l{n}": words(12, n, list("abcdefghijklmnopéß中")) for n in range(11)}
FOREIGN_ALPHABET = list("qrstuvwxyz")


def make_corpus(spark, seeds, n_words, *extra_rows):
    rows = [
        (seed, generate_text(n_words, seed, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in seeds
    ]
    return documents(spark, [*rows, *extra_rows], "lang")


@pytest.fixture(scope="module")
def filters(spark):
    edge_case_rows = [(1, None, "l0"), (2, "", "mute"), (3, generate_text(500), None)]
    return fit_language_filters(make_corpus(spark, range(20), 300, *edge_case_rows))


def test_identifies_language_of_unseen_texts(spark, filters):
    predictions = identify_languages(
        make_corpus(spark, range(50, 60), 20), filters
    ).collect()
    assert all(doc.lang_pred == doc.lang and doc.score > 0.7 for doc in predictions)


def test_corrects_for_false_positives_in_undersized_filters(spark):
    undersized_filters = fit_language_filters(
        make_corpus(spark, range(20), 300), row_bits=12
    )
    assert undersized_filters.false_positive_rates.min() > 0.15
    unknown_lang_rows = [
        (n, generate_text(3000, n, FOREIGN_ALPHABET), None) for n in range(5)
    ]
    predictions = identify_languages(
        make_corpus(spark, [50], 100, *unknown_lang_rows), undersized_filters
    ).collect()
    assert all(doc.lang_pred == doc.lang for doc in predictions if doc.lang)
    assert fmean(doc.score for doc in predictions if not doc.lang) < 0.1


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [*EDGE_CASE_ROWS, (8, "12 € \U0001f600"), (9, "中")]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    assert Counter(doc[:2] for doc in predictions) == Counter(rows)
    for doc in predictions:
        if any(map(str.isalpha, doc.text or "")):
            assert doc.lang_pred in LANGUAGES and 0 <= doc.score <= 1
        else:
            assert (doc.lang_pred, doc.score) == ("und", 0)


def test_ties_resolve_to_most_frequent_language(spark):
    docs = documents(
        spark, [(1, "same", "a"), (2, "same", "b"), (3, "same", "b")], "lang"
    )
    predictions = identify_languages(docs, fit_language_filters(docs))
    assert (
        collect_sorted_rows(predictions.select("lang_pred", "score")) == [("b", 1)] * 3
    )


def test_keeps_mixed_language_texts_and_drops_gibberish(spark, filters):
    mixed_text = generate_text(50, 1, LANGUAGES["l1"]) + generate_text(
        50, 1, LANGUAGES["l2"]
    )
    docs = documents(
        spark,
        [
            (1, mixed_text),
            (2, generate_text(50, 1, FOREIGN_ALPHABET)),
            (3, "1"),
            (4, None),
        ],
    )
    assert collect_sorted_rows(
        drop_unidentified_languages(docs, filters, 0.25)
    ) == collect_sorted_rows(docs.where("doc_id = 1"))


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = fit_language_filters(documents(spark, [], "lang"))
    predictions = identify_languages(documents(spark, [(1, "word")]), empty_filters)
    assert collect_sorted_rows(predictions.select("lang_pred", "score")) == [("und", 0)]
    assert identify_languages(documents(spark, []), empty_filters).collect() == []
