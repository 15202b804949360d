"""Test benchmark contamination detection against brute-force n-gram matching."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linemill.llm.decontamination import drop_contaminated, find_contamination
from linemill.llm.words import Words
from linemill.llm.wu_manber import WuManber
from linemill.session import BROADCAST_LIMIT_SETTING, settings
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import get_physical_plan, collect_sorted_rows


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        tokens = split(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(hit_positions), tuple(sorted(matched_ids))


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def search(spark, rows, items):
    result = find_contamination(documents(spark, rows), benchmark(spark, items)).drop(
        "text"
    )
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result.collect()
    )


@pytest.mark.parametrize("limit", [1 << 26, 0], ids=["whole", "sharded"])
def test_finds_all_matches_with_small_vocabulary(spark, limit):
    rng = random.Random(1)

    def random_text(n_words):
        return " ".join(
            rng.choices(["a", "B,", "a-rather_longword"], [5, 4, 1], k=n_words)
        )

    items = [(n, random_text(rng.randint(6, 40))) for n in range(80)]
    rows = [(n, random_text(rng.randint(0, 300))) for n in range(60)]
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        assert search(spark, rows, items) == Counter(brute_force_overlap(rows, items))


def test_sharded_search_matches_unsharded_search(spark):
    items = [(n, generate_text(40, 500 + n)) for n in range(40)]
    contaminated_rows = [(9, " ".join(text for _, text in items))] * 2 + [
        (10, f"{items[3][1]} and more")
    ]
    docs = documents(
        spark,
        [(*row, "replaced") for row in EDGE_CASE_ROWS + contaminated_rows],
        "item_ids",
    )
    unsharded_df = find_contamination(docs, benchmark(spark, items))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        sharded_df = find_contamination(docs, benchmark(spark, items))
    assert sum(len(text) for _, text in items) > 2 * 4096
    assert sharded_df.columns == unsharded_df.columns
    assert Counter(map(repr, sharded_df.collect())) == Counter(
        map(repr, unsharded_df.collect())
    )


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (10, generate_text(15, 1)),
        (10, generate_text(15, 1)),
        (9, generate_text(12, 1)),
        (None, generate_text(11, 3)),
    ]
    items += [(1, None), (2, ""), (3, "..."), (4, "it's"), (4, "ka"), (5, "x" * 20_000)]
    assert search(spark, EDGE_CASE_ROWS, items) == Counter(
        brute_force_overlap(EDGE_CASE_ROWS, items)
    )
    assert search(spark, EDGE_CASE_ROWS, []) == Counter(
        brute_force_overlap(EDGE_CASE_ROWS, [])
    )
    assert not search(spark, [], items)


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(1, "one two"), (2, "one two")]).coalesce(1)
    result = find_contamination(docs, benchmark(spark, [(1, "two one")]))
    assert collect_sorted_rows(result.select("n_hit")) == [(0,), (0,)]


def test_span_character_offsets_are_correct_after_invalid_utf8(spark):
    text = F.lit(b"\xff\xc3\xa9 x: One, TWO; y").cast("string").alias("text")
    result = find_contamination(
        spark.range(1).select(text), benchmark(spark, [(1, "one two")])
    )
    assert result.first().hit_spans == [(2, 2, 6, 14)]
    assert "Exchange" not in get_physical_plan(result)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark, [(1, generate_text(30, 1)), (2, generate_text(30, 2)), (3, None)]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, generate_text(10, 1))]))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.where("doc_id > 1")
    )


def test_shift_table_skips_most_words(monkeypatch):
    matcher = WuManber(Words(pa.array([generate_text(200, 1)])), np.arange(191), 10)
    text = Words(pa.array([" ".join(words(50_000, 2))]))
    read_counts = []
    original_hashes = text.hashes
    monkeypatch.setattr(
        text,
        "hashes",
        lambda positions: read_counts.append(len(positions))
        or original_hashes(positions),
    )
    matcher.stops(text)
    assert sum(read_counts) < 0.3 * len(text)
