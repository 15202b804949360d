"""Tests that incrementally updated token counts match a full re-encode of the edited text."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linemill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from linemill.llm.token_counts import EDITS_TYPE, count_tokens
from linemill.llm.tokenizing import tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, plain_ids, generate_text

INSERTED_STRINGS = [
    "",
    "",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "'s",
    ".",
    "x",
    "\u0301",
    "中",
]
INSERTED_STRINGS += [generate_text(90, 9)]


def count(spark, rows, tokenizer_name=BYTE_TOKENIZER):
    fields = "start", "length", "replacement"
    serialized_rows = [
        (*row[:2], json.dumps([e and dict(zip(fields, e)) for e in row[2]]))
        for row in rows
    ]
    docs = documents(spark, serialized_rows, "edits")
    return count_tokens(
        docs, tokenizer_path(tokenizer_name), edits=F.from_json("edits", EDITS_TYPE)
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_counts_match_full_encoding_after_random_edits(spark, name):
    rng = random.Random(0)
    rows = []
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS + [
        (100 + n, generate_text(n % 70, n)) for n in range(300)
    ]:
        edits, edited = [], text or ""
        for _ in range(rng.choice([0, 1, 3, 40])):
            start = rng.randint(0, len(edited))
            length = rng.choice([0, 0, 1, 2, 9, 300])
            edits.append((start, length, rng.choice(INSERTED_STRINGS)))
            edited = edited[:start] + edits[-1][2] + edited[start + length :]
        rows.append((doc_id, text, edits))
        expected[
            doc_id, edited, len(plain_ids(name, text)), len(plain_ids(name, edited))
        ] += 1
    actual_df = count(spark, rows, name).select(
        "doc_id", "text", "n_tokens_before", "n_tokens"
    )
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_clamps_out_of_range_edits_and_handles_nulls(spark):
    edits = [
        None,
        (None, 1, "no"),
        (-2, 3, "A"),
        (99, 5, "!"),
        (1, None, "-"),
        (2, 1, None),
    ]
    assert count(spark, [(1, "abc", edits)]).first().text == "A-c!"
    assert count(spark, []).collect() == []


def test_reuses_stored_token_tree_unless_stale(spark):
    initial_df = count(
        spark, [(1, generate_text(20_000), []), (2, generate_text(500), [])]
    )
    modified_text = F.when(F.col("doc_id") == 2, F.upper("text")).otherwise(
        F.col("text")
    )
    edit = F.array(F.struct(F.lit(1000), F.lit(3), F.lit("new words")))
    docs = initial_df.withColumn("text", modified_text)
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    updated_df = count_tokens(docs, tokenizer, edits=edit, trees="token_tree")
    reused, stale = sorted(updated_df.collect(), key=lambda doc: doc.doc_id)
    assert reused.n_chars_encoded < 200 < len(stale.text) < stale.n_chars_encoded
    assert all(
        doc.n_tokens == len(plain_ids(BYTE_TOKENIZER, doc.text))
        for doc in (reused, stale)
    )
