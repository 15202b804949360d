"""Test that sequence packing emits every token exactly once, in order, at minimum cost."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest

from linemill.llm.ordering import range_partition_by_id
from linemill.llm.packing import assemble_sequences, find_optimal_cuts, pack_documents
from linemill.llm.queries import BYTE_TOKENIZER
from linemill.llm.tokenizing import tokenizer_path
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    ids_to_bytes,
    plain_ids,
    generate_text,
)
from tests.support import max_partition_fraction, collect_sorted_rows


def pack(docs, **options):
    return pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), end_id=1, **options)


def in_order(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


@pytest.mark.parametrize("seed", range(20))
def test_cut_cost_matches_dynamic_programming_optimum(seed):
    rng, max_length = random.Random(seed), 20
    positions = list(accumulate((rng.randint(1, 12) for _ in range(60)), initial=0))
    costs = {position: rng.choice([0, 3, 30]) for position in positions}
    min_costs = {0: 0}
    for end in positions[1:]:
        candidate_costs = (
            min_costs[start] + max_length - (end - start)
            for start in min_costs
            if end - start <= max_length
        )
        min_costs[end] = costs[end] + min(candidate_costs)

    cuts = find_optimal_cuts(positions, list(costs.values()), max_length)
    assert all(0 < end - start <= max_length for start, end in pairwise(cuts))
    assert (
        sum(max_length - (b - a) + costs[b] for a, b in pairwise(cuts))
        == min_costs[positions[-1]]
    )


@pytest.mark.parametrize("length", [7, 2048])
def test_packed_pieces_reconstruct_corpus_in_order(spark, length):
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(n * 7 % 900, n)) for n in range(200)
    ]
    pieces = in_order(
        pack(documents(spark, rows), sequence_length=length, run_bytes=200_000)
    )

    sequence_sizes = []
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        sequence_sizes.append(sum(lengths))
    assert max(sequence_sizes) <= length
    assert length < 100 or sum(sequence_sizes) > 0.97 * length * len(sequence_sizes)

    reconstructed = []
    for piece in pieces:
        if not piece.start:
            reconstructed.append((piece.doc_id, piece.doc_tokens, bytearray()))
        assert (
            len(reconstructed[-1][2]) == 4 * piece.start
            and len(piece.ids) == 4 * piece.length
        )
        reconstructed[-1][2].extend(piece.ids)
    tokenized_docs = [
        (doc_id, [*plain_ids(BYTE_TOKENIZER, text), 1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), ids_to_bytes(ids))
        for doc_id, ids in support.sort_by_id(tokenized_docs)
    ]
    assert [doc[0] for doc in reconstructed] == [doc[0] for doc in expected]
    assert Counter((*doc[:2], bytes(doc[2])) for doc in reconstructed) == Counter(
        expected
    )


def test_prefers_small_padding_to_splitting_sentences(spark):
    # Each sentence has four tokens, and the end-of-document token adds one more.
    docs = documents(spark, [(1, "We go home. They stay here. You run off.")])
    pieces = pack(docs, sequence_length=6)
    assert [piece.length for piece in in_order(pieces)] == [4, 4, 5]
    first_sequence = min(
        assemble_sequences(pieces, pad_id=9, sequence_length=6).collect()
    )
    assert first_sequence[1:] == (
        4,
        ids_to_bytes([*plain_ids(BYTE_TOKENIZER, "We go home."), 9, 9]),
    )


def test_packing_is_independent_of_input_partitioning(spark):
    docs = documents(spark, [(n, generate_text(n % 90, n)) for n in range(300)])
    first, second = (
        pack(df, run_bytes=20_000) for df in (docs, docs.repartition(7, "text"))
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_duplicate_ids_do_not_skew_range_partitions(spark):
    docs = documents(spark, [(None, generate_text(20, n)) for n in range(300)])
    assert max_partition_fraction(range_partition_by_id(docs, 5000)) < 0.15


def test_empty_input_returns_no_pieces(spark):
    assert pack(documents(spark, [])).collect() == []
