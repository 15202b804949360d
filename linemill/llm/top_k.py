"""Exact top-k inner product search using Cao and Wang's three-phase uniform threshold (TPUT).

The dimensions are split into m slices, each producing one list of partial scores per query.

1. Collect the top k entries of every local list. Their k-th highest full score is the cutoff, a
   lower bound on the true k-th highest score.
2. Send the cutoff to every list. A full score that reaches it must have a partial score of at least
   cutoff / m in some list, so only entries that meet this uniform threshold are collected.
3. Compute exact full scores for the collected entries and keep the top k.

Each tile pairs one query block with one candidate block. A tile holds every list for its
candidates, so full scores are computed locally and each tile emits at most k rows per query.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.hashing import hash_bucket
from linemill.llm import arrays
from linemill.llm.tasks import Batches, Columns, repartition_and_sort, map_sorted_groups
from linemill.operators.ordering import top_rows
from linemill.sources.scratch import checkpoint_with_metrics

# Upper bound on the absolute value of any full or partial score.
_SCORE_LIMIT = 2**62
_FLOAT64_EXACT_LIMIT = 2**53
_SCORES_PER_BATCH = 1 << 20
_QUERY_KEYS = ["query_id", "query_hash"]

CandidateSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantize(vector: Column | str, scale: int) -> Column:
    """Map components to `floor(scale * x)`; null if any is null, non-finite or exceeds 64 bits."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: F.abs(x) < float(_SCORE_LIMIT))
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    n_lists: int = 2,
    block_rows: int = 8192
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs are (vec_id, vector) with integer vectors; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Shorter vectors are zero-padded.

    Rows are deduplicated, but distinct vectors that share an id are all kept. A row is dropped if
    its id, its vector or any component is null, or if its L2 norm is at least 2 ** 31, since scores
    could then overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among identical vectors, only the k + 1 with the smallest ids can appear in a result.
    corpus_df = top_rows(
        _get_distinct_valid_vectors(candidates), ["vec_id"], k + 1, keys=["vector"]
    ).drop("pos")
    corpus_df, n_columns = _assign_blocks(corpus_df, block_rows)
    query_df, n_rows = _assign_blocks(_get_distinct_valid_vectors(queries), block_rows)
    query_df = query_df.withColumns(
        {"query_id": F.col("vec_id"), "query_hash": F.xxhash64("vector")}
    )

    def search_top_k(phase_queries: DataFrame, pick: CandidateSelector) -> DataFrame:
        block = F.col("block").cast("bigint")
        other = F.col("other").cast("bigint")
        tiles = _replicate_across_tiles(
            phase_queries, n_columns, block * n_columns + other
        ).unionByName(
            _replicate_across_tiles(corpus_df, n_rows, other * n_columns + block),
            allowMissingColumns=True,
        )
        matches = map_sorted_groups(
            repartition_and_sort(tiles, "tile", n_rows * n_columns),
            "tile",
            partial(_search_tile, pick, k, n_lists),
            "query_id bigint, query_hash bigint, vec_id bigint, score bigint",
        )
        return top_rows(
            matches, [F.desc("score"), "vec_id"], k, keys=_QUERY_KEYS, name="rank"
        )

    initial_top_k = search_top_k(
        query_df.withColumn("cutoff", F.lit(None).cast("bigint")),
        partial(_select_list_heads, k),
    )
    cutoffs = initial_top_k.where(F.col("rank") == k).select(
        *_QUERY_KEYS, F.col("score").alias("cutoff")
    )
    final_top_k = search_top_k(
        query_df.join(cutoffs, _QUERY_KEYS, "left"),
        partial(_select_above_threshold, n_lists),
    )
    return final_top_k.select("query_id", "rank", "vec_id", "score")


def _select_list_heads(k: int, scores: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Phase 1: select the top `k` entries of each list."""
    k = min(k, scores.shape[1])
    is_selected = np.zeros(scores.shape, bool)
    np.put_along_axis(is_selected, np.argpartition(scores, -k)[:, -k:], True, axis=1)
    return is_selected


def _select_above_threshold(
    n_lists: int, scores: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    """Phase 2: select entries whose partial score is at least `ceil(cutoff / n_lists)`."""
    return scores >= -(-cutoffs // n_lists)[:, None]


def _search_tile(
    pick: CandidateSelector, k: int, n_lists: int, _: int, rows: Batches
) -> Iterator[Columns]:
    """Select candidates from each list, compute their full scores and keep the top k per query."""
    tile = pa.concat_batches(list(rows))
    is_query = tile["query_id"].is_valid()
    queries = tile.filter(is_query)
    candidates = tile.filter(pc.invert(is_query))
    if not len(queries) or not len(candidates):
        return
    vectors = _to_matrix(tile["vector"])
    query_vectors = vectors[np.asarray(is_query)]
    candidate_vectors = vectors[~np.asarray(is_query)]
    ids = candidates["vec_id"].to_numpy()
    cutoffs = queries["cutoff"].fill_null(-_SCORE_LIMIT)

    for batch in arrays.slice_by_budget(
        np.full(len(queries), len(ids)), _SCORES_PER_BATCH
    ):
        is_self_match = queries["query_id"][batch].to_numpy()[:, None] == ids
        batch_cutoffs = cutoffs[batch].to_numpy()
        is_selected = np.zeros_like(is_self_match)
        for a, b in zip(
            *(
                np.array_split(matrix, n_lists, 1)
                for matrix in (query_vectors[batch], candidate_vectors)
            )
        ):
            is_selected |= pick(
                np.where(is_self_match, -_SCORE_LIMIT, a @ b.T), batch_cutoffs
            )

        query_idx, candidate_idx = np.nonzero(is_selected & ~is_self_match)
        scores = _compute_full_scores(
            query_vectors[batch], candidate_vectors, query_idx, candidate_idx
        )
        top_idx = np.flatnonzero(scores >= batch_cutoffs[query_idx])
        top_idx = top_idx[
            np.lexsort(
                [ids[candidate_idx[top_idx]], -scores[top_idx], query_idx[top_idx]]
            )
        ]
        top_idx = top_idx[arrays.ranges(0, np.bincount(query_idx[top_idx])) < k]
        yield {
            **{
                name: queries[name][batch].take(query_idx[top_idx])
                for name in _QUERY_KEYS
            },
            "vec_id": ids[candidate_idx[top_idx]],
            "score": scores[top_idx],
        }


def _compute_full_scores(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Phase 3: compute the inner products of rows `a[i]` and `b[j]`."""
    scores = np.empty(len(i), np.int64)
    batch_size = 1 + _SCORES_PER_BATCH // (1 + a.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum("nd,nd->n", a[i[batch]], b[j[batch]])
    return scores


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, using float64 for speed if inner products stay exact."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = int(lengths.max())
    is_exact = int(np.abs(values).max(initial=0)) ** 2 * width < _FLOAT64_EXACT_LIMIT
    matrix = np.zeros((len(vectors), width), np.float64 if is_exact else np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _get_distinct_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.where(
        F.isnotnull("vec_id") & (squared_norm < float(_SCORE_LIMIT))
    ).distinct()


def _assign_blocks(rows: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    rows, metrics = checkpoint_with_metrics(rows, n_rows=F.count("*"))
    n_blocks = max(math.ceil(metrics["n_rows"] / block_rows), 1)
    return rows.withColumn("block", hash_bucket(n_blocks, "vec_id", "vector")), n_blocks


def _replicate_across_tiles(
    rows: DataFrame, n_other_blocks: int, tile_id: Column
) -> DataFrame:
    """Replicate each row once per block of the other input."""
    other_block = F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    return (
        rows.withColumn("other", other_block)
        .withColumn("tile", tile_id)
        .drop("block", "other")
    )
