"""Detect corpus passages that overlap with the items of an evaluation benchmark."""

import math
from collections.abc import Iterable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.hashing import hash_bucket
from linemill.llm import arrays
from linemill.llm.tasks import MIB, Columns, sanitized_text, with_batch_results
from linemill.llm.words import Words
from linemill.llm.wu_manber import WuManber
from linemill.operators.joins import lookup_join
from linemill.session import get_broadcast_limit
from linemill.sources.scratch import ScratchTable

_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)
_HIT_COLUMNS = ("item_ids", "hit_spans")

# Approximate upper bound on search table bytes per byte of benchmark text.
_TABLE_GROWTH = 24
_MIN_SHARD_SIZE = 4096


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark of (item_id, text) rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Every
    sequence of `window` consecutive words in an item is a pattern; a shorter item is one pattern.
    The following columns are added, replacing any of the same name:

    * `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    * `item_ids`: the distinct ids of the matched items, as sorted strings;
    * `hit_spans`: the runs of matched words, by word index and character offset (`start` to `end`).

    Null or empty text has no words, in either table. Items that share an id count as one, and a
    null id is treated as the empty string. All rows are preserved, including duplicates.

    The benchmark size is computed eagerly. If its index fits the session's broadcast limit, the
    search is a single pass with no shuffle. Otherwise the benchmark is sharded: the documents are
    scanned once per shard, and only their hits are materialized and joined back.
    """
    spark = docs.sparkSession
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), sanitized_text()).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    shard_bytes = max(get_broadcast_limit(spark) // _TABLE_GROWTH, _MIN_SHARD_SIZE)
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)

    def with_shard_hits(df: DataFrame, shard: int, *prior_hits: Column) -> DataFrame:
        shard_items = items.where(
            hash_bucket(n_shards, "item_id", "text") == shard
        ).toArrow()
        search = partial(
            _search_shard,
            spark.sparkContext.broadcast(_WindowIndex(shard_items, window)),
        )
        return with_batch_results(
            df, search, _RESULT_SCHEMA, *prior_hits, slice_bytes=2 * MIB
        )

    prior_hits = empty_hits = F.array().cast("array<string>"), F.array().cast(
        _SPANS_TYPE
    )
    if n_shards > 1:
        texts = docs.select(sanitized_text())
        docs = _with_hits(
            docs, (with_shard_hits(texts, n, *empty_hits) for n in range(1, n_shards))
        )
        prior_hits = map(F.coalesce, _HIT_COLUMNS, empty_hits)
    annotated = with_shard_hits(docs, 0, *prior_hits)
    return annotated.withColumn("item_ids", F.array_sort(F.array_distinct("item_ids")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    nested_docs = docs.select("text", F.struct("*").alias("row"))
    annotated = find_contamination(nested_docs, benchmark, window=window)
    return annotated.where(F.col("n_hit") == 0).select("row.*")


def _with_hits(docs: DataFrame, shard_results: Iterable[DataFrame]) -> DataFrame:
    """Left-join the shards' hits to `docs` on the text digest. Rows without hits get nulls."""
    digest = F.unhex(F.sha2(sanitized_text(), 256)).alias("digest")

    def materialize_hits(shard_result: DataFrame) -> DataFrame:
        hits = shard_result.where(F.col("n_hit") > 0).select(digest, *_HIT_COLUMNS)
        return ScratchTable(hits.dropDuplicates(["digest"]), "hits").rows

    # Hits are deduplicated, so a text has at most one row per shard however often it occurs.
    aggregations = (
        F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS
    )
    hits = (
        reduce(DataFrame.union, map(materialize_hits, shard_results))
        .groupBy("digest")
        .agg(*aggregations)
    )
    keyed_docs = docs.drop(*_HIT_COLUMNS).select(digest, F.struct("*").alias("row"))
    return lookup_join(keyed_docs, hits, "digest", "left").select(
        "row.*", *_HIT_COLUMNS
    )


class _WindowIndex:
    """An index of distinct item n-grams, with a matcher per length and a posting list per n-gram."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        words = Words(items["text"].combine_chunks())
        codes = (
            words.spellings(np.arange(len(words)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        lengths = np.minimum(words.counts, window)

        self.searches: list[tuple[WuManber, pa.ListArray]] = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            starts = arrays.ranges(words.offsets[:-1], n_windows)
            starts = starts[np.lexsort([codes[starts + i] for i in range(length)])]
            run_offsets = arrays.run_offsets(
                *(codes[starts + i] for i in range(length))
            )
            postings = pa.ListArray.from_arrays(run_offsets, words.texts_of(starts))
            self.searches.append(
                (WuManber(words, starts[run_offsets[:-1]], length), postings)
            )


def _search_shard(
    shared: Broadcast, texts: pa.Array, ids: pa.ListArray, spans: pa.ListArray
) -> Columns:
    """Compute the result columns for one shard, merging in `ids` and `spans` from prior shards."""
    index, words = shared.value, Words(texts)
    is_hit = np.zeros(len(words), bool)
    text_offsets = np.repeat(words.offsets[:-1], spans.value_lengths())
    prior_spans = spans.flatten()
    first, n_words = (
        prior_spans.field(name).to_numpy() for name in ("first_word", "n_words")
    )
    is_hit[arrays.ranges(text_offsets + first, n_words)] = True

    rows = [arrays.row_numbers(ids.value_lengths())]
    item_ids = [ids.flatten().cast(pa.string())]
    for matcher, postings in index.searches:
        for match_starts, patterns in matcher.search(words):
            is_hit[match_starts[:, None] + np.arange(matcher.length)] = True
            match_rows, patterns = _distinct_pairs(
                words.texts_of(match_starts), patterns
            )
            items = postings.take(patterns)
            match_rows = np.repeat(match_rows, items.value_lengths())
            match_rows, items = _distinct_pairs(match_rows, items.flatten().to_numpy())
            rows.append(match_rows)
            item_ids.append(index.item_ids.take(items).cast(pa.string()))
    rows = np.concatenate(rows)
    order = np.argsort(rows)

    first, last = words.runs(is_hit)
    span_rows = words.texts_of(first)
    return {
        "n_words": words.counts,
        "n_hit": arrays.row_sums(is_hit, words.offsets, np.int64),
        "item_ids": arrays.to_list_array(
            rows[order], len(texts), pa.concat_arrays(item_ids).take(order)
        ),
        "hit_spans": arrays.to_struct_list_array(
            span_rows,
            len(texts),
            first_word=first - words.offsets[span_rows],
            n_words=last - first + 1,
            **words.char_spans(first, last),
        ),
    }


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(a << 32 | b), 1 << 32)
