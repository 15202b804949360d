"""Identify the language of a text by matching its byte n-grams against per-language Bloom filters.

The filters share their hash functions and are stored bit-sliced: row r holds bit r of every filter.
ANDing three rows therefore gives the bitmask of all languages that contain an n-gram, and counting
a language's set bits over a text gives its hit count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm import arrays
from linemill.llm.tasks import (
    MIB,
    Batches,
    Columns,
    map_batches,
    rebatch_by_text_bytes,
    sanitized_text,
    with_batch_results,
)
from linemill.llm.words import BYTE_MASKS, LETTERS, SPACE, to_padded_bytes
from linemill.sources.scratch import ScratchTable

UNDETERMINED = "und"

_HASH_MULTIPLIERS = arrays.mix64(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)
_COUNTS_PER_FLUSH = 2_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. `masks[r]` has one bit per language, most frequent first."""

    languages: list[str]
    orders: Sequence[int]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs: DataFrame,
    *,
    orders: Sequence[int] = (3, 5),
    min_frequency: float = 1e-6,
    min_frequency_ratio: float = 0.25,
    row_bits: int = 21,
    max_bytes: int = 64 * MIB,
) -> LanguageFilters:
    """Build the filters from all (lang, text) rows; `orders` are n-gram sizes of 1 to 7 bytes.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_frequency`, and at least `min_frequency_ratio` times its highest frequency in any language.
    This excludes quotations and foreign boilerplate. The filters have `2 ** row_bits` rows, or
    fewer if that would exceed `max_bytes`; false positive rates are measured and corrected for.

    Rows with a null language or no n-grams are ignored. Duplicate rows are counted each time.
    """
    labelled = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    schema = "lang string, gram bigint, n bigint"
    partial_counts = map_batches(labelled, partial(_count_ngrams, orders), schema)
    counts = ScratchTable(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
    )

    totals = counts.rows.groupBy("lang").agg(F.sum("n").alias("total"))
    max_languages = max_bytes * 8 >> 12
    languages = (
        totals.orderBy(F.desc("total"), "lang").limit(max_languages + 1).toArrow()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"over {max_languages} languages do not fit into {max_bytes} bytes"
        )
    bytes_per_row = len(languages) // 8 + 1
    row_bits = min(row_bits, (max_bytes // bytes_per_row).bit_length() - 1)

    indexed_languages = languages.append_column(
        "number", pa.array(range(len(languages)), pa.int32())
    )
    frequency = F.col("n") / F.col("total")
    selected_ngrams = (
        counts.rows.join(
            F.broadcast(docs.sparkSession.createDataFrame(indexed_languages)), "lang"
        )
        .where(frequency >= min_frequency)
        .withColumn(
            "ratio", frequency / F.max(frequency).over(Window.partitionBy("gram"))
        )
        .where(F.col("ratio") >= min_frequency_ratio)
    )
    filters = _build_bloom_filters(
        selected_ngrams.select("number", "gram"), len(languages), row_bits
    )
    counts.delete()

    masks = np.zeros((1 << row_bits, bytes_per_row), np.uint8)
    for lang_index, words in enumerate(filters):
        bits = np.unpackbits(words.view(np.uint8), bitorder="little")
        masks[:, lang_index // 8] |= bits << (lang_index % 8)
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / len(masks)
    return LanguageFilters(
        languages["lang"].to_pylist(),
        orders,
        masks,
        fill_ratios ** len(_HASH_MULTIPLIERS),
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, the language matching the most n-grams, and `score`, the fraction matched.

    A text that is null or has no letters is labelled `und` with score 0, as is every text if the
    filters contain no languages. Ties go to the more frequent language. All rows are preserved, and
    existing columns with the same names are replaced. Does not shuffle.
    """
    identify = partial(
        _identify_batch, docs.sparkSession.sparkContext.broadcast(filters)
    )
    return with_batch_results(
        docs, identify, "lang_pred string, score double", slice_bytes=MIB // 4
    )


def drop_unidentified_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float
) -> DataFrame:
    """Keep the rows in a known language that score at least `min_score`, preserving all columns."""
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), filters
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.where(is_known).select("row.*")


def _identify_batch(shared: Broadcast, texts: pa.Array) -> Columns:
    filters = shared.value
    hits = np.zeros((len(filters.languages), len(texts)))
    ngram_counts = np.zeros(len(texts))
    for ngrams, starts, ends in _extract_ngrams(texts, filters.orders):
        row_indices = _bloom_row_indices(ngrams, len(filters.masks).bit_length() - 1)
        masks = np.bitwise_and.reduce(
            [filters.masks.take(indices, axis=0) for indices in row_indices]
        )
        ngram_counts += ends - starts
        for lang_index, lang_hits in enumerate(hits):
            lang_hits += _popcounts(
                masks[:, lang_index // 8] & (1 << lang_index % 8), starts, ends
            )

    # Correct for each filter's false positive rate f: hits = true + f * (n - true).
    fp_rates = filters.false_positive_rates[:, None]
    scores = (hits / np.maximum(ngram_counts, 1) - fp_rates) / np.maximum(
        1 - fp_rates, 1e-9
    )
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
    scores = np.vstack([scores, np.where(has_letter, -np.inf, np.inf)])
    best_indices = scores.argmax(axis=0)
    return {
        "lang_pred": pa.array([*filters.languages, UNDETERMINED]).take(best_indices),
        "score": np.where(best_indices < len(hits), scores.max(axis=0).clip(0, 1), 0),
    }


def _extract_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each order, yield the n-gram at every byte position and each text's [start, end) range.

    Texts are lower-cased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    data, offsets = to_padded_bytes(pc.utf8_lower(texts), LETTERS)
    is_extra_space = (data == SPACE) & (np.roll(data, 1) == SPACE)
    is_extra_space[offsets] = is_extra_space[offsets[-1] :] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    windows = arrays.sliding_uint64_view(data[~is_extra_space])
    for order in orders:
        ngrams = windows & BYTE_MASKS[order] | np.uint64(order << 56)
        yield ngrams, offsets[:-1], np.maximum(offsets[1:] - order + 1, offsets[:-1])


def _bloom_row_indices(ngrams: np.ndarray, row_bits: int) -> list[np.ndarray]:
    return [
        (ngrams * multiplier >> (64 - row_bits)).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]


def _popcounts(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the set flags in each [start, end) range."""
    packed = np.packbits(flags, bitorder="little")
    words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
    positions = np.stack([starts, ends])
    low_bit_masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
    ranks = arrays.lengths_to_offsets(np.bitwise_count(words))[positions >> 6]
    return np.diff(
        ranks + np.bitwise_count(words[positions >> 6] & low_bit_masks), axis=0
    )[0]


def _count_ngrams(orders: Sequence[int], batches: Batches) -> Iterator[Columns]:
    """Yield (lang, gram, n) counts, pre-aggregated within the task in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def to_columns(table: pa.Table) -> Columns:
        return {name: table[name].combine_chunks() for name in table.column_names}

    buffer = []
    for batch in rebatch_by_text_bytes(batches, 2 * MIB):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for ngrams, starts, ends in _extract_ngrams(texts, orders):
                bounds = np.append(np.column_stack([starts, ends]), len(ngrams))
                is_within_text = np.repeat(
                    np.resize([True, False], len(bounds) - 1), np.diff(bounds)
                )
                unique_ngrams, counts = (
                    pa.array(ngrams[is_within_text].view(np.int64))
                    .value_counts()
                    .flatten()
                )
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": unique_ngrams,
                            "n": counts,
                        }
                    )
                )
        if sum(map(len, buffer)) > _COUNTS_PER_FLUSH:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _COUNTS_PER_FLUSH // 2:
                yield to_columns(buffer.pop())
    if buffer:
        yield to_columns(merge_counts(buffer))


def _build_bloom_filters(
    ngrams: DataFrame, n_languages: int, row_bits: int
) -> np.ndarray:
    """Build each language's filter as 64-bit words, collecting only those words to the driver."""

    def set_bits(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for indices in _bloom_row_indices(
                batch["gram"].to_numpy().view(np.uint64), row_bits
            ):
                yield {
                    "number": batch["number"],
                    "word": indices >> 6,
                    "bits": 1 << (indices & 63),
                }

    bits = map_batches(ngrams, set_bits, "number int, word int, bits bigint")
    lang_indices, word_indices, words = (
        bits.groupBy("number", "word").agg(F.bit_or("bits")).toArrow().columns
    )
    filters = np.zeros((n_languages, 1 << (row_bits - 6)), "<u8")
    filters[lang_indices.to_numpy(), word_indices.to_numpy()] = words.to_numpy().view(
        np.uint64
    )
    return filters
