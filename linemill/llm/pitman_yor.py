"""Score texts with a hierarchical Pitman-Yor language model, following Teh (2006).

In the Chinese restaurant process representation, each context word is a restaurant whose customers
are the words that follow it. Each of its tables is in turn a customer of one shared parent
restaurant, whose own tables draw from a uniform base distribution:

    P(w | v) = (c(v, w) - d * t(v, w) + (s + d * t(v)) * P(w)) / (s + c(v))

with customer counts c, table counts t, discount d and strength s. P(w) is computed the same way
from the parent.

The seating arrangement is inferred by blocked Gibbs sampling. Given an auxiliary Gamma variable per
restaurant and a sample of the parent's dish weights, all (context, dish) cells are independent, so
each `bigrams` tile is resampled separately. Table counts are then aggregated by word, and the
parent's seating and the weights are resampled. Several chains run in parallel, and the model
averages their predictive probabilities.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import arrays, bigrams, packed
from linemill.llm.key_tables import ENTRY_SCHEMA, KeyTable, build_entry_rows
from linemill.llm.seating import sample_table_counts
from linemill.llm.tasks import (
    MIB,
    Batches,
    Columns,
    iter_rows,
    repartition_and_sort,
    map_batches,
    map_sorted_groups,
    one_row,
    sanitized_text,
)
from linemill.operators.joins import lookup_join
from linemill.sources.filesystem import read_small_file, write_small_file
from linemill.sources.scratch import ScratchTable
from linemill.sources.tables import overwrite_table

_SEATED_TILE_SCHEMA = f"{bigrams.TILE_SCHEMA}, tables binary"
_WORD_METADATA_SCHEMA = (
    "part bigint, tile bigint, role int, words binary, counts binary"
)
_WORD_COUNTS_SCHEMA = f"{_WORD_METADATA_SCHEMA}, tables binary"
_POOLED_SCHEMA = f"{_WORD_METADATA_SCHEMA}, weights binary, totals array<double>"
_CONTEXT, _DISH = 0, 1
_WORD_VALUES = ("word_score", "log_count", "n_known")
_PAIR_VALUES = ("pair_score",)
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class SamplerConfig:
    """Prior hyperparameters (0 < `discount` < 1, `strength` > 0) and Gibbs sampler settings."""

    discount: float = 0.9
    strength: float = 10.0
    n_chains: int = 3
    n_sweeps: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0 and self.n_chains > 0):
            raise ValueError(
                "need 0 < discount < 1, a positive strength and at least one chain"
            )

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a generator seeded per step and partition, so task retries are deterministic."""
        return np.random.default_rng([self.seed, *stream_key])


@dataclass(frozen=True)
class LanguageModel:
    """Chain-averaged probabilities in back-off form, stored as log10 values.

    A word's score is the log of its parent probability times its back-off weight as a context. An
    observed bigram adds the log ratio of its probability to the back-off estimate.
    """

    words: KeyTable
    pairs: KeyTable
    n_tokens: int
    n_words: int
    unknown_score: float

    def save(self, path: str) -> None:
        """Write the model to `path` so that it persists after the Spark application ends."""
        for name in ("words", "pairs"):
            overwrite_table(getattr(self, name).entries, f"{path}/{name}")
        metadata = [self.words.n_parts, self.n_tokens, self.n_words, self.unknown_score]
        write_small_file(
            self.words.entries.sparkSession,
            f"{path}/{_METADATA_FILE}",
            json.dumps(metadata),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        n_parts, *stats = json.loads(read_small_file(spark, f"{path}/{_METADATA_FILE}"))
        words, pairs = (
            KeyTable(
                spark.read.schema(ENTRY_SCHEMA).parquet(f"{path}/{name}"),
                n_parts,
                value_cols,
            )
            for name, value_cols in (("words", _WORD_VALUES), ("pairs", _PAIR_VALUES))
        )
        return cls(words, pairs, *stats)


class _ParentTotals(NamedTuple):
    """Totals for the parent restaurant; the arrays have one row per chain."""

    n_tokens: int
    n_words: int
    opening_weight: np.ndarray
    unserved_weight: np.ndarray
    total_weight: np.ndarray

    def probabilities(self, dish_weights: np.ndarray | float) -> np.ndarray:
        return (dish_weights + self.unserved_weight) / self.total_weight


def fit_language_model(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    *,
    tile_bytes: int = 24 * MIB,
) -> LanguageModel:
    """Fit the model on the full text of every row.

    The model is stored in the shared scratch directory and grows with the data.

    Texts are tokenized on ASCII whitespace, with A to Z lower-cased and one end token appended.
    Null text is treated as empty, and duplicate rows are counted each time. Each tile is loaded by
    one task and holds the distinct bigrams of about `tile_bytes` of text.
    """
    texts = docs.select(sanitized_text())
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    grid_size = math.ceil(math.sqrt((n_bytes or 1) / tile_bytes))
    n_parts = grid_size * grid_size

    initial_tiles = bigrams.count_pairs(texts, grid_size).withColumn(
        "tables", F.lit(None).cast("binary")
    )
    tiles = ScratchTable(initial_tiles, "tiles")
    pooled, parent = _pool_word_counts(
        tiles.rows, n_parts, sampler, 0, np.zeros((sampler.n_chains, 1))
    )
    for sweep in range(1, sampler.n_sweeps + 1):
        tiles = _run_tile_step(
            tiles,
            pooled,
            n_parts,
            partial(_resample_seating, sampler, parent, sweep),
            _SEATED_TILE_SCHEMA,
        )
        pooled, parent = _pool_word_counts(
            tiles.rows, n_parts, sampler, sweep, parent.opening_weight
        )

    vocabulary = pooled.rows.where(F.isnotnull("words"))
    words = map_batches(
        vocabulary, partial(_build_word_entries, sampler, parent, n_parts), ENTRY_SCHEMA
    )
    words = ScratchTable(words, "words")
    build_pairs = partial(_build_pair_entries, sampler, parent, n_parts)
    pairs = _run_tile_step(tiles, pooled, n_parts, build_pairs, ENTRY_SCHEMA)
    return LanguageModel(
        KeyTable(words.rows, n_parts, _WORD_VALUES),
        KeyTable(pairs.rows, n_parts, _PAIR_VALUES),
        parent.n_tokens,
        parent.n_words,
        math.log10(parent.probabilities(0).mean()),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for every row.

    `score` is the log10 probability of the full text, including its end token. `base_score` is the
    same under an add-one smoothed unigram baseline. `n_known` counts in-vocabulary tokens; all
    others map to a single unknown word. A null or empty text contains only the end token. Duplicate
    rows and ids are each scored, and other columns are ignored. An untrained model gives every text
    a score of 0.
    """
    keyed = docs.select("doc_id", sanitized_text()).withColumn(
        "text_key", F.xxhash64("text")
    )
    texts = keyed.select("text_key", "text")
    doc_keys = ScratchTable(keyed.select("doc_id", "text_key"), "text-keys").rows
    sums = (
        doc_keys.groupBy("text_key")
        .count()
        .join(model.words.sums(texts, bigrams.tokens_of), "text_key")
        .join(model.pairs.sums(texts, bigrams.pairs_of).drop("n_keys"), "text_key")
    )

    # The sums include every duplicate of a text, so divide by its row count.
    word_score, log_count, n_known, pair_score, n_tokens = (
        F.col(name) / F.col("count")
        for name in (*_WORD_VALUES, *_PAIR_VALUES, "n_keys")
    )
    score = word_score + pair_score + (n_tokens - n_known) * model.unknown_score
    return lookup_join(doc_keys, sums, "text_key").select(
        "doc_id",
        n_tokens.cast("bigint").alias("n_tokens"),
        n_known.cast("bigint").alias("n_known"),
        (log_count - n_tokens * math.log10(model.n_tokens + model.n_words + 1)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


class _SeatingState(NamedTuple):
    """A tile and its per-cell state. All arrays except `context_counts` have one row per chain."""

    tile: bigrams.Tile
    tables: np.ndarray
    context_counts: np.ndarray
    context_weights: np.ndarray
    dish_weights: np.ndarray


def _run_tile_step(
    tiles: ScratchTable,
    pooled: ScratchTable,
    n_parts: int,
    step: Callable[[int, _SeatingState], Iterator[Columns]],
    schema: str,
) -> ScratchTable:
    """Apply `step` to each tile and its word weights, store the result and delete both inputs."""

    def process_tile(number: int, batches: Batches) -> Iterator[Columns]:
        tile_row, *weight_rows = iter_rows(batches)
        tile = bigrams.Tile.of(tile_row)
        word_indices = tile.word_places()

        def gather_cell_values(role: int, col_name: str, dtype: type) -> np.ndarray:
            chunks = [
                packed.unpack(row[col_name], dtype).reshape(
                    -1, packed.packed_length(row["counts"])
                )
                for row in weight_rows
                if row["role"].as_py() == role
            ]
            return np.hstack(chunks).take(word_indices[role], axis=1)

        weights = (
            gather_cell_values(role, "weights", np.float32)
            for role in (_CONTEXT, _DISH)
        )
        counts = gather_cell_values(_CONTEXT, "counts", np.int64)[0]
        return step(
            number,
            _SeatingState(tile, _unpack_table_counts(tile_row), counts, *weights),
        )

    tile_weights = pooled.rows.where(F.isnotnull("tile"))
    rows = tiles.rows.unionByName(tile_weights, allowMissingColumns=True)
    sorted_rows = repartition_and_sort(rows, "tile", n_parts, F.asc_nulls_first("part"))
    result = ScratchTable(
        map_sorted_groups(sorted_rows, "tile", process_tile, schema), "tiles"
    )
    tiles.delete()
    pooled.delete()
    return result


def _unpack_table_counts(row: dict) -> np.ndarray:
    """Return a tile's table counts by chain and cell. All chains start with one table per cell."""
    n_cells = packed.packed_length(row["cells"])
    if not row["tables"].is_valid:
        return np.ones((1, n_cells), np.int64)
    return packed.unpack(row["tables"]).reshape(-1, n_cells)


def _resample_seating(
    sampler: SamplerConfig,
    parent: _ParentTotals,
    sweep: int,
    number: int,
    seating: _SeatingState,
) -> Iterator[Columns]:
    rng = sampler.random(0, sweep, number)
    discount = sampler.discount
    weights = (
        discount * seating.context_weights * parent.probabilities(seating.dish_weights)
    )
    table_counts = [
        sample_table_counts(seating.tile.customers, chain_weights, discount, rng)
        for chain_weights in weights
    ]
    yield {
        **seating.tile.as_row(number),
        **one_row(tables=packed.pack(np.array(table_counts))),
    }


def _pool_word_counts(
    tiles: DataFrame,
    n_parts: int,
    sampler: SamplerConfig,
    sweep: int,
    opening_weight: np.ndarray,
) -> tuple[ScratchTable, _ParentTotals]:
    """Sum table counts by word, resample the parent's seating and compute the next step's weights.

    After the last sweep the weights are set to their means instead of being sampled, as required
    for the predictive distribution given a seating arrangement.
    """
    partial_counts = repartition_and_sort(
        map_batches(tiles, partial(_emit_word_counts, n_parts), _WORD_COUNTS_SCHEMA),
        "part",
        n_parts,
    )
    pool_partition = partial(_pool_partition, sampler, sweep, opening_weight)
    pooled = ScratchTable(
        map_sorted_groups(partial_counts, "part", pool_partition, _POOLED_SCHEMA),
        "pooled",
    )

    sums = dict(
        pooled.rows.select(F.posexplode("totals")).groupBy("pos").sum("col").collect()
    )
    n_tokens, n_words, *chain_totals = (
        sums.get(pos, 0) for pos in range(2 + 2 * sampler.n_chains)
    )
    n_tables, observed_weight = np.reshape(chain_totals, (2, -1, 1))
    rng = sampler.random(1, sweep)
    base_mass = sampler.strength + sampler.discount * n_tables
    new_table_weight = sampler.discount * rng.gamma(base_mass / sampler.discount)
    base_weight = base_mass if sweep == sampler.n_sweeps else rng.gamma(base_mass)
    # The uniform base distribution covers the vocabulary plus one unknown word.
    per_word_weights = new_table_weight / (n_words + 1), base_weight / (n_words + 1)
    return pooled, _ParentTotals(
        int(n_tokens), int(n_words), *per_word_weights, observed_weight + base_weight
    )


def _emit_word_counts(n_parts: int, batches: Batches) -> Iterator[Columns]:
    """Yield each tile's customer and table counts per word, keyed by the word's hash partition."""
    for row in iter_rows(batches):
        tile, table_counts = bigrams.Tile.of(row), _unpack_table_counts(row)
        for role, (words, word_indices) in enumerate(zip(tile[:2], tile.word_places())):
            sums = np.array(
                [
                    np.bincount(word_indices, counts)
                    for counts in (tile.customers, *table_counts)
                ],
                np.int64,
            )
            for part, indices in arrays.groups(
                packed.hash_partition_ids(words, n_parts)
            ):
                yield one_row(
                    part=part,
                    tile=row["tile"].as_py(),
                    role=role,
                    words=packed.pack_ascending(words[indices]),
                    counts=packed.pack(sums[0, indices]),
                    tables=packed.pack(sums[1:, indices]),
                )


def _pool_partition(
    sampler: SamplerConfig,
    sweep: int,
    opening_weight: np.ndarray,
    part: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Yield the aggregated counts and weights for each input row, followed by a row of totals.

    After the last sweep, also yield a row with the partition's full vocabulary.
    """
    partial_counts = list(iter_rows(batches))
    words_by_row = [packed.unpack_ascending(row["words"]) for row in partial_counts]
    words = arrays.distinct(np.concatenate(words_by_row))
    word_indices = [np.searchsorted(words, row_words) for row_words in words_by_row]
    counts = np.zeros((2, len(words)), np.int64)
    table_counts = np.zeros((2, sampler.n_chains, len(words)), np.int64)
    for row, indices in zip(partial_counts, word_indices):
        role = row["role"].as_py()
        counts[role][indices] += packed.unpack(row["counts"])
        table_counts[role][:, indices] += packed.unpack(row["tables"]).reshape(
            -1, len(indices)
        )

    rng = sampler.random(2, sweep, part)
    discount = sampler.discount
    is_last_sweep = sweep == sampler.n_sweeps
    chains = zip(
        table_counts[_DISH], np.broadcast_to(opening_weight, table_counts[_DISH].shape)
    )
    parent_table_counts = np.array(
        [sample_table_counts(*chain, discount, rng) for chain in chains]
    )
    means = (
        sampler.strength / discount + table_counts[_CONTEXT],
        table_counts[_DISH] - discount * parent_table_counts,
    )
    weights = np.array(means if is_last_sweep else rng.gamma(means), np.float32)

    for row, indices in zip(partial_counts, word_indices):
        role = row["role"].as_py()
        yield one_row(
            part=part,
            tile=row["tile"].as_py(),
            role=role,
            counts=packed.pack(counts[role][indices]),
            weights=packed.pack(weights[role].take(indices, axis=1)),
        )
    chain_totals = *parent_table_counts.sum(axis=1), *weights[_DISH].sum(
        axis=1, dtype=float
    )
    yield one_row(totals=np.array([counts[_DISH].sum(), len(words), *chain_totals]))
    if is_last_sweep:
        yield one_row(
            words=packed.pack_ascending(words),
            counts=packed.pack(counts[_DISH]),
            weights=packed.pack(weights),
        )


def _back_off_weights(
    sampler: SamplerConfig, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (
        sampler.discount
        * weights.mean(axis=0, dtype=float)
        / (sampler.strength + counts)
    )


def _build_word_entries(
    sampler: SamplerConfig, parent: _ParentTotals, n_parts: int, batches: Batches
) -> Iterator[Columns]:
    for row in iter_rows(batches):
        words = packed.unpack_ascending(row["words"])
        counts = packed.unpack(row["counts"])
        weights = packed.unpack(row["weights"], float).reshape(2, -1, len(words))
        back_off_weights = _back_off_weights(sampler, counts, weights[_CONTEXT])
        parent_probs = parent.probabilities(weights[_DISH]).mean(axis=0)
        values = (
            np.log10(back_off_weights * parent_probs),
            np.log10(counts + 1),
            np.ones(len(words)),
        )
        yield from build_entry_rows(words, np.array(values), counts, n_parts)


def _build_pair_entries(
    sampler: SamplerConfig,
    parent: _ParentTotals,
    n_parts: int,
    _: int,
    seating: _SeatingState,
) -> Iterator[Columns]:
    tile, table_counts, counts, context_weights, dish_weights = seating
    discounted_probs = (
        tile.customers - sampler.discount * table_counts.mean(axis=0)
    ) / (sampler.strength + counts)
    parent_probs = parent.probabilities(dish_weights).mean(axis=0)
    log_ratios = np.log10(
        1
        + discounted_probs
        / (_back_off_weights(sampler, counts, context_weights) * parent_probs)
    )
    context_indices, dish_indices = tile.word_places()
    keys = bigrams.hash_word_pairs(
        tile.contexts[context_indices], tile.dishes[dish_indices]
    )
    return build_entry_rows(
        keys, log_ratios.astype(np.float32)[None], tile.customers, n_parts
    )
