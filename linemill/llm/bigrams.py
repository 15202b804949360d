"""Count the bigrams in a corpus, partitioned into a 2D grid of tiles.

Words are identified by 64-bit hashes. The hash range of a bigram's first word (the context)
determines its tile row, and that of its second word (the target) determines its tile column. This
limits skew by spreading a frequent word's bigrams over a whole row and column, while no tile
outside that row and column needs to store the word.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linemill.llm import arrays, packed
from linemill.llm.tasks import (
    MIB,
    Batches,
    Columns,
    iter_rows,
    repartition_and_sort,
    map_batches,
    map_sorted_groups,
    one_row,
    rebatch_by_text_bytes,
    text_sizes,
)
from linemill.llm.words import ALL_BUT_SPACE, Words

TILE_SCHEMA = (
    "tile bigint, contexts binary, dishes binary, cells binary, customers binary"
)

_END_TOKEN = 0
_BLOCK_BYTES = 16 * MIB
_CELLS_PER_MERGE = 1 << 20


class Tile(NamedTuple):
    """A sparse matrix of bigram counts.

    `contexts` and `dishes` hold the sorted context and target word hashes. `cells` holds each
    bigram's flat index, `context_index * len(dishes) + target_index`, and `customers` its count.
    """

    contexts: np.ndarray
    dishes: np.ndarray
    cells: np.ndarray
    customers: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Tile":
        """Deserialize a tile from a `TILE_SCHEMA` row."""
        word_hashes = (
            packed.unpack_ascending(row[name]) for name in ("contexts", "dishes")
        )
        cells = packed.unpack_ascending(row["cells"], np.int64)
        return cls(*word_hashes, cells, packed.unpack(row["customers"]))

    def as_row(self, number: int) -> Columns:
        """Serialize the tile to a `TILE_SCHEMA` row with the given tile number."""
        sorted_fields = {
            name: packed.pack_ascending(getattr(self, name))
            for name in self._fields[:3]
        }
        return one_row(
            tile=number, **sorted_fields, customers=packed.pack(self.customers)
        )

    def word_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's context index in `contexts` and target index in `dishes`."""
        return np.divmod(self.cells, len(self.dishes))


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token after each text, and the token count per text.

    A text's end token is also the context of the next text's first word, so rolling the tokens by
    one gives their contexts.
    """
    tokens, counts = [], []
    for text_slice in arrays.slice_by_budget(text_sizes(texts), MIB):
        words = Words(texts[text_slice], ALL_BUT_SPACE)
        tokens.append(np.insert(words.hashes(), words.offsets[1:], _END_TOKEN))
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def pairs_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each (context, token) bigram and the bigram count per text."""
    tokens, counts = tokens_of(texts)
    return hash_word_pairs(np.roll(tokens, 1), tokens), counts


def hash_word_pairs(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Combine context and target word hashes into bigram hashes."""
    return contexts * arrays.GOLDEN_GAMMA + targets


def count_pairs(texts: DataFrame, side: int) -> DataFrame:
    """Count bigrams, returning one row per non-empty tile of a `side` by `side` grid.

    Counts are pre-aggregated within each block of texts before the shuffle.
    """
    partial_tiles = map_batches(texts, partial(_count_blocks, side), TILE_SCHEMA)
    return map_sorted_groups(
        repartition_and_sort(partial_tiles, "tile", side * side),
        "tile",
        _reduce_tile_counts,
        TILE_SCHEMA,
    )


def _count_blocks(side: int, batches: Batches) -> Iterator[Columns]:
    for block in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        tokens, _ = tokens_of(block["text"])
        tile_columns = packed.hash_partition_ids(tokens, side * side) // side
        for number, indices in arrays.groups(
            np.roll(tile_columns, 1) * side + tile_columns
        ):
            contexts, rows = arrays.factorize(tokens[indices - 1])
            targets, cols = arrays.factorize(tokens[indices])
            cell_counts = np.unique(
                rows.astype(np.int64) * len(targets) + cols, return_counts=True
            )
            yield Tile(contexts, targets, *cell_counts).as_row(number)


def _reduce_tile_counts(number: int, batches: Batches) -> Iterator[Columns]:
    tiles, n_buffered_cells = [], 0
    for row in iter_rows(batches):
        tiles.append(Tile.of(row))
        n_buffered_cells += len(tiles[-1].cells)
        if n_buffered_cells > max(_CELLS_PER_MERGE, len(tiles[0].cells)):
            tiles, n_buffered_cells = [_merge_tiles(tiles)], 0
    yield _merge_tiles(tiles).as_row(number)


def _merge_tiles(tiles: Sequence[Tile]) -> Tile:
    contexts, targets = (
        arrays.distinct(np.concatenate([getattr(tile, name) for tile in tiles]))
        for name in ("contexts", "dishes")
    )

    def reindex_cells(tile: Tile) -> np.ndarray:
        rows, cols = tile.word_places()
        row_offsets = np.searchsorted(contexts, tile.contexts) * len(targets)
        return row_offsets[rows] + np.searchsorted(targets, tile.dishes)[cols]

    cells = np.concatenate([reindex_cells(tile) for tile in tiles])
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    counts = np.concatenate([tile.customers for tile in tiles])[order]
    run_offsets = arrays.run_offsets(cells)
    return Tile(
        contexts,
        targets,
        cells[run_offsets[:-1]],
        np.add.reduceat(counts, run_offsets[:-1]),
    )
