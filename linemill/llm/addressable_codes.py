"""Directly addressable codes (DACs), based on Brisaboa, Ladra and Navarro (2013).

Each integer is split into as many fixed-width chunks as it needs, least significant first. Level k
stores the k-th chunk of every value that has one, plus a continuation bitmap. A value's rank (the
number of set bits before it) is its index in the next level, and a rank directory computes it in
three reads. This stores small values compactly and allows random access without decoding others.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from linemill.llm import arrays

_WORDS_PER_BLOCK = 1024


class Level(NamedTuple):
    """One DAC level. The last level has an empty continuation bitmap and rank directory."""

    chunks: np.ndarray
    goes_on: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        """Pack the continuation flags into 64-bit words and build the rank directory."""
        packed = np.packbits(
            has_next if has_next.any() else has_next[:0], bitorder="little"
        )
        words = np.pad(packed, (0, -len(packed) % 8)).view("<u8")
        ranks = arrays.lengths_to_offsets(np.bitwise_count(words))[:-1]
        block_ranks = ranks[::_WORDS_PER_BLOCK]
        word_ranks = ranks - np.repeat(block_ranks, _WORDS_PER_BLOCK)[: len(ranks)]
        return cls(chunks, words, block_ranks.astype("<i8"), word_ranks.astype("<u2"))

    def follow(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `indices` that have another chunk, and their next-level indices."""
        word = indices >> 6
        bit = np.uint64(1) << (indices & 63).astype(np.uint64)
        continued = np.flatnonzero(self.goes_on[word] & bit)
        word = word[continued]
        lower_mask = bit[continued] - np.uint64(1)
        ranks = self.block_ranks[word // _WORDS_PER_BLOCK] + self.word_ranks[word]
        return continued, ranks + np.bitwise_count(self.goes_on[word] & lower_mask)


LEVEL_TYPES = ("u1", "<u8", "<i8", "<u2")


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned integers as levels of 8-bit chunks."""
    levels = []
    while len(values):
        has_next = values > 0xFF
        levels.append(Level.of(values.astype(np.uint8), has_next))
        values = values.compress(has_next) >> 8
    return levels


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at `indices`, each in time proportional to its chunk count."""
    level, *higher_levels = levels
    values = level.chunks[indices].astype(np.uint32)
    if higher_levels:
        continued, next_indices = level.follow(indices)
        values[continued] |= decode_at(higher_levels, next_indices) << 8
    return values


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values. Sequential decoding needs no rank lookups."""
    level, *higher_levels = levels
    values = level.chunks.astype(np.uint32)
    if higher_levels:
        has_next = np.unpackbits(level.goes_on.view(np.uint8), bitorder="little").view(
            bool
        )
        values[np.flatnonzero(has_next)] |= decode(higher_levels) << 8
    return values
