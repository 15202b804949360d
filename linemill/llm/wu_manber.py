"""Word-level multi-pattern matching, based on Wu and Manber (1994).

A cursor points to the last word of a candidate match. The block of words ending there is looked up
in a shift table, which gives how far the cursor can advance without missing a match. When the shift
is zero, the block's hash selects the patterns that end with it, and each is verified against the
text word by word. Skipped words are never hashed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from linemill.llm import arrays
from linemill.llm.words import Words

_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 128
_SLOTS_PER_PATTERN = 16


class WuManber:
    """Matcher for the patterns of `length` words that begin at the indices `starts` in `source`."""

    def __init__(self, source: Words, starts: np.ndarray, length: int) -> None:
        self.length = length
        self._source, self._starts = source, starts
        self._block = min(_BLOCK_WORDS, length)
        self._slot_bits = max(16, (len(starts) * _SLOTS_PER_PATTERN).bit_length())

        ends = starts + length - 1
        max_shift = length - self._block + 1
        self._shifts = np.full(1 << self._slot_bits, min(max_shift, 255), np.uint8)
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._slots(source, ends - shift)] = shift

        keys = self._bucket_keys(source, ends)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def search(self, text: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start word indices, pattern indices)."""
        ends = self.stops(text)
        ends = ends[text.texts_of(ends - self.length + 1) == text.texts_of(ends)]
        keys = self._bucket_keys(text, ends)
        entries, bucket_ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        while (is_active := entries < bucket_ends).any():
            ends = ends[is_active]
            entries = entries[is_active]
            bucket_ends = bucket_ends[is_active]
            yield self._confirmed(text, ends - self.length + 1, self._bucketed[entries])
            entries = entries + 1

    def stops(self, text: Words) -> np.ndarray:
        """Return the word indices with zero shift, advancing one cursor per chunk in lockstep."""
        cursors = np.arange(self.length - 1, len(text), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Return the shift table slot of the block ending at each word index."""
        hashes = words.hashes(ends)
        for offset in range(1, self._block):
            hashes = hashes * arrays.GOLDEN_GAMMA + words.hashes(ends - offset)
        return (hashes >> (64 - self._slot_bits)).view(np.int64)

    def _bucket_keys(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix and prefix block slots into one key to reduce comparisons."""
        prefixes = self._slots(words, ends - self.length + self._block)
        return self._slots(words, ends) << self._slot_bits | prefixes

    def _confirmed(self, text: Words, starts: np.ndarray, pattern_ids: np.ndarray):
        for offset in range(self.length):
            expected = self._source.spellings(self._starts[pattern_ids] + offset)
            is_match = np.asarray(pc.equal(text.spellings(starts + offset), expected))
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids
