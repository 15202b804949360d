"""Represent texts as multisets of word shingles and compute their exact similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linemill.llm import arrays
from linemill.llm.words import Words

_ELEMENT_BITS = 44
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Shingles:
    """The 64-bit shingle `hashes` of a batch of texts, with `offsets` delimiting each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Shingles":
        """Hash every window of `n_words` consecutive words, ignoring case and ASCII punctuation.

        A shorter text yields one shingle. If it has no words, only exact duplicates share it.
        """
        words = Words(pc.utf8_lower(texts))
        pad_lengths = np.maximum(n_words - words.counts, 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 0)
        starts = words.offsets + arrays.lengths_to_offsets(pad_lengths)
        wordless = np.flatnonzero(words.counts == 0)
        raw_texts = texts.take(wordless).cast(pa.binary()).to_pylist()
        padded[starts[wordless]] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, raw_texts), np.uint64
        )

        n_windows = len(padded) - n_words + 1
        hashes = padded[:n_windows]
        for shift in range(1, n_words):
            hashes = hashes * arrays.GOLDEN_GAMMA + padded[shift : shift + n_windows]
        counts = np.diff(starts) - n_words + 1
        return cls(
            hashes[arrays.ranges(starts[:-1], counts)],
            arrays.lengths_to_offsets(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of shingles in each text."""
        return np.diff(self.offsets)

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles (as truncated hashes), their counts and offsets."""
        text_ids = arrays.row_numbers(self.counts).view(np.uint64)
        keys = np.sort(text_ids << _ELEMENT_BITS | self.hashes >> (64 - _ELEMENT_BITS))
        run_offsets = arrays.run_offsets(keys)
        elements = keys[run_offsets[:-1]] & np.uint64((1 << _ELEMENT_BITS) - 1)
        return (
            elements,
            np.diff(run_offsets),
            np.searchsorted(run_offsets, self.offsets),
        )

    def occurrences(self) -> np.ndarray:
        """Return hashes made unique per occurrence in a text, so multisets intersect as sets."""
        unique_hashes, codes = arrays.factorize(self.hashes)
        keys = arrays.row_numbers(self.counts) * len(unique_hashes) + codes
        keys.sort()
        occurrence_indices = arrays.ranges(0, np.diff(arrays.run_offsets(keys)))
        return unique_hashes[keys % len(unique_hashes)] + occurrence_indices.view(
            np.uint64
        )

    def similarities(self, rows: np.ndarray) -> np.ndarray:
        """Compute the weighted Jaccard similarity of the texts indexed by `rows` to all texts."""
        counts = self.counts
        columns = arrays.factorize(self.occurrences())[1]
        is_shared = np.bincount(columns) > 1
        mask = is_shared[columns]
        text_ids = arrays.row_numbers(counts)[mask]
        columns = np.cumsum(is_shared)[columns[mask]] - 1

        intersections = np.zeros((len(rows), len(counts)))
        n_columns = int(is_shared.sum())
        batch_size = max(_CELLS_PER_BATCH // len(counts), 1)
        for start in range(0, n_columns, batch_size):
            incidence = np.zeros(
                (len(counts), min(batch_size, n_columns - start)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + batch_size)
            incidence[text_ids[in_batch], columns[in_batch] - start] = 1
            intersections += incidence[rows] @ incidence.T
        return intersections / (counts[rows, None] + counts - intersections)
