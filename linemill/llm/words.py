"""Vectorized word tokenization, hashing and offset lookup for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.llm import arrays

SPACE = ord(" ")

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII separators to spaces."""
    source = string.ascii_uppercase + separators
    return bytes.maketrans(
        source.encode(), string.ascii_lowercase.ljust(len(source)).encode()
    )


def _ascii_except(excluded: str) -> str:
    return "".join(char for char in map(chr, range(128)) if char not in excluded)


# All three tables treat non-ASCII characters as word characters.
LETTERS = build_translation_table(_ascii_except(string.ascii_letters))
LETTERS_AND_DIGITS = build_translation_table(
    _ascii_except(string.ascii_letters + string.digits)
)
ALL_BUT_SPACE = build_translation_table(string.whitespace)


def to_padded_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes and offsets of the texts, each padded with a space on both sides.

    Eight extra spaces are appended so that an 8-byte read is safe at any offset.
    """
    texts = texts.cast(pa.binary())
    data, offsets = arrays.get_bytes_and_offsets(
        pc.binary_join_element_wise(b"", texts, b"", b" ")
    )
    return np.frombuffer(b"".join([data, b" " * 8]).translate(table), np.uint8), offsets


class Words:
    """The words in a batch of texts, indexed across the batch; `offsets` groups them by text."""

    def __init__(self, texts: pa.Array, table: bytes = LETTERS_AND_DIGITS) -> None:
        self._data, self._text_offsets = to_padded_bytes(texts, table)
        is_word_byte = self._data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._words_and_gaps = arrays.to_binary_array(
            self._data, np.append(boundaries, len(self._data))
        )
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, self._text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the normalized bytes of each given word."""
        return self._words_and_gaps.take(2 * word_indices)

    def heads(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each given word's prefix of up to eight bytes, packed into an integer."""
        return self._read(self._starts[word_indices], self.lengths[word_indices])

    def tails(self, n_bytes: int) -> np.ndarray:
        """Return every word's suffix of up to `n_bytes` (at most eight), packed into an integer."""
        suffix_lengths = np.minimum(self.lengths, n_bytes)
        return self._read(self._starts + self.lengths - suffix_lengths, suffix_lengths)

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each given word."""
        starts = self._starts[word_indices]
        lengths = self.lengths[word_indices]
        sums = (
            self._read(starts, lengths) + lengths.view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        chunk_offsets = 8 * arrays.ranges(1, n_extra_chunks)
        chunk_words = np.repeat(long_words, n_extra_chunks)
        chunks = self._read(
            starts[chunk_words] + chunk_offsets, lengths[chunk_words] - chunk_offsets
        )
        chunks = arrays.mix64(
            chunks + chunk_offsets.view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        sums[long_words] += arrays.row_sums(
            chunks, arrays.lengths_to_offsets(n_extra_chunks)
        )
        return arrays.mix64(sums)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of selected words within a text."""
        selected = np.flatnonzero(mask)
        boundaries = arrays.run_offsets(
            selected - np.arange(len(selected)), self.texts_of(selected)
        )
        return selected[boundaries[:-1]], selected[boundaries[1:] - 1]

    def char_spans(self, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        """Convert inclusive word ranges to `start` and `end` character offsets in their text."""
        text_start, start, end = arrays.byte_to_char_offsets(
            self._data,
            self._text_offsets[self.texts_of(first)] + 1,
            self._starts[first],
            self._starts[last] + self.lengths[last],
        )
        return {"start": start - text_start, "end": end - text_start}

    def _read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            arrays.sliding_uint64_view(self._data)[offsets]
            & BYTE_MASKS[np.minimum(lengths, 8)]
        )
