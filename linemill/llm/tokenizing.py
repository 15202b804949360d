"""Tokenize text with a `tokenizers` file, caching the token ids of distinct words on each worker.

Each text is split into pieces at guaranteed pre-token boundaries: before whitespace that follows
non-whitespace, and before punctuation that follows an ASCII letter. A text's token ids are then the
concatenated ids of its pieces. This holds for byte-level and word-level BPE tokenizers; `Encoder`
validates it on a probe string and rejects any tokenizer that fails the check.
"""

import os
import string
import zlib
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linemill.llm import arrays

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_KNOWN_PIECES = 1_500_000
_PIECES_PER_CALL = 256

# Encoding one piece costs about as much as scanning this many cache entries.
_LOOKUPS_PER_ENCODING = 200

# Byte class flags. Adjacent bytes are split if (left class * 4) & right class is nonzero.
_VISIBLE, _LETTER, _SPACE, _STOP = 1, 2, 4, 8
_CLASSES = bytes(
    _VISIBLE * (0x20 < byte < 0x7F or 0x80 <= byte < 0xC0)
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _SPACE * (chr(byte) in string.whitespace)
    + _STOP * (chr(byte) in ".,;:!?")
    for byte in range(256)
)

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MAY_END_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

_PROBE = (
    "It's 1234 o'clock,  isn't it?\n\nÉlan\u00a0 e\u0301.\r\n\t(x) ... ΟΔΟΣ ok!\n  end "
)


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under the `TOKENIZER_DIR` environment variable's path."""
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an `Encoder` for a local tokenizer file. Workers reuse their copy across tasks."""
    return spark.sparkContext.broadcast(Encoder.from_file(path))


@dataclass(frozen=True)
class Pieces:
    """Texts split into pieces: `edges` delimits pieces in `data`, `offsets` groups them by text.

    A piece boundary depends only on the characters on either side of it.
    """

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Pieces":
        """Split texts into pieces. The input must be valid UTF-8."""
        data, text_offsets = arrays.get_bytes_and_offsets(texts)
        classes = np.frombuffer(data.tobytes().translate(_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes[:-1] * np.uint8(4) & classes[1:]
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[after_multibyte] = ~_MAY_END_SPACE[data[after_multibyte - 2]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(data, boundaries, np.searchsorted(boundaries, text_offsets))


@dataclass(frozen=True)
class EncodedPieces:
    """Token ids for `pieces`; `token_edges` holds each piece's offset into `ids`."""

    pieces: Pieces
    ids: np.ndarray
    token_edges: np.ndarray

    def with_end_ids(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with `end_id` appended to each text, and the per-text offsets."""
        offsets = self.token_edges[self.pieces.offsets]
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Encodes texts without special tokens; special token strings are treated as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self.checksum = zlib.crc32(tokenizer_json.encode())
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE])).ids.tolist() != expected_ids:
            raise ValueError(
                "this tokenizer's tokens depend on text beyond the next white space"
            )

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load an encoder from a local tokenizer file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return Encoder, (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because a Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> EncodedPieces:
        """Encode a batch of texts into token ids."""
        pieces = Pieces.of(texts)
        dict_encoded = arrays.to_binary_array(
            pieces.data, pieces.edges
        ).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        # Arrow would otherwise retain its hash table memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return EncodedPieces(
            pieces, ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        if len(distinct_pieces) * _LOOKUPS_PER_ENCODING < len(self._known):
            return self._encode_each(distinct_pieces)
        if len(self._known) > _KNOWN_PIECES:
            # Evict the newest cache entries: the pieces seen first are the most likely to recur.
            retained = slice(_KNOWN_PIECES * 2 // 3)
            self._known, self._known_ids = (
                self._known[retained],
                self._known_ids[retained],
            )

        batch_indices = pc.index_in(self._known, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        is_cache_miss = cache_indices < 0
        new_pieces = distinct_pieces.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._known) + np.arange(len(new_pieces))
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, new_pieces]),
            pa.concat_arrays([self._known_ids, self._encode_each(new_pieces)]),
        )
        return self._known_ids.take(cache_indices)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        def encode_batch(batch: pa.Array) -> pa.ListArray:
            encodings = self._tokenizer.encode_batch_fast(
                batch.tolist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], self._known_ids.type
            )

        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        starts = range(0, len(texts), _PIECES_PER_CALL)
        chunks = [
            encode_batch(texts[start : start + _PIECES_PER_CALL]) for start in starts
        ]
        return pa.chunked_array(chunks, self._known_ids.type).combine_chunks()
