"""Incrementally maintain exact token counts under edits, without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of pre-tokens, and each node stores the
character and token counts of its subtree. An edit re-encodes only the affected leaves, with one
character of context on either side, and then propagates the updated sums to the root.
"""

import zlib
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import as_column
from linemill.llm import arrays
from linemill.llm.tasks import MIB, Columns, with_batch_results
from linemill.llm.tokenizing import Encoder, broadcast_encoder

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

_RESULT_SCHEMA = (
    "text string, n_tokens bigint, n_tokens_before bigint, n_chars_encoded bigint, "
    "token_tree binary"
)
_PIECES_PER_LEAF = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    edits: Column | str | None = None,
    trees: Column | str | None = None,
) -> DataFrame:
    """Apply each document's `edits` to its `text`, and count its tokens before and after.

    `edits` is a list of (start, length, replacement) in characters, each applied to the result of
    the previous edit. `trees` is the `token_tree` from an earlier call; a document is fully encoded
    only if its tree is missing or was built for a different text or tokenizer.

    Adds or replaces `text`, `n_tokens`, `n_tokens_before`, `token_tree` and `n_chars_encoded` (the
    encoding work done). Null texts and replacements are treated as empty, and a null length as 0.
    Ranges are clipped to the text, and edits with a null start are skipped. All rows are kept,
    including duplicates, and no shuffle is needed.
    """
    inputs = (
        (F.lit(None) if column is None else as_column(column)).cast(data_type)
        for column, data_type in ((edits, EDITS_TYPE), (trees, "binary"))
    )
    count_batch = partial(
        _count_batch_tokens, broadcast_encoder(docs.sparkSession, tokenizer_file)
    )
    return with_batch_results(
        docs, count_batch, _RESULT_SCHEMA, *inputs, slice_bytes=4 * MIB
    )


class SegmentTree:
    """Character and token count sums in heap order: node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums
        self._n_leaves = sums.shape[1] // 2
        self._chars, self._tokens = map(memoryview, sums)

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from a two-row array of per-leaf character and token counts."""
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            level = sums[:, width : 2 * width]
            np.add(level[:, ::2], level[:, 1::2], out=sums[:, width // 2 : width])
            width //= 2
        return cls(sums)

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self._tokens[1]

    def leaf_at(self, char_index: int) -> tuple[int, int, int]:
        """Return (node, start, end) for the leaf containing `char_index`, or the nearest leaf."""
        char_index = max(min(char_index, self._chars[1] - 1), 0)
        node = 1
        start = 0
        while node < self._n_leaves:
            node *= 2
            if start + self._chars[node] <= char_index:
                start += self._chars[node]
                node += 1
        return node, start, start + self._chars[node]

    def replaced(
        self, first: int, last: int, piece_offsets: np.ndarray
    ) -> "SegmentTree":
        """Return the tree with leaves `first` to `last` replaced by the pieces in `piece_offsets`.

        Updates in place, unless the pieces need more leaves; then a new tree is built from sums.
        """
        n_leaves = last - first + 1
        n_pieces = piece_offsets.shape[1] - 1
        if n_pieces > 2 * _PIECES_PER_LEAF * n_leaves:
            parts = (
                self.sums[:, self._n_leaves : first],
                _build_leaves(piece_offsets),
                self.sums[:, last + 1 :],
            )
            leaves = np.hstack(parts)
            return SegmentTree.over(leaves[:, leaves[0] > 0])

        splits = [n_pieces * i // n_leaves for i in range(n_leaves + 1)]
        for sums, offsets in zip((self._chars, self._tokens), piece_offsets.tolist()):
            for leaf, (start, end) in enumerate(pairwise(splits), first):
                sums[leaf] = offsets[end] - offsets[start]
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2
        return self


@dataclass
class _Document:
    text: str
    edits: list[dict]
    tree: SegmentTree | None
    n_chars_encoded: int = 0

    def edit(
        self, start: int, length: int | None, replacement: str | None
    ) -> tuple[int, int, str]:
        """Edit the text and return the first and last affected leaves and the region's new text."""
        end = min(max(start + max(length or 0, 0), 0), len(self.text))
        start = min(max(start, 0), len(self.text))
        first_leaf, region_start, _ = self.tree.leaf_at(start - 1)
        last_leaf, _, region_end = self.tree.leaf_at(end)
        region = (
            self.text[region_start:start]
            + (replacement or "")
            + self.text[end:region_end]
        )
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.n_chars_encoded += len(region)
        return first_leaf, last_leaf, region


def _count_batch_tokens(
    shared: Broadcast, texts: pa.Array, edits: pa.Array, trees: pa.Array
) -> Columns:
    encoder = shared.value
    docs = [
        _Document(
            text,
            [edit for edit in doc_edits or [] if edit and edit["start"] is not None],
            (
                _load_tree(tree_bytes, _tree_fingerprint(encoder, text))
                if tree_bytes
                else None
            ),
        )
        for text, doc_edits, tree_bytes in zip(
            texts.to_pylist(), edits.to_pylist(), trees.to_pylist()
        )
    ]
    uncached = [doc for doc in docs if doc.tree is None]
    for doc, offsets in zip(
        uncached, _compute_piece_offsets(encoder, [doc.text for doc in uncached])
    ):
        doc.tree, doc.n_chars_encoded = SegmentTree.over(_build_leaves(offsets)), len(
            doc.text
        )
    n_tokens_before = [doc.tree.n_tokens for doc in docs]

    # Encode the n-th edit of every document in a single batch.
    pending = docs
    for edit_index in count():
        pending = [doc for doc in pending if edit_index < len(doc.edits)]
        if not pending:
            break
        first_leaves, last_leaves, regions = zip(
            *(doc.edit(**doc.edits[edit_index]) for doc in pending)
        )
        for doc, *update in zip(
            pending, first_leaves, last_leaves, _compute_piece_offsets(encoder, regions)
        ):
            doc.tree = doc.tree.replaced(*update)
    return {
        "text": [doc.text for doc in docs],
        "n_tokens": [doc.tree.n_tokens for doc in docs],
        "n_tokens_before": n_tokens_before,
        "n_chars_encoded": [doc.n_chars_encoded for doc in docs],
        "token_tree": [
            _tree_fingerprint(encoder, doc.text) + doc.tree.sums.tobytes()
            for doc in docs
        ],
    }


def _compute_piece_offsets(encoder: Encoder, texts: list[str]) -> list[np.ndarray]:
    """Return the cumulative character and token counts at each text's pre-token boundaries."""
    encoded = encoder.encode(pa.array(texts, pa.string()))
    pieces = encoded.pieces
    piece_offsets = np.stack(
        [*arrays.byte_to_char_offsets(pieces.data, pieces.edges), encoded.token_edges]
    )
    return [
        piece_offsets[:, first : last + 1]
        for first, last in pairwise(pieces.offsets.tolist())
    ]


def _build_leaves(piece_offsets: np.ndarray) -> np.ndarray:
    return np.diff(piece_offsets[:, :-1:_PIECES_PER_LEAF], append=piece_offsets[:, -1:])


def _tree_fingerprint(encoder: Encoder, text: str) -> bytes:
    """Return a fingerprint of the text and tokenizer, used to validate a serialized tree."""
    checksum = zlib.crc32(text.encode(), encoder.checksum)
    return (len(text) << 32 | checksum).to_bytes(8, "little")


def _load_tree(tree_bytes: bytes, fingerprint: bytes) -> SegmentTree | None:
    if not tree_bytes.startswith(fingerprint):
        return None
    return SegmentTree(
        np.frombuffer(tree_bytes, np.int32, offset=len(fingerprint))
        .reshape(2, -1)
        .copy()
    )
