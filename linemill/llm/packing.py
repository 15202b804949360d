"""Pack documents, in order, into training sequences that end at natural boundaries."""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm import arrays
from linemill.llm.ordering import range_partition_by_id
from linemill.llm.tasks import (
    MIB,
    Batches,
    Columns,
    map_sorted_groups,
    rebatch_by_text_bytes,
)
from linemill.llm.tokenizing import EncodedPieces, broadcast_encoder

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_SEQUENCE_BITS = 32
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cuts within a document, in padding tokens. Cuts between documents are free.

    A sentence longer than `sentence_step` tokens may also be cut every `sentence_step` tokens, so
    that texts of any length can be packed.
    """

    between_sentences: int = 16
    within_sentence: int = 64
    sentence_step: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    penalties: CutPenalties = CutPenalties(),
    run_bytes: int = 8 * MIB,
) -> DataFrame:
    """Pack documents into sequences of at most `sequence_length` tokens, with one row per piece.

    Each document is tokenized and terminated with `end_id`, giving `doc_tokens` tokens. A piece
    holds `length` of them from `start`, as little-endian 32-bit `ids`, and begins at `offset` in
    its sequence. Sorting by `sequence_id` (which has gaps) and `offset` gives the corpus in id
    order.

    The corpus is split at document boundaries into batches of about `run_bytes`. Within a batch the
    cuts minimise padding plus penalties exactly; batching adds at most one sequence per batch.

    A null or empty text produces only `end_id`. Null ids sort last, rows with the same id are
    adjacent, and duplicate rows are packed each time. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack_range(range_no: int, batches: Batches) -> Iterator[Columns]:
        next_sequence_id = range_no << _SEQUENCE_BITS
        # Leave headroom, because the last document in a range overshoots the target size.
        for batch in rebatch_by_text_bytes(batches, run_bytes + run_bytes // 8):
            encoded = encoder.value.encode(batch["text"])
            token_ids, doc_offsets = encoded.with_end_ids(end_id)
            positions, costs = _find_allowed_cuts(
                encoded, doc_offsets, penalties, sequence_length
            )
            cuts = np.array(
                find_optimal_cuts(positions.tolist(), costs.tolist(), sequence_length)
            )
            yield _build_pieces(
                batch["doc_id"], token_ids, doc_offsets, cuts, next_sequence_id
            )
            next_sequence_id += len(cuts) - 1

    return map_sorted_groups(
        range_partition_by_id(docs, run_bytes), "range_no", pack_range, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate and pad the pieces of each sequence, returning (sequence_id, n_tokens, ids)."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded = F.rpad(
        concatenated, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def find_optimal_cuts(
    positions: Sequence[int], costs: Sequence[int], sequence_length: int
) -> list[int]:
    """Return the cuts, from the first position to the last, that minimise padding plus cost.

    The padding before a position is the total capacity of the preceding sequences minus that
    position, so it is enough to charge each sequence its full length. The optimal path to a
    position then extends the cheapest path ending at most `sequence_length` tokens earlier. A
    monotonic queue tracks this sliding-window minimum.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - sequence_length:
            queue.popleft()
        total_cost, _, predecessors[index] = queue[0]
        total_cost += sequence_length + costs[index]
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _find_allowed_cuts(
    encoded: EncodedPieces,
    doc_offsets: np.ndarray,
    penalties: CutPenalties,
    sequence_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions where a sequence may end, and the penalty for each."""
    data = encoded.pieces.data
    inner_offsets = encoded.pieces.edges[1:-1]
    first_bytes = data[inner_offsets]
    follows_sentence_end = _ENDS_SENTENCE[data[inner_offsets - 1]] & (
        first_bytes <= ord(" ")
    )
    sentence_starts = (
        np.flatnonzero(follows_sentence_end | (first_bytes == ord("\n"))) + 1
    )
    end_ids_before = (
        np.searchsorted(encoded.pieces.offsets, sentence_starts, "right") - 1
    )
    boundaries = arrays.distinct(
        np.append(encoded.token_edges[sentence_starts] + end_ids_before, doc_offsets)
    )

    step = min(penalties.sentence_step, sequence_length)
    n_positions = np.append((np.diff(boundaries) + step - 1) // step, 1)
    step_indices = arrays.ranges(0, n_positions)
    positions = np.repeat(boundaries, n_positions) + step * step_indices
    costs = np.where(
        step_indices > 0, penalties.within_sentence, penalties.between_sentences
    )
    costs[np.searchsorted(positions, doc_offsets)] = 0
    return positions, costs


def _build_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> Columns:
    piece_offsets = arrays.distinct(np.append(doc_offsets, cuts))
    starts = piece_offsets[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(offsets, starts, "right") - 1 for offsets in (doc_offsets, cuts)
    )
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
        "ids": arrays.to_binary_array(
            token_ids.astype("<u4", copy=False), piece_offsets
        ),
    }
