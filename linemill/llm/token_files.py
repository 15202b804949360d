"""Store a corpus as compact binary files of token ids, with random access to any token.

A folder holds `part-R-N.dac` files, whose name order matches document id order, and a Parquet table
`index` with each file's start offset. The index is written last, so a folder without one is
incomplete. Each file has this layout, with all parts little-endian and padded to 8-byte alignment:

* the 8 magic bytes `LMDAC001`, then the section count and section byte sizes as 64-bit integers;
* the document ids (64 bits), their null flags (8 bits), and the documents' token offsets (64 bits);
* the token id dictionary (32 bits), most frequent first; a token's code is its index in this list;
* for each level of the directly addressable codes: chunks, bitmap, block ranks and word ranks.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.errors import CorruptInputError, OutputOverlapError
from linemill.llm import addressable_codes as codes
from linemill.llm import arrays
from linemill.llm.ordering import range_partition_by_id
from linemill.llm.tasks import (
    MIB,
    Batches,
    Columns,
    map_sorted_groups,
    one_row,
    rebatch_by_text_bytes,
)
from linemill.llm.tokenizing import broadcast_encoder
from linemill.operators.joins import lookup_join
from linemill.operators.ordering import sort_rows
from linemill.operators.scans import ScanSpec, scan_in_order
from linemill.session import get_shuffle_partitions
from linemill.sources import filesystem
from linemill.sources.scratch import checkpoint
from linemill.sources.tables import overwrite_table

_MAGIC = b"LMDAC001"
_LEADING_TYPES = ("<i8", "?", "<i8", "<u4")
_FILE_STATS_SCHEMA = "file_no bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
_FILES_PER_RANGE = 1_000_000
_TOKENS_PER_BATCH = MIB
_CELL_BITS = 22


@dataclass(frozen=True)
class TokenFile:
    """The contents of a single token file."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    id_of_code: np.ndarray
    levels: list[codes.Level]

    @classmethod
    def of(
        cls, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> "TokenFile":
        """Encode the concatenated token ids of documents with the given lengths."""
        unique_ids, counts = (
            field.to_numpy() for field in pa.array(token_ids).value_counts().flatten()
        )
        code_to_id = unique_ids[np.lexsort([unique_ids, -counts])]
        id_to_code = np.zeros(int(unique_ids.max()) + 1, np.uint32)
        id_to_code[code_to_id] = np.arange(len(unique_ids))
        return cls(
            doc_ids,
            arrays.lengths_to_offsets(lengths),
            code_to_id,
            codes.encode(id_to_code[token_ids]),
        )

    @classmethod
    def parse(cls, content: bytes | pa.Buffer) -> "TokenFile":
        """Parse a file as a view over its bytes; the codes are only read on demand."""
        data = np.frombuffer(content, np.uint8)
        if len(data) < 16 or len(data) % 8 or data[:8].tobytes() != _MAGIC:
            raise CorruptInputError("not a token file")
        header = data.view("<i8")
        sizes = header[2 : 2 + header[1]]
        starts = 8 * (2 + header[1]) + arrays.lengths_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(data):
            raise CorruptInputError("a token file is not as long as its header says")
        dtypes = chain(_LEADING_TYPES, cycle(codes.LEVEL_TYPES))
        sections = (
            data[start : start + size].view(dtype)
            for start, size, dtype in zip(starts, sizes, dtypes)
        )
        doc_ids, is_null, doc_offsets, code_to_id, *level_data = sections
        stride = len(codes.LEVEL_TYPES)
        levels = [
            codes.Level(*level_data[i : i + stride])
            for i in range(0, len(level_data), stride)
        ]
        return cls(pa.array(doc_ids, mask=is_null), doc_offsets, code_to_id, levels)

    def to_bytes(self) -> bytes:
        """Serialize to the on-disk format."""
        doc_ids = self.doc_ids.fill_null(0), self.doc_ids.is_null()
        values = chain(doc_ids, [self.doc_offsets, self.id_of_code], *self.levels)
        dtypes = chain(_LEADING_TYPES, cycle(codes.LEVEL_TYPES))
        sections = [
            np.asarray(value, dtype).tobytes() for value, dtype in zip(values, dtypes)
        ]
        header = np.array([len(sections), *map(len, sections)], "<i8").tobytes()
        return b"".join(
            [_MAGIC, header, *(part + bytes(-len(part) % 8) for part in sections)]
        )

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the token ids at the given positions."""
        return self.id_of_code[codes.decode_at(self.levels, positions)]

    def ids(self) -> np.ndarray:
        """Decode all token ids."""
        return self.id_of_code[codes.decode(self.levels)]


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    *,
    end_id: int,
    range_bytes: int = 16 * MIB,
    file_tokens: int = 16 * MIB,
) -> DataFrame:
    """Write each document's token ids followed by `end_id` to a new folder and return its index.

    Each task writes one range of the corpus (see `range_partition_by_id`) and rolls over to a new
    file after about `file_tokens` tokens. Task retries are idempotent, and each file is written
    atomically.

    A null or empty text produces only the end id. Null ids sort last, rows with the same id are
    adjacent, and duplicate rows are all written. Other columns are ignored. Empty input produces
    an empty index and no files.
    """
    spark = docs.sparkSession
    if filesystem.list_folder(spark, folder):
        raise OutputOverlapError(f"{folder} is not empty")
    uri = filesystem.to_arrow_uri(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_file)

    def build_token_files(batches: Batches) -> Iterator[TokenFile]:
        doc_ids, lengths, token_ids = [], [], []
        for batch in chain(
            rebatch_by_text_bytes(batches, min(8 * MIB, file_tokens)), [None]
        ):
            if batch is not None:
                batch_token_ids, offsets = encoder.value.encode(
                    batch["text"]
                ).with_end_ids(end_id)
                doc_ids.append(batch["doc_id"])
                lengths.append(np.diff(offsets))
                token_ids.append(batch_token_ids)
            if token_ids and (batch is None or sum(map(len, token_ids)) >= file_tokens):
                combined = (
                    pa.concat_arrays(doc_ids),
                    np.concatenate(lengths),
                    np.concatenate(token_ids),
                )
                doc_ids, lengths, token_ids = [], [], []
                yield TokenFile.of(*combined)

    def write_range(range_no: int, batches: Batches) -> Iterator[Columns]:
        for file_no, file in enumerate(
            build_token_files(batches), range_no * _FILES_PER_RANGE
        ):
            yield one_row(
                file_no=file_no,
                n_docs=len(file.doc_ids),
                n_tokens=file.doc_offsets[-1],
                n_bytes=_write_file(uri, file_no, file.to_bytes()),
            )

    file_stats = checkpoint(
        map_sorted_groups(
            range_partition_by_id(docs, range_bytes),
            "range_no",
            write_range,
            _FILE_STATS_SCHEMA,
        )
    )
    running_totals = scan_in_order(
        file_stats, ["file_no"], ScanSpec(running_sums={"start": F.col("n_tokens")})
    )
    index = running_totals.withColumn("start", F.col("start") - F.col("n_tokens"))
    return overwrite_table(index, f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) per document; `ids` are little-endian 32-bit integers."""
    uri = filesystem.to_arrow_uri(spark, folder)

    def read_documents(file_no: int, index_entries: Batches) -> Iterator[Columns]:
        file = _open_token_file(uri, file_no)
        start = next(index_entries)["start"][0].as_py()
        token_ids = file.ids()
        lengths = np.diff(file.doc_offsets)
        for span in arrays.slice_by_budget(lengths, _TOKENS_PER_BATCH):
            offsets = file.doc_offsets[span.start : span.stop + 1]
            yield {
                "doc_id": file.doc_ids[span],
                "start": start + offsets[:-1],
                "n_tokens": lengths[span],
                "ids": arrays.to_binary_array(
                    token_ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                ),
            }

    index = _read_index(spark, folder).repartition(
        get_shuffle_partitions(spark), "file_no"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_sorted_groups(index, "file_no", read_documents, schema)


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return (position, token_id) for each distinct zero-based corpus `position`.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    uri = filesystem.to_arrow_uri(spark, folder)
    position = F.col("position")

    def lookup_tokens(file_no: int, batches: Batches) -> Iterator[Columns]:
        file = _open_token_file(uri, file_no)
        for batch in batches:
            local_positions = batch["position"].to_numpy() - batch["start"].to_numpy()
            yield {
                "position": batch["position"],
                "token_id": file.ids_at(local_positions),
            }

    last_pos = F.col("start") + F.col("n_tokens") - 1
    buckets = F.sequence(
        F.shiftright("start", _CELL_BITS), F.shiftright(last_pos, _CELL_BITS)
    )
    index = _read_index(spark, folder).withColumn("cell", F.explode(buckets))
    lookups = positions.select(position.cast("bigint")).distinct()
    lookups = lookups.withColumn("cell", F.shiftright(position, _CELL_BITS))
    matched = lookup_join(lookups, index, "cell").where(
        position.between(F.col("start"), last_pos)
    )
    matched = sort_rows(matched.select("position", "file_no", "start"), ["position"])
    return map_sorted_groups(
        matched, "file_no", lookup_tokens, "position bigint, token_id bigint"
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )


def _resolve_file_path(uri: str, file_no: int) -> tuple[FileSystem, str]:
    fs, folder = FileSystem.from_uri(uri)
    range_no, sequence_no = divmod(file_no, _FILES_PER_RANGE)
    return fs, posixpath.join(folder, f"part-{range_no:06d}-{sequence_no:06d}.dac")


def _write_file(uri: str, file_no: int, content: bytes) -> int:
    fs, path = _resolve_file_path(uri, file_no)
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".draft-{TaskContext.get().taskAttemptId()}")
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, path)
    return len(content)


def _open_token_file(uri: str, file_no: int) -> TokenFile:
    """Open a token file, memory-mapping local files so that only accessed pages are read."""
    fs, path = _resolve_file_path(uri, file_no)
    if isinstance(fs, LocalFileSystem):
        fs = LocalFileSystem(use_mmap=True)
    with fs.open_input_file(path) as file:
        return TokenFile.parse(file.read_buffer())
