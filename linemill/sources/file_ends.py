"""Inspect the headers and footers of arbitrarily large files, which Spark's readers cannot do.

Files are listed by Spark and opened on executors through Arrow's file systems.
"""

import posixpath
import re
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.errors import CorruptInputError

BYTE_ORDER_MARK = "\ufeff"

# A bzip2 file starts with "BZh". Its last 11 bytes contain a 48-bit end marker at any bit offset.
_BZIP2_HEADER_MAGIC = b"BZh"
_BZIP2_FOOTER_MAGIC = 0x177245385090
_BZIP2_TAIL_BYTES = 11


def check_bzip2(files: DataFrame) -> None:
    """Raise if any non-empty file in the (path, length) rows lacks a bzip2 header or footer.

    The decoder skips bytes until it finds a block, so it would read such a file as empty.
    """

    def is_corrupt(fs: FileSystem, path: str, length: int) -> bool:
        with fs.open_input_file(path) as file:
            header = file.read_at(len(_BZIP2_HEADER_MAGIC), 0)
            tail = file.read_at(7, max(length - _BZIP2_TAIL_BYTES, 0))
        tail_bits = f"{int.from_bytes(tail, 'big'):056b}"
        return (
            header != _BZIP2_HEADER_MAGIC
            or f"{_BZIP2_FOOTER_MAGIC:048b}" not in tail_bits
        )

    if corrupt_path := _visit(files, is_corrupt):
        raise CorruptInputError(f"{corrupt_path} is not a complete bzip2 file")


def escape_leading_boms(files: DataFrame) -> None:
    """Prepend a second BOM to each newly written (path, length) file that starts with one.

    Readers strip the first BOM. Files whose size has changed are skipped, so task retries are safe.
    """
    bom = BYTE_ORDER_MARK.encode()

    def escape_bom(fs: FileSystem, path: str, length: int) -> bool:
        folder, name = posixpath.split(path)
        temp_path = posixpath.join(
            folder, f".draft-{TaskContext.get().taskAttemptId()}"
        )
        with fs.open_input_file(path) as file:
            if file.size() != length or file.read(len(bom)) != bom:
                return False
            with fs.open_output_stream(temp_path, compression=None) as output:
                output.write(2 * bom)
                output.upload(file)
        # On local disk, the writer leaves a checksum beside each part file, which would be stale.
        checksum_path = posixpath.join(folder, f".{name}.crc")
        if fs.get_file_info(checksum_path).type == FileType.File:
            fs.delete_file(checksum_path)
        fs.move(temp_path, path)
        return True

    _visit(files, escape_bom)


def _visit(
    files: DataFrame, visitor: Callable[[FileSystem, str, int], bool]
) -> str | None:
    """Call `visitor` on every non-empty file; return the minimum path for which it returns True."""

    def process_batches(batches):
        fs_cache = {}
        for batch in batches:
            matched_paths = []
            for url, length in zip(*batch.to_pydict().values()):
                folder, name = posixpath.split(url)
                if folder not in fs_cache:
                    uri = re.sub(r"\As3a:", "s3:", quote(folder, safe="/:@"))
                    fs_cache = {folder: FileSystem.from_uri(uri)}
                fs, base = fs_cache[folder]
                if visitor(fs, posixpath.join(base, name), length):
                    matched_paths.append(url)
            yield pa.record_batch({"path": pa.array(matched_paths, pa.string())})

    non_empty = files.where(F.col("length") > 0).select("path", "length")
    return (
        non_empty.mapInArrow(process_batches, "path string")
        .agg(F.min("path"))
        .first()[0]
    )
