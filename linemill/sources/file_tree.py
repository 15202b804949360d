"""List a tree of text files and read them individually on executors.

Spark's readers skip empty files, fail the whole read on one corrupt file, and cannot take a
DataFrame of paths. Jobs that must account for every file therefore open them through Arrow's file
systems. The file listing stays in a DataFrame, and files are streamed, not loaded into memory.
"""

import bz2
import gzip
import io
import posixpath
import zlib
from collections.abc import Callable, Iterable
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from linemill.errors import MissingInputError
from linemill.session import get_shuffle_partitions
from linemill.sources import filesystem
from linemill.sources.file_ends import BYTE_ORDER_MARK
from linemill.sources.scratch import checkpoint_with_metrics

_DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}
# The bzip2 decoder has no dedicated exception to distinguish corrupt data from an I/O failure.
_BZIP2_ERROR_MESSAGE = "Invalid data stream"
_ROWS_PER_BATCH = 4096


class FileTree:
    """The files under `root`, each identified by its relative `file_path`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def files(self, subfolder: str = "") -> DataFrame:
        """Recursively list (file_path, n_bytes), skipping names that start with `_` or `.`.

        Folders at the same depth are listed in parallel.
        """
        start_path = posixpath.join(self._root, subfolder)
        if not filesystem.exists(self._spark, start_path):
            raise MissingInputError(f"there is no folder {start_path}")

        def list_entries(fs: FileSystem, path: str, folder: str):
            for entry in fs.get_file_info(FileSelector(path)):
                if not entry.base_name.startswith(("_", ".")):
                    is_folder = entry.type == FileType.Directory
                    yield posixpath.join(folder, entry.base_name), entry.size, is_folder

        schema = "file_path string, n_bytes bigint, is_folder boolean"
        folders = self._spark.range(1).select(F.lit(subfolder).alias("file_path"))
        all_entries, n_folders = None, 1
        while n_folders:
            repartitioned = folders.repartition(
                min(n_folders, get_shuffle_partitions(self._spark))
            )
            entries = self._visit(repartitioned, list_entries, schema)
            level, metrics = checkpoint_with_metrics(
                entries, folders=F.count_if("is_folder")
            )
            folders = level.where("is_folder").select("file_path")
            n_folders = metrics["folders"]
            all_entries = level if all_entries is None else all_entries.union(level)
        return all_entries.where(~F.col("is_folder")).drop("is_folder")

    def text_sizes(self, files: DataFrame) -> DataFrame:
        """Add `text_bytes` to (file_path, n_bytes): the uncompressed size, or null if corrupt.

        Only compressed files are opened.
        """

        def measure_size(fs: FileSystem, path: str, file_path: str, n_bytes: int):
            text_bytes = n_bytes
            if n_bytes and (
                decompressor := _DECOMPRESSORS.get(posixpath.splitext(path)[1])
            ):
                with fs.open_input_file(path) as file:
                    try:
                        text_bytes = decompressor(file).seek(0, io.SEEK_END)
                    except (EOFError, zlib.error, gzip.BadGzipFile):
                        text_bytes = None
                    except OSError as error:
                        if str(error) != _BZIP2_ERROR_MESSAGE:
                            raise
                        text_bytes = None
            yield file_path, n_bytes, text_bytes

        paths = files.select("file_path", "n_bytes").repartition(
            get_shuffle_partitions(self._spark)
        )
        return self._visit(
            paths, measure_size, "file_path string, n_bytes bigint, text_bytes bigint"
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the (file_path, n_bytes) files into (file_path, line_no, line) rows.

        Partitioning and order are preserved. Lines are numbered from 1 and decoded as in
        `read_lines`.
        """

        def read_file(fs: FileSystem, path: str, file_path: str):
            opener = _DECOMPRESSORS.get(posixpath.splitext(path)[1], io.BufferedReader)
            with fs.open_input_file(path) as file:
                reader = io.TextIOWrapper(opener(file), "utf-8", errors="replace")
                for line_no, line in enumerate(reader, 1):
                    if line := (
                        line.removeprefix(BYTE_ORDER_MARK) if line_no == 1 else line
                    ):
                        yield file_path, line_no, line.removesuffix("\n")

        non_empty = files.where(F.col("n_bytes") > 0).select("file_path")
        return self._visit(
            non_empty, read_file, "file_path string, line_no bigint, line string"
        )

    def _visit(
        self, paths: DataFrame, visitor: Callable[..., Iterable], schema: str
    ) -> DataFrame:
        """Flat-map `visitor(fs, full_path, *row)` over rows that start with a relative path."""
        root_uri = filesystem.to_arrow_uri(self._spark, self._root)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_batches(batches):
            fs, base = FileSystem.from_uri(root_uri)
            inputs = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            rows = (
                r
                for row in inputs
                for r in visitor(fs, posixpath.join(base, row[0]), *row)
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

        return paths.mapInArrow(process_batches, schema)
