"""Restore files that were archived in a table, under their original relative paths.

Spark's writers choose their own file names, so these two jobs write from the executors through
Arrow's file systems. Writes are idempotent: a retried task rewrites the same files.
"""

import posixpath
import re
from collections.abc import Callable
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.errors import OutputOverlapError
from linemill.operators.ordering import sort_rows
from linemill.sources import filesystem
from linemill.sources.file_ends import BYTE_ORDER_MARK


def escape_path(path: Column | str) -> Column:
    """Percent-encode `%` and `:` in a path, since Spark cannot read names that contain colons."""
    return F.replace(
        F.replace(path, F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A")
    )


def unescape_path(path: Column | str) -> Column:
    """Decode a path encoded by `escape_path`."""
    return F.replace(
        F.replace(path, F.lit("%3A"), F.lit(":")), F.lit("%25"), F.lit("%")
    )


def unpack_files(files: DataFrame, root: str) -> int:
    """Write each (file_path, file_bytes) row as a file under the new folder `root`.

    Returns the number of files written.
    """
    return _write_chunks(
        files.select("file_path", "file_bytes"), root, lambda path: path
    )


def unpack_lines(lines: DataFrame, root: str) -> int:
    """Write non-null (file_path, line) rows as text files under the new folder `root`.

    The lines are sorted by file, and each task writes its part of a file as
    `<file_path>.<partition ID>`. No file has to go through a single task, and the number of part
    files stays below the number of paths plus tasks. To keep every file readable by Spark, hidden
    names are prefixed with `+` and colons are replaced by `+`. Returns the number of files written.
    """

    def get_part_path(path: str) -> str:
        sanitized_path = re.sub(r"(\A|/)(?=_|\.(?!\.?/))", r"\1+", path).replace(
            ":", "+"
        )
        return f"{sanitized_path}.{TaskContext.get().partitionId()}"

    content = F.concat("line", F.lit("\n")).cast("binary").alias("content")
    chunks = lines.where(F.isnotnull("line")).select("file_path", content)
    # Paths share common prefixes, so sorting by their hash first is much faster.
    sorted_chunks = sort_rows(chunks, [F.xxhash64("file_path"), "file_path"])
    return _write_chunks(
        sorted_chunks, root, get_part_path, doubled=BYTE_ORDER_MARK.encode()
    )


def _write_chunks(
    chunks: DataFrame,
    root: str,
    get_target_path: Callable[[str], str],
    doubled: bytes = b"",
) -> int:
    """Write consecutive (path, bytes) rows with the same path to one file.

    `doubled` is a byte prefix that readers strip. If a file starts with it, it is written twice.
    """
    spark = chunks.sparkSession
    if filesystem.list_folder(spark, root):
        raise OutputOverlapError(f"{root} is not empty")
    root_uri = filesystem.to_arrow_uri(spark, root)

    def iter_chunks(batches):
        """Yield (path, bytes) for each run of equal paths in a batch, as an Arrow buffer slice."""
        for batch in batches:
            runs = pc.run_end_encode(batch[0])
            content = batch[1].cast(pa.large_binary())
            _, offsets, data = content.buffers()
            row_offsets = np.frombuffer(offsets, np.int64)[content.offset :]
            byte_ranges = pairwise(row_offsets[[0, *runs.run_ends.tolist()]])
            for path, (start, end) in zip(runs.values.tolist(), byte_ranges):
                yield path, data[start:end]

    def write_partition(batches):
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        temp_name = f".draft-{TaskContext.get().taskAttemptId()}"
        n_files = 0
        for path, file_chunks in groupby(iter_chunks(batches), itemgetter(0)):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"{path} points outside the target folder")
            target_path = posixpath.join(base_path, get_target_path(path))
            temp_path = posixpath.join(posixpath.dirname(target_path), temp_name)
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path, compression=None) as file:
                for _, content in file_chunks:
                    if (
                        not file.tell()
                        and memoryview(content)[: len(doubled)].tobytes() == doubled
                    ):
                        file.write(doubled)
                    file.write(content)
            fs.move(temp_path, target_path)
            n_files += 1
        yield pa.record_batch({"n_files": pa.array([n_files], pa.int64())})

    n_files = (
        chunks.mapInArrow(write_partition, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
    )
    filesystem.mark_finished(spark, root)
    return n_files or 0
