"""Path operations on any file system available to the session: local, HDFS or object store."""

import os
import posixpath
import re
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import combinations
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from linemill.errors import OutputOverlapError

_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Location:
    """A file `system`, such as `file:` or `hdfs://host:8020`, and an absolute `path` in it."""

    system: str
    path: str

    @classmethod
    def parse(cls, full_path: str) -> "Location":
        """Parse a fully qualified path, including its scheme."""
        system, path = re.fullmatch(r"(?s)([^/]*:(?://[^/]*)?)(.*)", full_path).groups()
        return cls(system.rstrip("/"), path.rstrip("/") or "/")

    def canonical(self) -> str:
        """Return the canonical path with a trailing slash, so containment is a prefix check."""
        path = os.path.realpath(self.path) if self.system == "file:" else self.path
        return f"{self.system}{path.rstrip('/')}/"

    def __str__(self) -> str:
        return self.system + self.path


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    if not statuses:
        return []
    return _java_array_to_strings(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )


def _java_array_to_strings(spark: SparkSession, values) -> list[str]:
    """Convert a Java array to strings without a Py4J round trip per element."""
    joined = _to_scala_seq(spark, values).mkString("\0")
    return joined.split("\0") if joined else []


def _to_scala_seq(spark: SparkSession, values):
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(values)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return _statuses_to_paths(spark, fs.globStatus(hadoop_path))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        map(posixpath.basename, _statuses_to_paths(spark, fs.listStatus(hadoop_path)))
    )


def n_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Return the number of files that a DataFrame reads."""
    return len(df._jdf.inputFiles())


def has_input_file_matching(df: DataFrame, pattern: str) -> bool:
    """Return whether any input file URL of a DataFrame contains a match for a Java regex.

    The file list may be very long, so it is searched in the JVM instead of copied to Python.
    """
    jvm = df.sparkSession._jvm
    predicate = jvm.java.util.regex.Pattern.compile(pattern).asPredicate()
    urls = _to_scala_seq(df.sparkSession, df._jdf.inputFiles())
    return urls.exists(
        jvm.scala.jdk.javaapi.FunctionConverters.asScalaFromPredicate(predicate)
    )


def qualify_path(spark: SparkSession, path: str) -> Location:
    """Return the fully qualified path, without `.`, `..` or a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return Location.parse(fs.makeQualified(hadoop_path).toString())


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an Arrow file system URI, for tasks that open files directly."""
    return re.sub(r"\As3a:", "s3:", quote(str(qualify_path(spark, path)), safe="/:@"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(content)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of a file, or a folder's newest file, in epoch milliseconds.

    Return None if there is no such file, or if Spark is still writing to the folder.
    """
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/*")
    statuses = (
        fs.globStatus(hadoop_path) or fs.globStatus(hadoop_path.getParent()) or []
    )
    if any(status.getPath().getName() == "_temporary" for status in statuses):
        return None
    return max(
        (status.getModificationTime() for status in statuses if status.isFile()),
        default=None,
    )


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to a folder. Overwriting the folder removes the marker.

    The marker is an empty file, so it cannot be partially written.
    """
    write_small_file(spark, f"{folder}/{_FINISHED_MARKER}", "")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the completion marker written by `mark_finished`."""
    return exists(spark, f"{folder}/{_FINISHED_MARKER}")


def check_no_path_overlap(
    spark: SparkSession, outputs: Sequence[str], inputs: Sequence[str]
) -> None:
    """Raise if an output equals, contains or is nested in another output or a matched input."""
    targets = [qualify_path(spark, output).canonical() for output in outputs]
    matched = (path for pattern in inputs for path in glob_paths(spark, pattern))
    sources = [Location.parse(path).canonical() for path in matched]
    pairs = [*combinations(targets, 2), *((t, s) for t in targets for s in sources)]
    for target, other in pairs:
        if target.startswith(other) or other.startswith(target):
            raise OutputOverlapError(f"the output {target} overlaps {other}")


def check_no_input_overwrite(df: DataFrame, folder: str) -> None:
    """Raise if overwriting a folder would delete an input file of `df`."""
    if not exists(df.sparkSession, folder):
        return
    target = qualify_path(df.sparkSession, folder).canonical()
    for file in map(
        unquote, _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())
    ):
        if Location.parse(file).canonical().startswith(target):
            raise OutputOverlapError(f"the output {folder} holds the input {file}")


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{os.urandom(8).hex()}"
        self._system, self._location = _get_fs_and_path(spark, f"{parent}/{self.name}")
        self._system.mkdirs(self._location)
        self.path = self._system.makeQualified(self._location).toString()

    def delete(self, name: str = ".") -> None:
        """Recursively delete the folder, or only its child `name` if given."""
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def delete_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._location)
