"""Read and write text files as DataFrames of lines."""

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.errors import MissingInputError
from linemill.functions.columns import as_column, evaluate_once, row_index_in_partition
from linemill.functions.fields import substring_before_last, join_fields
from linemill.sources import filesystem
from linemill.sources.file_ends import BYTE_ORDER_MARK, check_bzip2, escape_leading_boms
from linemill.sources.filesystem import Location

Paths = str | Sequence[str]

LEFT_TAG = 1
RIGHT_TAG = 2
ROSTER_MARKER = "stu"

# Gzip is not splittable, so this caps how much a single downstream task has to read.
_LINES_PER_GZIP_FILE = 1_000_000

_SCHEME_AND_HOST = r"\A[^/]*:(//[^/]*)?+"

# Always list recursively. Otherwise partition discovery would treat a `name=value` subfolder as a
# table partition and read it instead of its sibling files.
_WHOLE_TREE = dict(
    recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
)


def split_paths(paths: Paths, root: str | None = None) -> list[str]:
    """Return the entries of a path list. A string is split on commas, except inside `{a,b}`."""
    entries = (
        re.split(r",(?![^{]*\})", paths) if isinstance(paths, str) else list(paths)
    )
    if not entries or not all(entries):
        raise ValueError(f"the path list {paths!r} has an empty entry")
    if root is None:
        return entries
    if any(".." in entry.split("/") for entry in entries):
        raise ValueError(f"the path list {paths!r} points outside {root}")
    return [f"{root}/{entry}" for entry in entries]


def read_lines(
    spark: SparkSession,
    paths: Paths,
    *,
    root: str | None = None,
    strict: bool = True,
    recursive: bool = False,
    with_place: bool = False,
) -> DataFrame:
    """Read files, folders and glob patterns into one unordered DataFrame of (file_path, line).

    Lines end at LF, CR or CRLF. Files are decompressed based on their extension, a leading
    byte-order mark (BOM) is stripped and invalid UTF-8 becomes U+FFFD. Names that start with `_` or
    `.` are skipped, as are subfolders unless `recursive` is set. A file matched by several entries
    is read once per entry.

    With `root`, both the entries and `file_path` are relative to that folder. An entry that
    matches nothing raises an error if `strict`, and otherwise adds no rows. `with_place` adds the
    position columns `split_start` and `row_id`, which together order the lines within a file.
    """
    prefix = (
        ""
        if root is None
        else filesystem.qualify_path(spark, root).path.rstrip("/") + "/"
    )
    columns = [F.make_valid_utf8("value").alias("line")]
    schema = "file_path string, line string"
    if with_place:
        columns.append(F.col("_metadata.file_block_start").alias("split_start"))
        columns.append(F.monotonically_increasing_id().alias("row_id"))
        schema += ", split_start bigint, row_id bigint"

    scans = []
    for path in split_paths(paths, root):
        if filesystem.has_glob_match(spark, path):
            entry = filesystem.qualify_path(spark, path)
            file_path = _file_path(entry, prefix).alias("file_path")
            scans.append(
                _scan_text(spark, entry, recursive).select(file_path, *columns)
            )
        elif strict:
            raise MissingInputError(f"nothing matches {path}")
    return (
        reduce(DataFrame.union, scans) if scans else spark.createDataFrame([], schema)
    )


def read_tagged_lines(
    spark: SparkSession, paths: Paths, marker: str = ROSTER_MARKER, **options
) -> DataFrame:
    """Read (file_path, tag, line), with tag 1 if the path contains `marker` and 2 otherwise.

    Parent folder names also match, so pass `root` to exclude them. Filtering on the tag prunes the
    other side's files without opening them. `options` are forwarded to `read_lines`.
    """
    tag = F.when(F.col("file_path").contains(marker), LEFT_TAG).otherwise(RIGHT_TAG)
    lines = read_lines(spark, paths, **options)
    return lines.select("file_path", tag.cast("tinyint").alias("tag"), "line")


def read_key_values(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines as (key, value), splitting on the last tab so that keys may contain tabs."""
    return read_lines(spark, paths).select(
        substring_before_last("line", "\t").alias("key"),
        F.substring_index("line", "\t", -1).alias("value"),
    )


def write_lines(
    df: DataFrame,
    folder: str,
    line: Column | str = "line",
    *,
    split_by: str | None = None,
    sort: Callable[[DataFrame], DataFrame] = lambda df: df,
    compress: bool = False,
) -> None:
    """Overwrite a folder with UTF-8 text files, one line per row; null lines are skipped.

    Each partition becomes one file, so sorted rows stay sorted when the files are read in name
    order. `split_by` names a column that partitions the output into `column=value` subfolders; to
    order partitioned output, pass a `sort` function that sorts by that column first. Raises if the
    folder contains input files of `df`.

    With `compress`, each partition is written as gzip files of at most a million lines.
    """
    if compress and split_by is not None:
        raise ValueError("lines that are split into subfolders cannot be compressed")
    filesystem.check_no_input_overwrite(df, folder)

    def write(output_df: DataFrame, *partition_columns: str) -> None:
        writer = output_df.write.options(
            partitionOverwriteMode="static", maxRecordsPerFile=0
        )
        if compress:
            writer = writer.options(
                compression="gzip", maxRecordsPerFile=_LINES_PER_GZIP_FILE
            )
        writer.mode("overwrite").partitionBy(list(partition_columns)).text(folder)

    # Readers strip a file's leading BOM, so a first line that starts with one needs a second BOM.
    if split_by is None:
        lines = (
            sort(df)
            .select(evaluate_once(line).alias("value"))
            .where(F.isnotnull("value"))
        )
        row_in_file = (
            row_index_in_partition() % _LINES_PER_GZIP_FILE
            if compress
            else row_index_in_partition()
        )
        needs_bom_escape = (row_in_file == 0) & F.col("value").startswith(
            BYTE_ORDER_MARK
        )
        escaped = F.when(needs_bom_escape, F.concat(F.lit(BYTE_ORDER_MARK), "value"))
        write(lines.select(escaped.otherwise(F.col("value")).alias("value")))
        return
    # A task opens a file in each partition folder, so a file's first row is not known up front. No
    # step after the sort may hide its ordering, or the writer re-sorts by partition column alone.
    observation, text = Observation(), as_column(line)
    sorted_df = sort(
        df.observe(
            observation, F.bool_or(text.startswith(BYTE_ORDER_MARK)).alias("any_marked")
        )
    )
    write(
        sorted_df.select(split_by, text.alias("value")).where(F.isnotnull("value")),
        split_by,
    )
    if (
        filesystem.has_glob_match(df.sparkSession, f"{folder}/*=*")
        and observation.get["any_marked"]
    ):
        escape_leading_boms(
            df.sparkSession.read.load(folder, "binaryFile", **_WHOLE_TREE)
        )


def write_key_values(
    df: DataFrame,
    folder: str,
    key: Column | str,
    value: Column | str,
    *,
    compress: bool = False,
) -> None:
    """Overwrite a folder with unquoted `key<TAB>value` lines."""
    write_lines(df, folder, join_fields([key, value], "\t"), compress=compress)


def _file_path(entry: Location, prefix: str = "") -> Column:
    """Return the URL-decoded file path of each row from `entry`, minus scheme, host and `prefix`."""
    url = F.col("_metadata.file_path")
    escaped = F.replace(
        F.regexp_replace(url, _SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B")
    )
    decoded = F.substr(F.url_decode(escaped), F.lit(len(prefix) + 1))
    # Decoding costs several times as much as reading the line, and few paths need it.
    url_prefix = entry.system + prefix
    can_skip_decode = (
        url.startswith(url_prefix)
        & ~url.startswith(f"{url_prefix}//")
        & ~url.contains("%")
    )
    return F.when(can_skip_decode, F.substr(url, F.lit(len(url_prefix) + 1))).otherwise(
        decoded
    )


def _scan_text(spark: SparkSession, entry: Location, recursive: bool) -> DataFrame:
    scan = spark.read.load(str(entry), "text", **_WHOLE_TREE)

    # These predicates prune whole files but also add per-row cost, so apply each only when needed.
    file_filter = F.lit(True)
    max_depth = entry.path.count("/") + 1
    nested_path_pattern = f"{_SCHEME_AND_HOST}(/[^/]*+){{{max_depth + 1}}}"
    if not recursive and filesystem.has_input_file_matching(scan, nested_path_pattern):
        file_filter &= F.regexp_count(_file_path(entry), F.lit("/")) <= max_depth
    if filesystem.has_input_file_matching(scan, r"/_[^/]*\z"):
        file_filter &= ~F.col("_metadata.file_name").startswith("_")

    if filesystem.has_input_file_matching(scan, r"\.bz2\z"):
        files = spark.read.load(
            str(entry), "binaryFile", pathGlobFilter="*.bz2", **_WHOLE_TREE
        )
        check_bzip2(files.where(file_filter))
    return scan.where(file_filter)
