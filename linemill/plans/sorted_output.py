"""Write sorted lines and read them back with their positions.

Each range or part is a folder of files rather than a single file, so the number of ranges or parts
does not limit sort parallelism. An `Observation` passed as `written` records the line count as
`n_lines`.
"""

from collections.abc import Sequence
from operator import methodcaller

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.errors import MissingInputError
from linemill.functions.numbers import ValueRanges
from linemill.operators.lines import observe_line_count, with_bucket
from linemill.operators.ordering import number_lines, number_rows, sort_rows
from linemill.sources import filesystem
from linemill.sources.text import read_lines, write_lines


def write_descending(
    scores: DataFrame, folder: str, *, written: Observation | None = None
) -> None:
    """Write (line, k) rows to files that, read in name order, are sorted by k descending."""
    write_lines(
        observe_line_count(
            sort_rows(scores.select("line", "k"), _descending_sort_keys()), written
        ),
        folder,
    )


def write_ranges(
    scores: DataFrame,
    folder: str,
    ranges: ValueRanges = ValueRanges(),
    *,
    written: Observation | None = None,
) -> None:
    """Write (line, k) rows to one `bucket=N` subfolder per value range, each sorted descending.

    The lowest range comes first, so the output is globally sorted only when the subfolders are
    read in reverse order. An out-of-range value fails the job.
    """
    bucketed = with_bucket(scores.select("line", "k"), "k", ranges)
    padded = bucketed.withColumn("bucket", _zero_pad(F.col("bucket"), ranges.count))
    _write_partitioned(padded, folder, "bucket", written)


def write_equal_parts(scores: DataFrame, folder: str, n_parts: int = 3) -> None:
    """Write (line, k) rows in global descending order across `part_no=N` subfolders.

    Part sizes differ by at most one line, regardless of data skew.
    """
    if n_parts < 1:
        raise ValueError("there must be at least one part")
    numbered = number_rows(
        scores.select("line", "k"), _descending_sort_keys(), total="n_lines"
    )
    part_no = F.call_function("div", (F.col("pos") - 1) * n_parts, F.col("n_lines"))
    with_part_no = numbered.select(
        "line", "pos", _zero_pad(part_no, n_parts).alias("part_no")
    )
    sort_within_partitions = methodcaller("sortWithinPartitions", "part_no", "pos")
    write_lines(with_part_no, folder, split_by="part_no", sort=sort_within_partitions)


def read_cut_points(spark: SparkSession, path: str) -> list[int]:
    """Read the `cut_k` values from a Parquet table of cut points."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"there are no cut points at {path}")
    return [row.cut_k for row in spark.read.parquet(path).select("cut_k").collect()]


def write_between_cuts(scores: DataFrame, folder: str, cuts: Sequence[int]) -> None:
    """Range-partition (line, k) rows into `part_no=N` subfolders, in global descending order.

    A line's part number is the count of cut points greater than or equal to its value. Equal
    values therefore share a part, and outputs that use the same cut points can be compared or
    merged part by part.
    """
    part_no = F.size(
        F.filter(F.lit(list(cuts)).cast("array<bigint>"), lambda cut: F.col("k") <= cut)
    )
    with_part_no = scores.select(
        "line", "k", _zero_pad(part_no, len(cuts) + 1).alias("part_no")
    )
    _write_partitioned(with_part_no, folder, "part_no")


def write_sorted_by_key(keyed_lines: DataFrame, folder: str) -> None:
    """Write (key, line) rows globally sorted by key, then line, in UTF-8 byte order."""
    write_lines(sort_rows(keyed_lines.select("key", "line"), ["key", "line"]), folder)


def read_in_order(
    spark: SparkSession, folder: str, *, per_subfolder: bool = False
) -> DataFrame:
    """Read an output folder in file name order and return (pos, line, subfolder).

    `subfolder` is the range or part number, if there is one. With `per_subfolder`, `pos` restarts
    at 1 in each subfolder.
    """
    lines = read_lines(spark, ".", root=folder, recursive=True, with_place=True)
    subfolder = F.substring_index("file_path", "/", 1)
    partition_value = F.when(
        subfolder.contains("="), F.substring_index(subfolder, "=", -1).try_cast("int")
    )
    numbered = number_lines(
        lines.withColumn("subfolder", partition_value),
        keys=["subfolder"] if per_subfolder else [],
    )
    return numbered.select("pos", "line", "subfolder")


def _write_partitioned(
    scores: DataFrame,
    folder: str,
    partition_col: str,
    written: Observation | None = None,
) -> None:
    sort_keys = [partition_col, *_descending_sort_keys()]

    def sort_and_observe(df: DataFrame) -> DataFrame:
        sorted_df = sort_rows(df, sort_keys)
        if written is None:
            return sorted_df
        # The observation hides the ordering from the writer, so redeclare it. Spark sorts only once.
        return observe_line_count(sorted_df, written).sortWithinPartitions(*sort_keys)

    write_lines(scores, folder, split_by=partition_col, sort=sort_and_observe)


def _descending_sort_keys() -> list[Column]:
    return [F.desc("k"), F.asc("line")]


def _zero_pad(index: Column, count: int) -> Column:
    """Zero-pad an index below `count` so that lexicographic order matches numeric order."""
    return F.lpad(index.cast("string"), len(str(count - 1)), "0")
