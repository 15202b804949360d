"""Queries that read and write text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.errors import LinemillError, OutputOverlapError
from linemill.functions.fields import join_fields
from linemill.plans.compaction import CompactedFiles
from linemill.queries import sql_views as views
from linemill.reports.words import word_counts
from linemill.sources.filesystem import mark_finished
from linemill.sources.scratch import get_output_path, new_scratch_path
from linemill.sources.tables import read_table
from linemill.sources.text import (
    read_lines,
    read_tagged_lines,
    write_key_values,
    write_lines,
)
from linemill.sources.unpack import escape_path, unescape_path, unpack_files


def scan_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read lines from the plain and compressed files in `drop/text`."""
    root = _restore_archived_files(spark, sf_dir, "drop/text")
    lines = read_lines(spark, "drop/text", root=root, strict=False)
    return lines.withColumn("file_path", unescape_path("file_path"))


def scan_multi_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the lines from multiple directories and globs; a file matched twice is read twice."""
    root = _restore_archived_files(spark, sf_dir, "drop/student", "drop/record")
    paths = "drop/student,drop/record,drop/record/*.gz"
    return read_lines(spark, paths, root=root, strict=False).select("line")


def scan_tag_by_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read four landing directories and tag each line by whether its file path contains `stu`."""
    input_dirs = ["drop/student", "drop/roster", "drop/record", "drop/case study"]
    root = _restore_archived_files(spark, sf_dir, *input_dirs)
    lines = read_tagged_lines(spark, input_dirs, root=root, strict=False)
    return lines.withColumn("file_path", unescape_path("file_path"))


def compact_small_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the landing zone into a table of a few large files, preserving line positions."""
    root = new_scratch_path(spark, "drop")
    output_dir = get_output_path(spark, "compact_small_files")
    raw_files = read_table(spark, sf_dir, "raw_files")
    unpack_files(raw_files.where(F.col("file_path").startswith("drop/")), root)
    # This also creates the directory if the landing zone is empty.
    mark_finished(spark, f"{root}/drop")
    table = CompactedFiles(spark, f"{output_dir}/table")
    table.pack(root, "drop", rejects=f"{output_dir}/rejects")
    return table.lines()


def sink_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the roster to a directory, overwrite it with the essays, and read the result back.

    Also checks that overwriting the directory from its own contents fails and leaves it unchanged.
    """
    output_dir = get_output_path(spark, "sink_text_lines")
    write_lines(read_table(spark, sf_dir, "student_lines"), output_dir)
    write_lines(read_table(spark, sf_dir, "text_lines"), output_dir)
    try:
        write_lines(read_lines(spark, [output_dir]), output_dir)
    except OutputOverlapError:
        return read_lines(spark, [output_dir]).select("line")
    raise LinemillError(f"writing {output_dir} onto itself was not refused")


SINK_TEXT_LINES_SQL = "SELECT line FROM text_lines WHERE line IS NOT NULL"


def sink_key_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the word counts as unquoted `word<TAB>count` lines and return those lines."""
    output_dir = get_output_path(spark, "sink_key_value")
    counts = word_counts(read_table(spark, sf_dir, "text_lines"), keep_empty=True)
    write_key_values(counts, output_dir, "word", "cnt")
    return read_lines(spark, [output_dir]).select("line")


SINK_KEY_VALUE_SQL = (
    f"SELECT word || chr(9) || count(*) AS line FROM {views.TOKENS} GROUP BY word"
)


def format_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the orders as comma-separated lines and as key-value lines for the text jobs."""
    formatted = read_table(spark, sf_dir, "orders").select(
        "o_orderkey",
        join_fields(
            ["o_custkey", "o_orderpriority", "o_orderkey", "o_orderstatus"]
        ).alias("line"),
        join_fields(["o_custkey", "o_orderpriority"], "\t").alias("pair"),
    )
    output_dir = get_output_path(spark, "format_record")
    write_lines(formatted, f"{output_dir}/lines", "line")
    write_lines(formatted, f"{output_dir}/pairs", "pair")
    return formatted


FORMAT_RECORD_SQL = """
    SELECT o_orderkey,
           concat(o_custkey, ',', o_orderpriority, ',', o_orderkey, ',', o_orderstatus) AS line,
           concat(o_custkey, chr(9), o_orderpriority) AS pair
    FROM orders"""


def _restore_archived_files(spark: SparkSession, sf_dir: str, *folders: str) -> str:
    """Restore the archived files under `folders` to a new scratch directory and return its path."""
    root = new_scratch_path(spark, "drop")
    path_filter = F.lit(False)
    for folder in folders:
        path_filter |= F.col("file_path").startswith(f"{folder}/")
    files = read_table(spark, sf_dir, "raw_files").where(path_filter)
    unpack_files(files.withColumn("file_path", escape_path("file_path")), root)
    return root
