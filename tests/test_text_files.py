"""Tests for reading and writing text files. All corrupt and invalid bytes are synthetic."""

import bz2
import gzip
import posixpath
import re
from unittest.mock import patch

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from linemill.errors import (
    CorruptInputError,
    LinemillError,
    MissingInputError,
    OutputOverlapError,
)
from linemill.queries import files
from linemill.session import settings, get_shuffle_partitions
from linemill.sources.text import (
    split_paths,
    read_key_values,
    read_lines,
    read_tagged_lines,
    write_key_values,
    write_lines,
)
from linemill.sources.unpack import unpack_files, unpack_lines
from tests.support import (
    LARGE_INPUT_CONF,
    make_lines_df,
    collect_sorted_rows,
    fetch_sql_rows,
    read_output_lines,
    write_text,
)

MANY_LINES = "".join(f"{n * 7919 % 10007},{n}\n" for n in range(5000)).encode()


def read_archived_lines(data_dir: str, *parent_dirs: str) -> list[tuple[str, str]]:
    """Read the archived files without Spark and return sorted (file_path, line) tuples.

    Only non-hidden files directly under `parent_dirs` are included.
    """
    rows = []
    for path, content in fetch_sql_rows(
        data_dir, "SELECT file_path, file_bytes FROM raw_files"
    ):
        parent, name = posixpath.split(path)
        if parent in parent_dirs and not name.startswith(("_", ".")):
            decompressors = {".gz": gzip.decompress, ".bz2": bz2.decompress}
            decompressed = decompressors.get(posixpath.splitext(name)[1], bytes)(
                content
            )
            *lines, last_line = re.split(
                "\r\n|\r|\n", decompressed.decode("utf-8-sig", "replace")
            )
            rows += [
                (path, line) for line in (lines + [last_line] if last_line else lines)
            ]
    return sorted(rows)


def test_directory_scan_matches_python_reference(spark, tables):
    assert collect_sorted_rows(
        files.scan_text_lines(spark, tables)
    ) == read_archived_lines(tables, "drop/text")


def test_multi_path_scan_matches_python_reference(spark, tables):
    base_rows = read_archived_lines(tables, "drop/student", "drop/record")
    duplicate_rows = [
        row
        for row in read_archived_lines(tables, "drop/record")
        if row[0].endswith(".gz")
    ]
    assert collect_sorted_rows(files.scan_multi_path(spark, tables)) == sorted(
        row[1:] for row in base_rows + duplicate_rows
    )


def test_path_tags_match_python_reference(spark, tables):
    lines = read_archived_lines(
        tables, "drop/student", "drop/roster", "drop/record", "drop/case study"
    )
    expected = [(path, 1 if "stu" in path else 2, line) for path, line in lines]
    assert collect_sorted_rows(files.scan_tag_by_path(spark, tables)) == expected


@pytest.mark.parametrize(
    "entry, options, expected",
    [
        ("in/a.txt", {}, "a"),
        ("in", {}, "ab"),
        ("in/*.txt", {}, "a"),
        ("in/{a,b}.*,in/b.csv", {}, "abb"),
        ("in", {"recursive": True}, "abc"),
        ("in/a.txt,gone", {"strict": False}, "a"),
        ("gone", {"strict": False}, ""),
    ],
)
def test_reads_files_directories_and_globs(spark, tmp_path, entry, options, expected):
    for name, line in {
        "a.txt": "a",
        "b.csv": "b",
        "sub/c.txt": "c",
        "_d.txt": "d",
    }.items():
        write_text(tmp_path / "in" / name, [line])
    lines_df = read_lines(spark, entry, root=str(tmp_path), **options)
    assert "".join(line for _, line in collect_sorted_rows(lines_df)) == expected


@pytest.mark.parametrize("entry", ["gone", "*.gone"])
def test_missing_path_or_unmatched_glob_raises(spark, tmp_path, entry):
    with pytest.raises(MissingInputError, match="gone"):
        read_lines(spark, entry, root=str(tmp_path))


@pytest.mark.parametrize(
    "paths, fault", [("a,,b", "empty entry"), ("a,../b", "outside root")]
)
def test_malformed_path_list_raises(paths, fault):
    with pytest.raises(ValueError, match=fault):
        split_paths(paths, "root")


@pytest.mark.parametrize("folder", ["plain", "a+b 100% é"])
def test_absolute_and_relative_paths_are_not_url_encoded(spark, tmp_path, folder):
    path = write_text(tmp_path / folder / "x+y.txt", ["line"])
    assert collect_sorted_rows(read_lines(spark, [path])) == [(path, "line")]
    relative_df = read_lines(spark, ".", root=f"file://{tmp_path / folder}/")
    assert collect_sorted_rows(relative_df) == [("x+y.txt", "line")]


def test_marker_matches_anywhere_in_path_below_root(spark, tmp_path):
    root = tmp_path / "term-2024"
    for name in ("pupils/a", "marks/pupil-b", "marks/PUPIL-c"):
        write_text(root / name, [name[-1]])

    def read_tags(marker, **options):
        lines_df = read_tagged_lines(spark, marker=marker, **options)
        return [tag for _, tag in collect_sorted_rows(lines_df.select("line", "tag"))]

    assert read_tags("pupil", paths="pupils,marks", root=str(root)) == [1, 1, 2]
    assert read_tags("-2024", paths="pupils,marks", root=str(root)) == [2, 2, 2]
    assert read_tags("-2024", paths=f"{root}/pupils,{root}/marks") == [1, 1, 1]


def flipped(content: bytes) -> bytes:
    middle = len(content) // 2
    return content[:middle] + bytes([content[middle] ^ 0xFF]) + content[middle + 1 :]


@pytest.mark.parametrize(
    "suffix, compress", [("gz", gzip.compress), ("bz2", bz2.compress)]
)
@pytest.mark.parametrize(
    "damage",
    [lambda content: b"not compressed\n", lambda content: content[:-20], flipped],
    ids=["plain", "cut_short", "flipped"],
)
def test_corrupt_compressed_file_raises(spark, tmp_path, suffix, compress, damage):
    (tmp_path / f"lines.{suffix}").write_bytes(damage(compress(MANY_LINES)))
    ignore_corrupt_conf = {"spark.sql.files.ignoreCorruptFiles": "true"}
    expected_errors = (CorruptInputError, PySparkException, Py4JJavaError)
    with settings(spark, ignore_corrupt_conf), pytest.raises(
        expected_errors, match=f"lines.{suffix}"
    ):
        read_lines(spark, [str(tmp_path)]).collect()


@pytest.mark.parametrize(
    "start", [b"text\n", bz2.compress(MANY_LINES)[:-20]], ids=["plain", "cut"]
)
def test_large_corrupt_bzip2_file_raises(spark, tmp_path, start):
    with open(tmp_path / "large.bz2", "wb") as file:
        file.write(start)
        file.truncate(3 << 30)
    with pytest.raises(CorruptInputError, match="large.bz2"):
        read_lines(spark, [str(tmp_path)])


def test_directory_listing_avoids_per_file_py4j_calls(spark, tmp_path):
    def count_py4j_calls(n_files: int) -> int:
        for n in range(n_files):
            write_text(tmp_path / f"{n}.txt", ["line"])
        client = spark.sparkContext._gateway._gateway_client
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as spy_send_command:
            read_lines(spark, [str(tmp_path)])
        # Ignore Py4J memory commands ("m"), which only release objects from earlier calls.
        return sum(
            not call.args[0].startswith("m") for call in spy_send_command.call_args_list
        )

    assert count_py4j_calls(1) + 20 > count_py4j_calls(300)


def test_partitioned_write_preserves_leading_bom(spark, tmp_path):
    lines_df = spark.range(0, 12, 1, 2).selectExpr(
        "id DIV 4 AS part", "'\ufeff' || id AS line"
    )
    write_lines(lines_df, str(tmp_path), split_by="part")
    restored_df = read_lines(spark, [str(tmp_path)], recursive=True)
    assert collect_sorted_rows(restored_df.select("line")) == collect_sorted_rows(
        lines_df.select("line")
    )


def test_sink_query_raises_if_overlapping_write_is_not_rejected(
    spark, awkward, monkeypatch
):
    def fake_write_lines(df, output_dir):
        if "line_id" in df.columns:
            write_lines(df, output_dir)

    monkeypatch.setattr(files, "write_lines", fake_write_lines)
    with pytest.raises(LinemillError, match="not refused"):
        files.sink_text_lines(spark, awkward)


def test_round_trip_preserves_lines(spark, tmp_path):
    lines = [
        "\ufeffmarked",
        "",
        " padded ",
        '"a,b"\\',
        "tab\t",
        "n\0l\u2028",
        "",
        "\ufeff",
    ]
    write_lines(make_lines_df(spark, [None, *lines]), str(tmp_path / "out"))
    restored_df = read_lines(spark, [str(tmp_path / "out")]).select("line")
    assert collect_sorted_rows(restored_df) == sorted((line,) for line in lines)


def test_key_and_value_are_split_on_last_tab(spark, tmp_path):
    pairs_df = spark.createDataFrame(
        pa.table({"key": ["", "a\tb", "\t"], "value": ["1", "2", ""]})
    )
    write_key_values(pairs_df, str(tmp_path / "out"), "key", "value")
    assert collect_sorted_rows(
        read_key_values(spark, [str(tmp_path / "out")])
    ) == collect_sorted_rows(pairs_df)


def test_write_overwrites_all_output_from_interrupted_run(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_text(output_dir / "line_id=9" / "part-00009.txt", ["old"])
    write_text(
        output_dir / "_temporary" / "0" / "task_1" / "part-00001.txt", ["unfinished"]
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_lines(make_lines_df(spark, ["new"]), str(output_dir), split_by="line_id")
    assert read_output_lines(output_dir) == ["new"]


@pytest.mark.parametrize("target", ["in", ".", "in/part-0", "in/../in/", "link"])
def test_write_rejects_output_overlapping_input(spark, tmp_path, target):
    write_text(tmp_path / "in" / "part-0", ["kept"])
    (tmp_path / "link").symlink_to(tmp_path / "in")
    with pytest.raises(OutputOverlapError):
        write_lines(read_lines(spark, [f"{tmp_path}/in"]), f"{tmp_path}/{target}")
    assert read_output_lines(tmp_path / "in") == ["kept"]


def test_unpack_lines_preserves_file_paths_across_batches_and_tasks(spark, tmp_path):
    path_col = F.format_string("in/%d/lines", F.least(F.col("id") % 6, F.lit(3)))
    lines_df = spark.range(0, 500, 1, 3).select(
        path_col.alias("file_path"), F.concat(F.lit("\ufeffé"), "id").alias("line")
    )
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        n_paths = 4
        n_tasks = get_shuffle_partitions(spark)
        assert (
            n_paths < unpack_lines(lines_df, str(tmp_path / "out")) < n_paths + n_tasks
        )
    restored_df = read_lines(spark, "in", root=str(tmp_path / "out"), recursive=True)
    path_without_task_suffix = F.substring_index("file_path", ".", 1)
    assert collect_sorted_rows(
        restored_df.select(path_without_task_suffix, "line")
    ) == collect_sorted_rows(lines_df)


def test_unpack_files_rejects_path_traversal_and_nonempty_target(spark, tmp_path):
    path_traversal_df = spark.createDataFrame(
        pa.table({"file_path": ["../x"], "file_bytes": [b""]})
    )
    with pytest.raises(PythonException, match="outside the target"):
        unpack_files(path_traversal_df, str(tmp_path / "new"))
    write_text(tmp_path / "used" / "a", [])
    with pytest.raises(OutputOverlapError):
        unpack_files(path_traversal_df, str(tmp_path / "used"))
