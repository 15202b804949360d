"""Tests for small-file compaction. The input files, including the corrupt ones, are synthetic."""

import bz2
import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linemill.cli import main
from linemill.errors import CorruptInputError, MissingInputError, OutputOverlapError
from linemill.plans.compaction import CompactedFiles
from linemill.queries.files import compact_small_files
from linemill.sources.layers import Layers
from tests.support import SimulatedCrash, collect_sorted_rows, stop_at, write_text

VALID_FILES = {
    "ends.txt": (b"a\nb\r\n\rc", ["a", "b", "", "c"]),
    "k=v/deep/a 10:30+%41.gz": (
        gzip.compress(b"x\n") + gzip.compress(b"x\n"),
        ["x", "x"],
    ),
    "marks.bz2": (
        bz2.compress("\ufeff\ufeffa\n\ufeff\u2028".encode()),
        ["\ufeffa", "\ufeff\u2028"],
    ),
    "invalid.txt": (b"\xef\xbb", ["\ufffd"]),
    "only-mark.txt": ("\ufeff".encode(), []),
    "empty.txt": (b"", []),
    "empty.bz2": (b"", []),
}
HIDDEN_FILES = {"_a=1": b"a", ".a": b"a", "_old/a.txt": b"a"}
CORRUPT_FILES = {
    "plain.gz": b"text\n",
    "plain.bz2": b"text\n",
    "cut.gz": gzip.compress(b"line\n" * 100_000)[:-9],
    "cut.bz2": bz2.compress(b"line\n")[:-9],
}


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_compacts_valid_files_and_rejects_corrupt_files(spark, tmp_path):
    files = (
        {name: content for name, (content, _) in VALID_FILES.items()}
        | HIDDEN_FILES
        | CORRUPT_FILES
    )
    landing_dir = write_files(tmp_path / "drop", files)
    table = CompactedFiles(spark, f"{tmp_path}/table")
    with pytest.raises(CorruptInputError):
        table.pack(landing_dir)
    assert not (tmp_path / "table").exists()

    assert table.pack(landing_dir, rejects=f"{tmp_path}/bad") == len(VALID_FILES)
    expected_lines = [
        (name, *line)
        for name, (_, lines) in VALID_FILES.items()
        for line in enumerate(lines, 1)
    ]
    assert collect_sorted_rows(table.lines()) == sorted(expected_lines)
    assert collect_sorted_rows(table.files()) == sorted(
        (name, *map(len, file)) for name, file in VALID_FILES.items()
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad")) == sorted(
        (n, "corrupt") for n in CORRUPT_FILES
    )
    assert {name: Path(landing_dir, name).read_bytes() for name in files} == files


def test_incremental_and_retried_runs_ingest_each_file_once(spark, tmp_path):
    landing_dir = write_files(tmp_path / "drop", {"a": b"1\n"})
    table_dir = f"{tmp_path}/table"
    assert main(["compact", landing_dir, table_dir]) == 0
    write_files(tmp_path / "drop", {"b": b"2\n"})
    with stop_at(Layers, "commit"), pytest.raises(SimulatedCrash):
        CompactedFiles(spark, table_dir).pack(landing_dir)

    table = CompactedFiles(spark, table_dir)
    assert collect_sorted_rows(table.lines()) == [("a", 1, "1")]
    assert [table.pack(landing_dir), table.pack(landing_dir)] == [1, 0]
    assert collect_sorted_rows(table.lines()) == [("a", 1, "1"), ("b", 1, "2")]
    assert collect_sorted_rows(table.files()) == [("a", 2, 1), ("b", 2, 1)]
    assert len(table.lines().inputFiles()) == len(table.unused_paths()) == 1

    write_files(tmp_path / "drop", {"b": b"2\n3\n"})
    with pytest.raises(CorruptInputError, match="changed: b"):
        table.pack(landing_dir)


def test_output_files_match_target_size(spark, tmp_path):
    for file_index in range(60):
        write_text(tmp_path / "drop" / f"{file_index:02d}", ["123456789"] * 10)
    CompactedFiles(spark, f"{tmp_path}/table").pack(
        f"{tmp_path}/drop", target_bytes=2000
    )
    output_files = tmp_path.glob("table/layers/*/lines/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in output_files] == [200, 200, 200]


def test_rejects_missing_or_overlapping_input_paths(spark, tmp_path):
    table = CompactedFiles(spark, f"{tmp_path}/table")
    with pytest.raises(MissingInputError):
        table.pack(f"{tmp_path}/absent")
    with pytest.raises(OutputOverlapError):
        table.pack(str(tmp_path))


def decode_lines(path: str, content: bytes) -> list[str]:
    """Decompress and decode a file into lines, returning an empty list if it is corrupt."""
    decompress = {".gz": gzip.decompress, ".bz2": bz2.decompress}.get(
        Path(path).suffix, bytes
    )
    try:
        text = decompress(content).removeprefix("\ufeff".encode())
    except (OSError, EOFError):
        return []
    return [line.decode(errors="replace") for line in text.splitlines()]


def test_compact_small_files_matches_python_reference(spark, tables):
    expected = []
    for file in pq.read_table(f"{tables}/raw_files.parquet").to_pylist():
        path, content = file["file_path"], file["file_bytes"]
        if path.startswith("drop/") and not re.search("/[_.]", path):
            expected += [
                (path, *line) for line in enumerate(decode_lines(path, content), 1)
            ]
    assert collect_sorted_rows(compact_small_files(spark, tables)) == sorted(expected)
