"""Check query output against hand-calculated results. All names and marks are synthetic."""

import math

import pyarrow as pa
import pytest

from linemill.queries import all_queries
from tests.made_up import write_tables
from tests.support import day, make_line_table, collect_sorted_rows

BOM = "\ufeff"

SCHOOL_TABLES = {
    "student_lines": {
        "student/a": ["001,Ann,c1", "002,Bo,c1", "003, ,c2", "004,Dee,c2,002"],
        "roster/STU-b": ["005,Eve,c2"],
    },
    "record_lines": {
        "record/a": [
            "001,art,40",
            "001,art,70",
            "001,art,60",
            "002,art,50",
            "1,law,10",
            ",,",
        ],
        "record/b": ["004,law,80", "004,law,90", "005,law,30", "9,law,20"],
        "record/studio": ["001,law,100"],
    },
    "score_lines": {"score/a": ["a,1", "b,2,", "c", "d,4,x", ",5", None]},
    "text_lines": {"text/a": ["sea sea the"], "text/b": ["sky the"]},
}

EXPECTED = {
    "sink_key_value": [("sea\t2",), ("sky\t1",), ("the\t2",)],
    "filter_field_count": [(0, "a,1"), (1, "b,2,"), (4, ",5")],
    "filter_not_blank": [
        (0, "001", "Ann"),
        (1, "002", "Bo"),
        (3, "004", "Dee"),
        (4, "005", "Eve"),
    ],
    "misfiled_files": [(1, "roster/STU-b", 1, 1), (2, "record/studio", 1, 1)],
    "resit_gains": [("art", 2, 1, 10.0), ("law", 1, 1, 10.0)],
    "renumbered_student_marks": [
        ("001", 1, 4, 67.5),
        ("002", 2, 3, 220 / 3),
        ("005", 1, 1, 30.0),
    ],
    "class_subject_totals": [
        (None, None, 8, 4, 65.0),
        (None, "art", 4, 2, 55.0),
        (None, "law", 4, 3, 75.0),
        ("c1", None, 5, 2, 64.0),
        ("c1", "art", 4, 2, 55.0),
        ("c1", "law", 1, 1, 100.0),
        ("c2", None, 3, 2, 200 / 3),
        ("c2", "law", 3, 2, 200 / 3),
    ],
    "file_keywords": [
        ("text/a", 1, "sea", 2, 1, 2 * math.log(2)),
        ("text/a", 2, "the", 1, 2, 0.0),
        ("text/b", 1, "sky", 1, 1, math.log(2)),
        ("text/b", 2, "the", 1, 2, 0.0),
    ],
}

# The first line of every input file, range and partition starts with a byte-order mark (BOM).
BOM_TABLES = {
    "student_lines": {"student/a": [f"{BOM}1,Ann"]},
    "record_lines": {"record/a": [f"{BOM}1,law,6", "1,art,5", "1,art,4"]},
    "score_lines": {"score/a": [f"{BOM}c,10", f"{BOM}b,50", f"{BOM}a,90"]},
    "text_lines": {"text/a": [f"{BOM}word word"]},
}


def write_input_tables(data_dir, tables: dict[str, dict[str, list]]) -> str:
    def build_table(lines_by_path: dict[str, list]) -> pa.Table:
        lines = [
            (path, line)
            for path, file_lines in lines_by_path.items()
            for line in file_lines
        ]
        return make_line_table(
            (n, path, day(0), line) for n, (path, line) in enumerate(lines)
        )

    lookup = pa.table({"line_no": [1], "line": [f"{BOM}1,Ann"]})
    line_tables = {
        name: build_table(lines_by_path) for name, lines_by_path in tables.items()
    }
    return write_tables(data_dir, {"lookup_lines": lookup, **line_tables})


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, tables: collect_sorted_rows(
        all_queries()[name](spark, write_input_tables(tmp_path, tables))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert run(name, SCHOOL_TABLES) == [pytest.approx(row) for row in EXPECTED[name]]


def test_extracts_first_field_as_key(run):
    keys = [key for _, key, _ in run("key_by_first_field", SCHOOL_TABLES)]
    assert keys == ["001", "001", "001", "002", "1", "004", "004", "005", "9", "001"]


def test_repairs_only_keys_missing_leading_zeros(run):
    rows = run("repair_record_keys", SCHOOL_TABLES)
    assert [row for row in rows if row[2]] == [(4, "001,law,10", "1")]
    assert len(rows) == 10 and (9, "9,law,20", None) in rows


def test_bom_prefixed_key_matches_only_bom_prefixed_key(run):
    assert run("join_by_path_tag", BOM_TABLES) == [
        (f"{BOM}1", f"{BOM}1,Ann", f"{BOM}1,law,6")
    ]
    line_counts = {job: n_lines for job, _, n_lines in run("run_all_jobs", BOM_TABLES)}
    assert [line_counts[job] for job in line_counts if job.startswith("join")] == [
        1,
        1,
        1,
    ]
    assert line_counts["word_count"] == 2


@pytest.mark.parametrize(
    "name", ["sort_within_ranges", "sort_total_ranges", "sort_by_stored_bounds"]
)
def test_sort_queries_preserve_bom_prefixed_lines(run, name):
    lines = {
        value
        for row in run(name, BOM_TABLES)
        for value in row
        if isinstance(value, str)
    }
    assert lines == set(BOM_TABLES["score_lines"]["score/a"])
