"""Small edge-case tables for tests. All names, marks and malformed text are synthetic.

A third of each table is skewed to one key and one file, and many rows are duplicates. File
timestamps include ties and fall on week, month and quarter boundaries.
"""

import bz2
import gzip
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NEW_YEAR, day, make_line_table

_TICK = timedelta(microseconds=1)
_TIMES = [
    day(n) + i * _TICK for n in (0, 7, 14, 91, 182, 274) for i in (-1, 0, 0, 1)
] + [day(300)]
_MALFORMED_LINES = [None, "", ",", ",,,", " ", "   ", "\t", "a;b;c", '"1,2",3', "\\"]
_MALFORMED_LINES += ["\u2028", "key,name,mark"]
_KEYS = [f"{n:03d}" for n in range(1, 25)]
_KEYS += ["", "7", " 007", "007 ", "００８", "0", "\U0001f600", "\uffee"]
_NAMES = [
    "Ann",
    "Bo",
    "Bo ",
    "Cy\tDee",
    "",
    " ",
    "\u3000\x1f",
    "\u00a0",
    "\u2007",
    '"Eve"',
    "\x85",
]
_WORDS = (
    ["the"] * 20
    + [f"w{n}" for n in range(150)]
    + ["", "", "The", "a\tb", "end.", "a,b", "\t"]
)
_WORDS += ["é", "e\u0301", "ΟΔΟΣ", "İ", "x\u00a0y", "\u2028"]
_WORDS += ["\U0001f600", "\uffee", "\ufeffz", "n\0l"]
_MARKS = [str(n) for n in range(0, 101, 7)]
_MARKS += ["007", "999", "1000", "-1", "46.5", "", "５", "5\u2028"]
_DATES = [
    "2024-01-01",
    "2024-01-07",
    "2024-02-29",
    "2024-06-24",
    "2024-12-31",
    "1500-03-01",
]
_DATES += ["2023-02-29", "0000-01-01", "2024-1-1", "2024-01-01 ", ""]
_NUMBERS = [
    str(n) for n in (-34, -33, -11, -10, -1, 0, 33, 34, 67, 68, 99, 100, 101, 2**53 + 1)
]
_NUMBERS += [
    str(2**63 - 1),
    str(-(2**63)),
    str(2**63),
    "+7",
    "-0",
    "0" * 30 + "8",
    "+",
    "1e3",
]
_NUMBERS += [" 7", "7 ", "7.0", "７", "", "7\u2028"]
_DOCUMENTS = [None, "", "a b\r\n\rc  d \n", "\n\n", "a\u2028b\x85c", " "]


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    """Generate every input table used by the queries, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(hot_value: str, values: list[str]) -> str:
        return hot_value if rng.random() < 1 / 3 else choice(values)

    def generate_rows(n_rows: int, paths: list[str], make_line) -> list[tuple]:
        file_times = {path: choice(_TIMES) for path in paths}
        files = [skewed_choice(paths[0], paths) for _ in range(n_rows)]
        lines = [
            choice(_MALFORMED_LINES) if rng.random() < 0.1 else make_line()
            for _ in files
        ]
        ids = rng.sample(range(-50, 10 * n_rows), n_rows)
        return [
            (i, path, file_times[path], line)
            for i, path, line in zip(ids, files, lines)
        ]

    def make_student_line() -> str:
        fields = [
            skewed_choice("999", _KEYS),
            choice(_NAMES),
            choice(["c1", "c2", ""]),
            choice(_KEYS + [""] * 90),
        ]
        return choice(["", "", "", ","]) + ",".join(fields[: rng.randint(1, 4)])

    def make_record_line() -> str:
        subject = skewed_choice("art", ["math", "Math", "law", "é", " ", ""])
        fields = [
            skewed_choice("999", [*_KEYS, "9", "0010"]),
            subject,
            choice(_MARKS),
            choice(_DATES),
            "x\t,y",
        ]
        return ",".join(fields[: choice([1, 2, 3, 4, 4, 4, 5])]) + choice(
            ["", "", ",,"]
        )

    def make_score_line() -> str:
        label = skewed_choice("999", [*_KEYS, "\ufeff", *(f"l{n}" for n in range(300))])
        return f"{label},{skewed_choice('50', _NUMBERS)}" + choice(
            ["", "", "", ",", ",,", ",x"]
        )

    def make_text_line() -> str:
        return " ".join(rng.choices(_WORDS, k=rng.randint(1, 12)))

    def make_paths(pattern: str) -> list[str]:
        return [pattern.format(n) for n in range(8)]

    text_paths = [*make_paths("in/a/{}.txt"), *make_paths("in/b c/{}"), "top.txt"]
    score_paths = [*make_paths("in/score/{}"), "in/\uffee", "in/\U0001f600"]
    students = generate_rows(
        150, [*make_paths("in/student/{}"), "in/_old/STU 1:+%41.gz"], make_student_line
    )
    records = generate_rows(
        500,
        [*make_paths("in/record/{}"), *make_paths("in/record/studio-{}")],
        make_record_line,
    )
    records += rng.sample(records, 30)
    records += [(-99, "in/record/late", day(30), "999,art,50,2024-01-01")] * 200
    rng.shuffle(records)
    lookup = ["\ufeff001,Marked"] + [
        choice([make_student_line(), make_student_line(), choice(_MALFORMED_LINES)])
        for _ in range(120)
    ]
    return {
        "text_lines": make_line_table(generate_rows(300, text_paths, make_text_line)),
        "student_lines": make_line_table(students),
        "record_lines": make_line_table(records),
        "score_lines": make_line_table(
            generate_rows(500, score_paths, make_score_line)
        ),
        "lookup_lines": pa.table(
            {"line_no": rng.sample(range(500), len(lookup)), "line": lookup}
        ),
        "raw_files": _make_raw_files_table(),
        "documents": pa.table({"doc_id": range(len(_DOCUMENTS)), "text": _DOCUMENTS}),
        "orders": pa.table(
            {
                "o_orderkey": [1, 2, 3],
                "o_custkey": [None, -5, 2**62],
                "o_orderstatus": ["O", None, '"'],
                "o_orderpriority": [None, "a,b", " \t"],
            }
        ),
    }


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as a Parquet file and return the output directory."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_raw_files_table() -> pa.Table:
    mixed_content = b"\xef\xbb\xbfa\r\nb\rc\n\n\xff\xe2\x82d\xe2\x80\xa8e"
    files = {
        "drop/text/mixed": mixed_content,
        "drop/text/mixed.gz": gzip.compress(mixed_content),
        "drop/text/mixed.bz2": bz2.compress(mixed_content),
        "drop/text/none.bz2": bz2.compress(b""),
        "drop/text/empty.txt": b"",
        "drop/text/a+b %41 é#?.txt": b"x\n",
        "drop/text/a 10:30 %3A.txt": b"y\n",
        "drop/text/_hidden": b"no\n",
        "drop/text/.hidden": b"no\n",
        "drop/text/_a=b": b"no\n",
        "drop/text/old/deep.txt": b"no\n",
        "drop/text/year=2024/deep.txt": b"no\n",
        "drop/student/list": b"1,Ann\n",
        "drop/student/old/year=2023/list.bz2": b"neither read nor checked\n",
        "drop/record/studio-1": b"1,art,5\n",
        "drop/record/[1].gz": gzip.compress(b"2,art,6\n2,art,6\n"),
        "drop/record/_draft.gz": gzip.compress(b"no\n"),
        "drop/case study/STU": b"3,law,7\r",
    }
    file_times = pa.array([NEW_YEAR] * len(files), pa.timestamp("us", "UTC"))
    paths, contents = zip(*files.items())
    return pa.table(
        {"file_path": paths, "file_time": file_times, "file_bytes": contents}
    )
