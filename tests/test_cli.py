"""Tests for CLI commands and exit codes."""

import json
import re
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linemill.cli import main
from linemill.plans.incremental import WordTotals
from linemill.plans.record_table import RecordTable
from linemill.streaming.joins import PairedStreams, ReloadingEnrichedRecords
from linemill.streaming.totals import RunningWordCounts
from tests.examples import (
    EXPECTED_COUNTS,
    EXPECTED_DESCENDING,
    EXPECTED_ENRICHED,
    INPUTS,
    EXPECTED_PAIRS,
    write_inputs,
)
from tests.support import (
    NEW_YEAR,
    make_line_table,
    collect_sorted_rows,
    read_output_lines,
    write_text,
)


@pytest.fixture
def root(tmp_path):
    """Write the example inputs as text files and as line tables under `tables/`; return the root."""
    for name, lines in INPUTS.items():
        (tmp_path / "tables" / name).mkdir(parents=True)
        table = make_line_table(
            (n, name, NEW_YEAR, line) for n, line in enumerate(lines)
        )
        pq.write_table(table, tmp_path / "tables" / name / "lines.parquet")
    return write_inputs(tmp_path)


@pytest.fixture
def linemill(spark, root):
    """Provide a CLI runner that expands `@` to the root directory and returns the exit code."""
    return lambda command: main(
        [arg.replace("@", str(root)) for arg in command.split()]
    )


@pytest.mark.parametrize(
    "command, expected",
    [
        ("word-count @/text @/out --in-order", EXPECTED_COUNTS),
        ("join-two-inputs @/student @/record @/out --in-order", EXPECTED_PAIRS),
        (
            "join-by-path-tag student,record @/out --root @ --marker dent --in-order",
            EXPECTED_PAIRS,
        ),
        (
            "join-broadcast-lookup @/lookup/lines @/remote @/out --in-order",
            EXPECTED_ENRICHED,
        ),
        ("sort-global-desc @/score @/out", EXPECTED_DESCENDING),
        (
            "sort-within-ranges @/score @/out --n-ranges 2 --maximum 600",
            EXPECTED_DESCENDING,
        ),
        ("sort-total-ranges @/score @/out --n-parts 2", EXPECTED_DESCENDING),
        ("sort-by-text-key @/student @/out", sorted(INPUTS["student"])),
    ],
)
def test_text_jobs(linemill, root, command, expected):
    assert linemill(command) == 0
    assert read_output_lines(root / "out") == expected


@pytest.mark.parametrize(
    "command",
    [
        "",
        "word-count in",
        "join-two-inputs left right",
        "join-by-path-tag in",
        "join-broadcast-lookup in out",
        "sort-global-desc in",
        "sort-within-ranges in",
        "sort-within-ranges in out --n-ranges 0",
        "run-all in out --job nope",
        "query nope tables",
        "--conf nonsense word-count in out",
    ],
)
def test_usage_error_exits_with_code_2(command):
    with pytest.raises(SystemExit) as exc_info:
        main(command.split())
    assert exc_info.value.code == 2


def test_package_runs_as_module():
    command = [sys.executable, "-m", "linemill", "word-count"]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, text=True
    )
    assert result.returncode == 2 and "usage: linemill word-count" in result.stderr


def test_failed_run_exits_with_code_1_and_prints_error(linemill, root, capsys):
    write_text(root / "score" / "bad", ["label,points"])
    assert linemill("sort-global-desc @/score @/out") == 1
    assert "bad_number: 'label,points'" in capsys.readouterr().err
    assert linemill("sort-global-desc @/score @/out --rejects @/rejects") == 0


def test_run_all_reports_status_per_job(linemill, capsys):
    assert (
        linemill(
            "run-all @ @/out --job word_count --job sort_global_desc --scores gone"
        )
        == 1
    )
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(report["job"], report["status"]) for report in reports] == [
        ("word_count", "succeeded"),
        ("sort_global_desc", "failed"),
    ]


def test_lists_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert re.search(r"\ntop_scores +List the hundred highest", capsys.readouterr().out)


def test_query_prints_result_or_writes_parquet(spark, linemill, root, supplied, capsys):
    assert linemill(f"query top_scores {supplied}") == 0
    assert "|pos|" in capsys.readouterr().out
    assert linemill(f"query top_scores {supplied} --output @/out") == 0
    assert spark.read.parquet(f"{root}/out").count() == 100


def test_query_keep_option_retains_files(linemill, root, supplied):
    assert linemill(f"query sink_key_value {supplied} --keep @/kept") == 0
    assert len(read_output_lines(root / "kept" / "sink_key_value")) > 0
    assert linemill("query sink_key_value @/tables --keep @") == 1


def test_merge_and_load_commands_are_idempotent(spark, linemill, root, capsys):
    for _ in range(2):
        assert linemill("merge word-totals january @/tables/text @/totals") == 0
        assert linemill("load-records @/tables/record @/typed") == 0
    assert capsys.readouterr().out.splitlines() == [
        "january: applied",
        "january: applied before",
    ]
    assert ("a", 3) in collect_sorted_rows(
        WordTotals(spark, f"{root}/totals").read().select("word", "cnt")
    )
    assert RecordTable(spark, f"{root}/typed").outcomes().count() == len(
        INPUTS["record"]
    )


def test_stream_commands_process_available_data(spark, linemill, root):
    assert linemill("stream word-counts @/tables/text @/counts") == 0
    assert linemill("stream-enrich @/lookup @/tables/remote @/named") == 0
    assert linemill("stream-pairs @/tables/student @/tables/record @/pairs") == 0
    enriched = ReloadingEnrichedRecords(spark, f"{root}/named", f"{root}/lookup")
    assert RunningWordCounts(spark, f"{root}/counts").read().count() == len(
        EXPECTED_COUNTS
    )
    assert enriched.read().count() == len(EXPECTED_ENRICHED)
    assert PairedStreams(spark, f"{root}/pairs").read().count() == len(EXPECTED_PAIRS)
