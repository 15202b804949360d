"""Tests that batched jobs share input scans and produce the same output as standalone runs."""

import pytest
from pyspark.sql import Observation

from linemill.functions.numbers import ValueRanges
from linemill.plans import batch, text_jobs
from linemill.plans.batch import BatchInputs, run_batch
from linemill.plans.sorted_output import write_ranges
from linemill.session import SAMPLE_FRACTION_SETTING, settings
from linemill.sources.text import read_lines
from tests.examples import INPUTS, write_inputs
from tests.support import (
    LARGE_INPUT_CONF,
    counting_text_reads,
    collect_sorted_rows,
    read_output_lines,
    write_text,
)

# Synthetic data: empty, duplicate and malformed lines, plus file names that suggest the wrong join side.
EDGE_CASE_FILES = {
    "text/a": ["\ufeff\ufeffa a", "", "  ", "a a"],
    "roster/student": ["1,Ann", "1,Ann", "", ",,"],
    "roster/late": ["2,Bo", ","],
    "record/a": ["1,math,90", "1,math,90", "1,art", "1,art", "9,art", "", ",,"],
    "record/study": ["2,art,75"],
    "lookup/a": ["1,Ann", "2, "],
    "score/a": ["a,1", "a,1", "b,-34", "c,x", "c,x", "d,100", "", "e,1,2"],
}


def test_batch_validates_each_input_once_without_rereading_output(spark, tmp_path):
    root = write_inputs(tmp_path / "in")
    with counting_text_reads(batch, text_jobs) as n_read:
        reports = run_batch(spark, BatchInputs(str(root)), f"{tmp_path}/out")
    assert {report.status for report in reports} == {"succeeded"}
    # One shared scan, one per job, and one per sort for its range bounds. Excludes the path-tag join.
    expected_scans = {"text": 2, "student": 2, "record": 3, "score": 5}
    assert dict(n_read) == {
        name: n * len(INPUTS[name]) for name, n in expected_scans.items()
    }


@pytest.mark.parametrize("session", [{SAMPLE_FRACTION_SETTING: "0"}, LARGE_INPUT_CONF])
def test_tracks_rejects_and_line_counts_per_job(spark, tmp_path, session):
    for path, lines in EDGE_CASE_FILES.items():
        write_text(tmp_path / path, lines)
    with settings(spark, session):
        reports = run_batch(
            spark, BatchInputs(str(tmp_path), students="roster"), f"{tmp_path}/out"
        )
    assert [report.lines_in for report in reports] == [4, 14, 14, 8, 8, 8]
    for report in reports:
        output_df = read_lines(spark, f"{tmp_path}/out/{report.job}", recursive=True)
        assert report.lines_out == output_df.count() > 0

    keyless_lines = [("record/a", ",,"), ("roster/late", ","), ("roster/student", ",,")]
    bad_numbers = [("score/a", "c,x", "bad_number")] * 2
    expected = {
        "join_two_inputs": [(*line, "no_fields") for line in keyless_lines],
        "join_by_path_tag": [(*line, "no_fields") for line in keyless_lines],
        "join_broadcast_lookup": [
            ("record/a", "", "no_fields"),
            ("record/a", ",,", "no_fields"),
            *[("record/a", "1,art", "too_short")] * 2,
        ],
        "sort_global_desc": bad_numbers,
        "sort_within_ranges": [("score/a", "b,-34", "illegal_range"), *bad_numbers],
    }
    for job, rejects in expected.items():
        assert (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/rejects/{job}"))
            == rejects
        )


def test_batch_reports_zero_lines_for_empty_output(spark, tmp_path):
    # Inputs are chosen so that no job produces output.
    inputs = {
        "text": "  ",
        "student": "1",
        "record": "2,a,3",
        "lookup": "3,Cy",
        "score": "a,x",
    }
    for name, line in inputs.items():
        write_text(tmp_path / name / "a", [line])
    reports = run_batch(spark, BatchInputs(str(tmp_path)), f"{tmp_path}/out")
    assert [report.lines_in for report in reports] == [1, 2, 2, 1, 1, 1]
    assert [report.lines_out for report in reports] == [0] * 6


@pytest.mark.parametrize("ranges", [ValueRanges(1), ValueRanges(2, maximum=10**5)])
def test_observed_range_output_stays_sorted_when_sort_spills(spark, tmp_path, ranges):
    scores_df = spark.range(100_000).selectExpr("string(id) AS line", "id AS k")
    observation = Observation()
    write_ranges(scores_df, str(tmp_path), ranges, written=observation)
    assert observation.get["n_lines"] == 100_000
    expected = sorted(
        range(100_000), key=lambda k: (min(k // ranges.width, ranges.count - 1), -k)
    )
    assert list(map(int, read_output_lines(tmp_path))) == expected
