"""Tests for comparing two folders of text files."""

import gzip

import pytest

from linemill.cli import main
from linemill.plans import text_jobs
from linemill.plans.comparison import compare_outputs
from linemill.queries import jobs
from linemill.session import clone_session, settings
from linemill.sources import text
from linemill.sources.scratch import KEPT_FOLDER_SETTING
from tests.support import (
    assert_matches_sql,
    counting_text_reads,
    make_lines_df,
    collect_sorted_rows,
    fetch_sql_rows,
    stop_at,
    write_text,
)


def compare(root, *folders):
    return main(["compare", *(str(root / folder) for folder in folders)])


def test_compare_ignores_line_order_and_file_layout(spark, tmp_path):
    write_text(tmp_path / "a" / "all", ["x", "", "y", "x"])
    write_text(tmp_path / "b" / "bucket=0" / "one", ["y", "x"])
    write_text(tmp_path / "b" / "two", ["x", ""])
    assert compare(tmp_path, "a", "b", "report") == 0
    assert (tmp_path / "report" / "_OUTCOME").read_text() == "equal\n"
    assert spark.read.parquet(f"{tmp_path}/report").isEmpty()


def test_compare_is_sensitive_to_duplicates_case_whitespace_and_unicode_form(
    spark, tmp_path
):
    write_text(tmp_path / "a" / "lines", ["same", "x", "x", "y", "\u00e9"])
    write_text(tmp_path / "b" / "lines", ["same", "x", "Y", "y ", "e\u0301"])
    assert compare(tmp_path, "a", "b", "report") == 3
    assert (tmp_path / "report" / "_OUTCOME").read_text() == "different\n"
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == sorted(
        [
            ("x", 2, 1),
            ("y", 1, 0),
            ("Y", 0, 1),
            ("y ", 0, 1),
            ("\u00e9", 1, 0),
            ("e\u0301", 0, 1),
        ]
    )


def test_compare_fails_on_missing_input_or_report_path_inside_input(spark, tmp_path):
    write_text(tmp_path / "a" / "lines", ["x"])
    assert compare(tmp_path, "a", "absent", "report") == 1
    assert compare(tmp_path, "a", "a", "a/report") == 1
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["a", "lines"]


def test_compare_job_outputs_writes_all_join_pairs_compressed(
    spark, supplied, tmp_path
):
    with settings(spark, {KEPT_FOLDER_SETTING: str(tmp_path)}):
        diff_df = jobs.compare_job_outputs(spark, supplied)
    assert_matches_sql(diff_df, supplied, jobs.COMPARE_JOB_OUTPUTS_SQL)
    for name, sql in (
        ("first", jobs.JOIN_TWO_INPUTS_SQL),
        ("second", jobs.JOIN_BY_PATH_TAG_SQL),
    ):
        compressed = b"".join(
            file.read_bytes() for file in tmp_path.glob(f"*_{name}/lines/part-*")
        )
        pairs = sorted(
            f"{left}\t{right}" for _, left, right in fetch_sql_rows(supplied, sql)
        )
        assert len(compressed) < sum(map(len, pairs)) / 3
        assert sorted(gzip.decompress(compressed).decode().split("\n")[:-1]) == pairs


def test_compare_job_outputs_shares_first_scan_between_joins(spark, awkward):
    with counting_text_reads(jobs, text_jobs, text) as read_counts:
        diff_df = jobs.compare_job_outputs(spark, awkward)
    assert_matches_sql(diff_df, awkward, jobs.COMPARE_JOB_OUTPUTS_SQL)
    line_count_sql = (
        "SELECT count(line) FROM (FROM student_lines UNION ALL FROM record_lines)"
    )
    [(n_lines,)] = fetch_sql_rows(awkward, line_count_sql)
    assert read_counts["roster"] + read_counts["record"] == 2 * n_lines
    # One scan per join side: counting reads prevents the other side's files from being pruned.
    assert read_counts["roster,record"] == 2 * n_lines


@pytest.mark.parametrize(
    "first, second, expected",
    [([], [], 0), (["x"], ["x"], 0), (["x", "x", ""], ["x"], 2)],
)
def test_differences_are_counted_during_write(spark, tmp_path, first, second, expected):
    folders = write_text(tmp_path / "a", first), write_text(tmp_path / "b", second)
    with stop_at(type(spark.range(0)), "count"):
        comparison = compare_outputs(spark, *folders, f"{tmp_path}/report")
    assert comparison.n_differences == comparison.differences.count() == expected


def test_gzip_output_matches_plain_text_with_bom_at_file_start(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text, "_LINES_PER_GZIP_FILE", 2)
    lines_df = make_lines_df(
        spark, ["\ufeffa", None, "\ufeffb", "\ufeffc", "", "d"]
    ).coalesce(1)
    text.write_lines(lines_df, f"{tmp_path}/a")
    text.write_lines(lines_df, f"{tmp_path}/b", compress=True)
    assert len(list(tmp_path.glob("b/part-*.gz"))) == 3
    assert compare(tmp_path, "a", "b", "report") == 0


def test_clone_session_inherits_config_without_modifying_parent(spark):
    with settings(spark, {"kept": "1", "changed": "1"}):
        session = clone_session(spark, {"changed": "2"})
        assert [session.conf.get(name) for name in ("kept", "changed")] == ["1", "2"]
        assert spark.conf.get("changed") == "1"
