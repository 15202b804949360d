"""Tests for streaming jobs: crash recovery, replayed batches and late-arriving files.

All names and marks are synthetic.
"""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linemill.errors import MissingInputError
from linemill.formats import get_latest_nonblank_names
from linemill.operators import joins as join_operators
from linemill.operators.joins import Lookup, salted_join
from linemill.queries import streams as statements
from linemill.session import BROADCAST_LIMIT_SETTING, settings
from linemill.sources import filesystem
from linemill.sources.scratch import KEPT_FOLDER_SETTING
from linemill.sources.tables import read_table, get_table_path
from linemill.streaming import intake, joins, totals
from linemill.streaming.feeds import read_feed, replay_table
from tests.support import (
    assert_matches_sql,
    day,
    make_line_table,
    collect_sorted_rows,
    stop_at,
    write_text,
)

JOBS = {
    totals.RunningWordCounts: (statements.STREAM_WORD_COUNT_SQL, "text_lines"),
    totals.WeeklyWordCounts: (statements.STREAM_WORD_WINDOWS_SQL, "text_lines"),
    totals.LatestNames: (statements.STREAM_LOOKUP_LAST_WINS_SQL, "student_lines"),
    totals.DailyMarks: (statements.STREAM_DAILY_MARKS_SQL, "record_lines"),
    totals.LiveLeaderboard: (statements.STREAM_TOP_SCORES_SQL, "score_lines"),
    intake.RoutedScores: (statements.STREAM_RANGE_ROUTING_SQL, "score_lines"),
    intake.FirstDeliveries: (statements.STREAM_DEDUPE_RECORDS_SQL, "record_lines"),
    joins.EnrichedRecords: (statements.STREAM_LOOKUP_JOIN_SQL, "record_lines"),
    joins.PairedStreams: (
        statements.STREAM_TWO_INPUT_JOIN_SQL,
        "student_lines",
        "record_lines",
    ),
}


def write_input_file(input_dir: Path, table: pa.Table) -> Path:
    """Atomically add a Parquet file to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / ".draft")
    return (input_dir / ".draft").rename(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )


def write_input_lines(input_dir: Path, *lines: str | None, on_day: float = 0) -> Path:
    return write_input_file(
        input_dir,
        make_line_table((n, "f", day(on_day), line) for n, line in enumerate(lines)),
    )


@pytest.mark.parametrize("kind", JOBS)
def test_restart_does_not_lose_or_duplicate_rows(spark, awkward, tmp_path, kind):
    sql, *sources = JOBS[kind]

    def process_slice(row_slice: slice):
        for name in sources:
            write_input_file(
                tmp_path / name, pq.read_table(get_table_path(awkward, name))[row_slice]
            )
        names_df = get_latest_nonblank_names(
            read_table(spark, awkward, "lookup_lines"), ["line_no"]
        )
        extra_args = [Lookup(names_df, "key")] if kind is joins.EnrichedRecords else []
        job = kind(spark, f"{tmp_path}/job", *extra_args)
        return job.catch_up(
            *(read_feed(spark, f"{tmp_path}/{name}") for name in sources)
        )

    process_slice(slice(0, None, 3))
    process_slice(slice(1, None, 3))
    # Simulate a crash after the output was written but before Spark committed the batch.
    for name in ("1", ".1.crc"):
        (tmp_path / "job" / "progress" / "commits" / name).unlink()
    assert_matches_sql(process_slice(slice(2, None, 3)), awkward, sql)


def test_late_records_are_quarantined_exactly_once_after_crash(spark, tmp_path):
    write_input_lines(tmp_path / "in", "1,art,10,2024-01-01", on_day=7.99)
    write_input_lines(tmp_path / "in", "2,art,20,2024-01-01", on_day=8)
    job = totals.DailyMarks(spark, f"{tmp_path}/job")
    stream_df = read_feed(spark, f"{tmp_path}/in")
    with stop_at(filesystem, "mark_finished"), pytest.raises(StreamingQueryException):
        job.catch_up(stream_df)
    assert collect_sorted_rows(job.read()) == []
    assert collect_sorted_rows(job.catch_up(stream_df)) == [
        (day(0).date(), "art", 1, 10.0, 1)
    ]
    assert collect_sorted_rows(job.late_records().select("line")) == [
        ("2,art,20,2024-01-01",)
    ]


def test_late_file_with_old_mtime_updates_weekly_window(spark, tmp_path):
    write_input_lines(tmp_path / "in", "word", on_day=1)
    job = totals.WeeklyWordCounts(spark, f"{tmp_path}/job")
    job.catch_up(read_feed(spark, f"{tmp_path}/in"))
    late_file = write_input_lines(tmp_path / "in", "word word", on_day=6)
    os.utime(late_file, (day(6).timestamp(),) * 2)
    assert collect_sorted_rows(job.catch_up(read_feed(spark, f"{tmp_path}/in"))) == [
        (day(0).date(), "word", 3)
    ]


def test_leaderboard_is_published_after_each_batch(spark, tmp_path):
    job = totals.LiveLeaderboard(spark, f"{tmp_path}/job", size=2)
    for lines, expected in [
        (["a,5", "b,4", "c,3"], [(1, "a", 5), (2, "b", 4)]),
        (["c,9", "a,1", "c,8"], [(1, "c", 9), (2, "a", 5)]),
    ]:
        write_input_lines(tmp_path / "in", *lines)
        assert (
            collect_sorted_rows(job.catch_up(read_feed(spark, f"{tmp_path}/in")))
            == expected
        )


def test_invalid_scores_are_quarantined(spark, tmp_path):
    write_input_lines(tmp_path / "in", "a,34", "b,x", "c,-34", "dropped", None)
    job = intake.RoutedScores(spark, f"{tmp_path}/job")
    assert collect_sorted_rows(job.catch_up(read_feed(spark, f"{tmp_path}/in"))) == [
        (0, "a,34", 34, 1)
    ]
    rejects = collect_sorted_rows(job.rejects().select("line", "reason"))
    assert rejects == [("b,x", "bad_number"), ("c,-34", "illegal_range")]


def test_running_stream_reloads_updated_lookup(spark, tmp_path):
    input_dir = tmp_path / "in"
    lookup_path = tmp_path / "lookup.txt"
    write_text(lookup_path, ["1,Ann"])
    write_input_lines(input_dir, "1,first,0", "1,short", ",")
    job = joins.ReloadingEnrichedRecords(spark, f"{tmp_path}/job", str(lookup_path))
    query = job.start(read_feed(spark, str(input_dir)), every="50 milliseconds")

    def process_line(line: str) -> None:
        write_input_lines(input_dir, line)
        # Wait twice: the first call may return on a listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        query.processAllAvailable()
        lookup_path.unlink()
        process_line("1,second,0")
        write_text(lookup_path, ["1,Ann", "1,Anna"])
        process_line("1,third,0")
    finally:
        query.stop()
    enriched_rows = collect_sorted_rows(job.read().select("f1", "name"))
    assert enriched_rows == [("first", "Ann"), ("second", "Ann"), ("third", "Anna")]
    rejects = collect_sorted_rows(job.rejects().select("line", "reason"))
    assert rejects == [(",", "no_fields"), ("1,short", "too_short")]


def test_missing_lookup_raises_before_stream_starts(spark, tmp_path):
    with pytest.raises(MissingInputError):
        joins.ReloadingEnrichedRecords(spark, f"{tmp_path}/job", f"{tmp_path}/gone")


def test_replay_table_produces_multiple_micro_batches(spark, awkward, tmp_path):
    stream_df = replay_table(
        spark, get_table_path(awkward, "score_lines"), f"{tmp_path}/feed"
    )
    query = intake.RoutedScores(spark, str(tmp_path)).start(stream_df)
    query.awaitTermination()
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [
        166,
        167,
        167,
    ]


@pytest.mark.parametrize("n_files", [1, 2, 3])
def test_replay_processes_file_added_since_last_run(spark, tmp_path, n_files):
    table_path = tmp_path / "text_lines.parquet"
    for _ in range(n_files):
        write_input_lines(table_path, "old")
    with settings(spark, {KEPT_FOLDER_SETTING: f"{tmp_path}/kept"}):
        statements.stream_word_count(spark, str(tmp_path))
        write_input_lines(table_path, "new")
        counts_df = statements.stream_word_count(spark, str(tmp_path))
    assert collect_sorted_rows(counts_df) == [("new", 1), ("old", n_files)]


def test_unmatched_rows_are_filtered_before_shuffle_join(spark, tmp_path, monkeypatch):
    shuffled_row_counts = []

    def spy_salted_join(left_df, right_df, *args):
        shuffled_row_counts.append(left_df.count() + right_df.count())
        return salted_join(left_df, right_df, *args)

    monkeypatch.setattr(join_operators, "salted_join", spy_salted_join)
    job = joins.PairedStreams(spark, f"{tmp_path}/job")
    write_input_lines(
        tmp_path / "left", *(f"{n},Ann" for n in range(1999, 3000)), on_day=3
    )
    write_input_lines(tmp_path / "right", *(f"{n},art" for n in range(2000)), on_day=10)
    stream_dfs = [read_feed(spark, f"{tmp_path}/{side}") for side in ("left", "right")]
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        job.catch_up(*stream_dfs)
        write_input_lines(tmp_path / "left", "5,Bo", on_day=17)
        write_input_lines(tmp_path / "left", "6,Cy", on_day=17.001)
        joined_rows = collect_sorted_rows(job.catch_up(*stream_dfs))
    assert joined_rows == [
        ("1999", 0, 1999, "1999,Ann", "1999,art"),
        ("5", 0, 5, "5,Bo", "5,art"),
    ]
    assert 0 < sum(shuffled_row_counts) < 100
