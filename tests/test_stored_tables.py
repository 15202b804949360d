"""Tests for stored tables: idempotency, out-of-order batches and crash recovery.

All names and marks are synthetic.
"""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linemill.errors import NoSharedFolderError, OutputOverlapError, TableStateError
from linemill.functions.times import utc_month
from linemill.plans.incremental import (
    CurrentRoster,
    LatestMarks,
    ScoreRanking,
    WordTotals,
)
from linemill.plans.record_table import RecordTable
from linemill.queries import incremental as statements
from linemill.sources import filesystem, scratch
from linemill.sources.merged_table import MergedTable, MergeRule
from linemill.sources.tables import LINE_SCHEMA, read_table, overwrite_table
from linemill.sources.weekly_table import WeeklyTable, get_weekly_spans
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    day,
    make_line_table,
    make_lines_df,
    get_physical_plan,
    collect_sorted_rows,
    stop_at,
    read_output_lines,
)


@pytest.fixture
def open_counts(spark, tmp_path):
    """Return a factory that reopens the same table of sums, simulating a new run."""
    rule = MergeRule("id bigint, n bigint", ["id"], {"n": F.sum("n")})
    return lambda: MergedTable(spark, str(tmp_path), rule)


def create_unit_counts_df(spark, n_keys: int):
    return spark.range(0, n_keys, 1, 1).withColumn("n", F.lit(1))


def test_compaction_preserves_sums_and_limits_layer_count(spark, open_counts, tmp_path):
    table = open_counts()
    assert collect_sorted_rows(table.read()) == []
    for n in range(1, 19):
        assert table.merge(f"2024/{n}.a:b", create_unit_counts_df(spark, n))
        assert collect_sorted_rows(table.read()) == [(key, n - key) for key in range(n)]
    assert len(list((tmp_path / "layers").iterdir())) == 3
    assert not open_counts().merge("2024/7.a:b", create_unit_counts_df(spark, 7))


def test_unused_layers_from_other_runs_are_listed_but_not_deleted(
    spark, open_counts, tmp_path
):
    for n in range(5):
        open_counts().merge(str(n), create_unit_counts_df(spark, 1))
    layers = sorted((tmp_path / "layers").iterdir())
    assert len(layers) == 5
    assert [Path(layer) for layer in open_counts().unused_paths()] == layers[:3]


def test_crash_before_commit_leaves_table_unchanged(spark, open_counts):
    table = open_counts()
    for n in range(3):
        table.merge(str(n), create_unit_counts_df(spark, 1))
    with stop_at(filesystem, "mark_finished"), pytest.raises(SimulatedCrash):
        table.merge("3", create_unit_counts_df(spark, 1))
    assert collect_sorted_rows(open_counts().read()) == [(0, 3)]
    assert open_counts().merge("3", create_unit_counts_df(spark, 1))
    assert collect_sorted_rows(open_counts().read()) == [(0, 4)]


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, open_counts):
    stale_writer = open_counts()
    open_counts().merge("first", create_unit_counts_df(spark, 1))
    with pytest.raises(TableStateError, match="another job"):
        stale_writer.merge("second", create_unit_counts_df(spark, 2))
    assert collect_sorted_rows(open_counts().read()) == [(0, 1)]


def test_merge_numbered_is_idempotent_and_rejects_gaps(spark, open_counts):
    for batch_id in (0, 1, 1, 0):
        open_counts().merge_numbered(batch_id, create_unit_counts_df(spark, 1))
    with pytest.raises(TableStateError, match="lacks the batches before number 3"):
        open_counts().merge_numbered(3, create_unit_counts_df(spark, 1))
    assert collect_sorted_rows(open_counts().read()) == [(0, 2)]


@pytest.mark.parametrize(
    "kind, source, sql",
    [
        (WordTotals, "text_lines", statements.WORD_COUNT_MERGE_SQL),
        (CurrentRoster, "student_lines", statements.ROSTER_UPSERT_SQL),
        (LatestMarks, "record_lines", statements.LATEST_MARKS_UPSERT_SQL),
    ],
    ids=["words", "roster", "marks"],
)
def test_merge_is_idempotent_and_order_independent(
    spark, awkward, tmp_path, kind, source, sql
):
    lines_df = read_table(spark, awkward, source)
    for n in (2, 0, 2, 1, 0):
        kind(spark, str(tmp_path)).merge(
            str(n), lines_df.where(F.pmod("line_id", F.lit(3)) == n)
        )
    assert_matches_sql(kind(spark, str(tmp_path)).read(), awkward, sql)


def test_restart_merges_only_remaining_months(spark, awkward, tmp_path):
    def merge_months() -> list[str]:
        lines_df = read_table(spark, awkward, "text_lines")
        return WordTotals(spark, str(tmp_path)).merge_all(
            utc_month("file_time"), lines_df
        )

    with stop_at(filesystem, "mark_finished", call=3), pytest.raises(SimulatedCrash):
        merge_months()
    assert WordTotals(spark, str(tmp_path)).read().count() > 0
    assert min(merge_months()) > "2024-01-01"
    assert merge_months() == []
    totals_df = WordTotals(spark, str(tmp_path)).read()
    assert_matches_sql(totals_df, awkward, statements.WORD_COUNT_MERGE_SQL)


def test_merge_rejects_late_rows_for_committed_batch(spark, tmp_path):
    totals = WordTotals(spark, str(tmp_path))
    month = utc_month("file_time")
    [batch_name] = totals.merge_all(month, make_lines_df(spark, ["early"]))
    updated_df = make_lines_df(spark, ["early", "late"])
    with pytest.raises(TableStateError, match="a batch of their own"):
        totals.merge_all(month, updated_df)
    with pytest.raises(TableStateError, match="a batch of their own"):
        WordTotals(spark, str(tmp_path)).merge(batch_name, updated_df)
    assert totals.merge("late", updated_df.where("line = 'late'"))
    assert collect_sorted_rows(totals.read().select("word", "cnt")) == [
        ("early", 1),
        ("late", 1),
    ]


def test_attempts_are_deduplicated_across_batches_after_crash(spark, tmp_path):
    lines_df = make_lines_df(spark, [f"1,art,{n}0,2024-01-0{n}" for n in (1, 2, 3)])
    marks = LatestMarks(spark, str(tmp_path))
    marks.merge("a", lines_df.where("line_id < 1"))
    with stop_at(filesystem, "mark_finished"), pytest.raises(SimulatedCrash):
        marks.merge("b", lines_df.where("line_id < 2"))
    marks.merge("c", lines_df)
    marks.merge("b", lines_df.where("line_id < 2"))
    assert collect_sorted_rows(marks.read()) == [("1", "art", 30, day(2).date(), 3)]


def test_compaction_limits_file_count_per_weekly_partition(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path), LINE_SCHEMA)
    for n in range(22):
        batch_df = spark.createDataFrame(
            make_line_table((n, "f", day(d + n / 10), "") for d in (0, 7))
        )
        table.put_batch(batch_df, get_weekly_spans(batch_df), n)
        assert len(list(tmp_path.rglob("week=2024-01-01/part-*"))) <= 7
    table.put_batch(batch_df, get_weekly_spans(batch_df), n)
    assert collect_sorted_rows(table.read().groupBy("line_id").count()) == [
        (n, 2) for n in range(22)
    ]
    assert table.unused_paths() == []

    pruned_df = table.read(get_weekly_spans(batch_df.limit(1)))
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(batch_df.limit(1))
    assert "GreaterThanOrEqual(file_time" in get_physical_plan(pruned_df)
    assert all("week=2024-01-01" in file for file in pruned_df.inputFiles())


def test_compaction_does_not_rewrite_large_files(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path), "file_time timestamp, line string")

    def write_batch_and_list_files(batch_id: int, n_rows: int) -> set[str]:
        line_col = F.sha2(F.col("id").cast("string"), 256).alias("line")
        batch_df = spark.range(n_rows).select(
            F.lit(day(1)).alias("file_time"), line_col
        )
        table.put_batch(batch_df, get_weekly_spans(batch_df), batch_id)
        return set(table.read().inputFiles())

    large_files = write_batch_and_list_files(0, 50_000)
    for batch_id in range(1, 5):
        current_files = write_batch_and_list_files(batch_id, 1)
    assert large_files < current_files and len(current_files - large_files) == 1
    assert table.read().count() == 50_004


def test_only_newer_record_restores_deleted_student(spark, tmp_path):
    roster = CurrentRoster(spark, str(tmp_path))

    def upsert_and_read_names(version: int, line: str) -> list[tuple]:
        batch_df = spark.createDataFrame(
            make_line_table([(version, "f", day(version), line)])
        )
        roster.merge(str(version), batch_df)
        return collect_sorted_rows(roster.read().select("name"))

    assert upsert_and_read_names(1, "7,Ann") == [("Ann",)]
    assert upsert_and_read_names(3, "7, ") == []
    assert upsert_and_read_names(2, "7,Anne") == []
    assert upsert_and_read_names(4, "7,Anna") == [("Anna",)]


def test_ranking_recovers_from_crash_between_merge_and_rank(spark, tmp_path):
    first_df = make_lines_df(spark, ["a,5", "b,3", "c,3"])
    second_df = make_lines_df(spark, ["c,9", "d,4"])
    ScoreRanking(spark, str(tmp_path)).merge("first", first_df)
    with stop_at(filesystem, "mark_finished", call=2), pytest.raises(SimulatedCrash):
        ScoreRanking(spark, str(tmp_path)).merge("second", second_df)

    ranking = ScoreRanking(spark, str(tmp_path))
    assert collect_sorted_rows(ranking.read()) == [
        ("a", 5, 1, None),
        ("b", 3, 2, None),
        ("c", 3, 2, None),
    ]
    for _ in range(2):
        assert not ranking.merge("second", second_df)
        expected = [("a", 5, 2, 1), ("b", 3, 4, 2), ("c", 9, 1, 2), ("d", 4, 3, None)]
        assert collect_sorted_rows(ranking.read()) == expected
    assert ranking.unused_paths() == []
    ranking.publish(f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["c,9", "a,5", "d,4", "b,3"]


def test_rerun_completes_interrupted_load_without_duplicates(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward, "record_lines")
    table = RecordTable(spark, str(tmp_path))
    table.load(lines_df.where(F.col("file_path").contains("studio")))
    with stop_at(WeeklyTable, "put_batch", call=2), pytest.raises(SimulatedCrash):
        table.load(lines_df)
    assert table.outcomes().count() > 0
    table.load(lines_df)
    assert_matches_sql(table.outcomes(), awkward, statements.LOAD_RECORD_TABLE_SQL)


def test_uncommitted_files_from_killed_writer_are_not_published(spark, tmp_path):
    lines_df = make_lines_df(spark, ["1,art,50"])
    RecordTable(spark, f"{tmp_path}/killed").load(lines_df)
    orphaned_task_dir = (
        tmp_path / "table/records/_temporary/0/task_202401010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "killed" / "records", orphaned_task_dir)

    table = RecordTable(spark, f"{tmp_path}/table")
    table.load(lines_df)
    assert table.outcomes().count() == 1


def test_overwrite_table_rejects_own_source_path(spark, tmp_path):
    stored_df = overwrite_table(create_unit_counts_df(spark, 2), str(tmp_path))
    with pytest.raises(OutputOverlapError):
        overwrite_table(stored_df.where("id > 0"), str(tmp_path))
    assert collect_sorted_rows(stored_df) == [(0, 1), (1, 1)]


def test_scratch_data_and_checkpoints_use_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert scratch.new_scratch_path(spark, "work").startswith(f"file:{shared_dir}/")
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert spark.sparkContext.getCheckpointDir().startswith(f"file:{shared_dir}/")


def test_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.linemill.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_scratch_root(spark).startswith("file:/")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(NoSharedFolderError):
        scratch.get_scratch_root(spark)
