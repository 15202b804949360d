"""Tests that a query's output files match the rows it returns."""

from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linemill.queries import (
    all_queries,
    estimates,
    files,
    joins,
    lookups,
    marks,
    parsing,
    get_reference_sql,
    words,
)
from linemill.reports.words import inverted_index
from linemill.session import settings
from linemill.sources.scratch import KEPT_FOLDER_SETTING
from linemill.sources.tables import read_table
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    collect_sorted_rows,
    read_output_lines,
)


@pytest.fixture
def run(spark, supplied, tmp_path):
    """Run a query with many partitions and return its rows and output folder."""

    def run_query(query):
        conf = {
            KEPT_FOLDER_SETTING: str(tmp_path),
            "spark.sql.shuffle.partitions": "12",
        }
        with settings(spark, {**LARGE_INPUT_CONF, **conf}):
            return query(spark, supplied).collect(), tmp_path / query.__name__

    return run_query


def read_parquet_rows(folder) -> list[dict]:
    """Read all rows from a Parquet folder in file name order."""
    parts = sorted(folder.glob("part-*"))
    return [row for part in parts for row in pq.ParquetFile(part).read().to_pylist()]


def test_format_record_writes_lines_and_pairs(run):
    rows, folder = run(files.format_record)
    assert sorted(read_output_lines(folder / "lines")) == sorted(
        row.line for row in rows
    )
    assert sorted(read_output_lines(folder / "pairs")) == sorted(
        row.pair for row in rows
    )


def test_dedupe_record_lines_output_matches_result(run):
    rows, folder = run(parsing.dedupe_record_lines)
    assert sorted(read_output_lines(folder)) == sorted(row.line for row in rows)


def test_lookup_refresh_writes_updated_names(run):
    rows, folder = run(lookups.lookup_refresh)
    assert sorted(read_output_lines(folder)) == sorted(
        f"{row.key},{row.new_name}" for row in rows
    )


def test_sample_join_inputs_writes_both_samples(run):
    rows, folder = run(estimates.sample_join_inputs)
    for tag, side in enumerate(("student", "record"), start=1):
        assert sorted(read_output_lines(folder / side)) == sorted(
            r.line for r in rows if r.tag == tag
        )


def test_full_outer_join_output_is_partitioned_by_side(run):
    result_rows, folder = run(joins.join_full_outer)
    sides = [row.side for row in result_rows]
    for side in ("both", "left", "right"):
        assert len(read_parquet_rows(folder / f"side={side}")) == sides.count(side) > 0


def test_leaderboard_is_written_in_order(run):
    result_rows, folder = run(marks.student_leaderboard)
    rows = sorted(result_rows, key=itemgetter("pos"))
    assert read_output_lines(folder) == [f"{row.key},{row.total}" for row in rows]


def test_secondary_sort_writes_each_key_contiguously(run):
    result_rows, folder = run(marks.records_secondary_sort)
    keys = {row.key for row in result_rows}
    groups = [
        list(rows) for _, rows in groupby(read_parquet_rows(folder), itemgetter("key"))
    ]
    assert len(groups) == len(keys)
    assert all(
        row["pos"] == pos for rows in groups for pos, row in enumerate(rows, start=1)
    )


def test_inverted_index_output_is_sorted_by_word(run):
    result_rows, folder = run(words.inverted_index)
    sorted_words = sorted(row.word for row in result_rows)
    assert [row["word"] for row in read_parquet_rows(folder)] == sorted_words


def test_chunked_inverted_index_preserves_postings(spark, awkward):
    lines_df = read_table(spark, awkward, "text_lines")
    default_df = inverted_index(lines_df)
    chunked_df = inverted_index(lines_df, ids_per_row=100)
    posting_cols = "word", "file_path", "n_files", F.explode("line_ids")
    assert collect_sorted_rows(chunked_df.select(*posting_cols)) == collect_sorted_rows(
        default_df.select(*posting_cols)
    )
    assert chunked_df.count() > default_df.count()


@pytest.mark.parametrize(
    "name",
    [
        "run_all_jobs",
        "sort_within_ranges",
        "roster_upsert",
        "latest_marks_upsert",
        "score_ranking_merge",
        "stream_word_count",
    ],
)
def test_rerun_in_same_output_folder_is_idempotent(spark, awkward, tmp_path, name):
    query = all_queries()[name]
    with settings(spark, {KEPT_FOLDER_SETTING: str(tmp_path)}):
        query(spark, awkward)
        assert_matches_sql(query(spark, awkward), awkward, get_reference_sql(query))
    assert [folder.name for folder in tmp_path.iterdir()] == [name]
