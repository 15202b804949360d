"""Tests for the materialized join and its change feed against a hand-computed school year."""

import pyarrow.parquet as pq
import pytest

from linemill.cli import main
from linemill.errors import TableStateError
from linemill.plans.change_feed import JoinedRecords
from linemill.sources.layers import Layers
from tests.support import (
    SimulatedCrash,
    day,
    make_line_table,
    collect_sorted_rows,
    stop_at,
)

# Each batch's roster and record lines, as (line_id, day, line).
BATCHES = {
    "spring": (
        [(1, 10, "1,Ann"), (2, 10, ",2,,Bob"), (3, 10, "3")],
        [
            (1, 10, "1,art,5"),
            (1, 10, "1,art,5"),
            (2, 10, "2,,law,6"),
            (3, 10, "3,art,7"),
        ],
    ),
    "summer": (
        [(4, 100, "1,Anna"), (5, 100, "2, "), (6, 100, "3,Cy"), (7, 100, None)],
        [
            (1, 10, "1,art,5"),
            (4, 100, "1,law,8"),
            (5, 100, "2,art,9"),
            (6, 100, "1,,9"),
        ],
    ),
    "winter": ([(8, 5, "1,Late"), (9, 300, "2,Bo"), (10, 300, "3,Cy")], []),
}
EXPECTED_CHANGES = [
    ("spring", 1, "insert", None, "Ann"),
    ("spring", 2, "insert", None, "Bob"),
    ("summer", 1, "update", "Ann", "Anna"),
    ("summer", 2, "delete", "Bob", None),
    ("summer", 3, "insert", None, "Cy"),
    ("summer", 4, "insert", None, "Anna"),
    ("winter", 2, "insert", None, "Bo"),
    ("winter", 5, "insert", None, "Bo"),
]


def make_batch_tables(batch):
    return [
        make_line_table((n, "a", day(d), line) for n, d, line in rows)
        for rows in BATCHES[batch]
    ]


def merge(spark, table_dir, batch, content=None):
    input_dfs = map(spark.createDataFrame, make_batch_tables(content or batch))
    return JoinedRecords(spark, str(table_dir)).merge(batch, *input_dfs)


def assert_applied(spark, table_dir, *batches):
    """Assert that the change feed matches these batches and that replaying it reproduces the join."""
    joined = JoinedRecords(spark, str(table_dir))
    expected = [c for c in EXPECTED_CHANGES if c[0] in batches]
    changes_df = joined.changes().select(
        "batch", "line_id", "change", "old_name", "new_name"
    )
    assert collect_sorted_rows(changes_df) == expected
    replayed = {line_id: name for _, line_id, _, _, name in expected}
    names = collect_sorted_rows(joined.read().select("line_id", "name"))
    assert names == sorted(
        (line_id, name) for line_id, name in replayed.items() if name
    )


def test_merge_applies_inserts_updates_and_deletes(spark, tmp_path):
    assert all(merge(spark, tmp_path, batch) for batch in BATCHES)
    assert not merge(spark, tmp_path, "summer")
    with pytest.raises(TableStateError):
        merge(spark, tmp_path, "summer", content="winter")
    assert_applied(spark, tmp_path, *BATCHES)

    joined = JoinedRecords(spark, str(tmp_path))
    assert (2, "2", "Bo", "law", "6") in collect_sorted_rows(joined.read())
    assert collect_sorted_rows(joined.changes(since=2).select("number", "line_id")) == [
        (2, 2),
        (2, 5),
    ]


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_interrupted_batch_is_not_visible_until_retry_commits(spark, tmp_path, commit):
    merge(spark, tmp_path, "spring")
    with stop_at(Layers, "commit", call=commit), pytest.raises(SimulatedCrash):
        merge(spark, tmp_path, "summer")
    assert_applied(spark, tmp_path, "spring")
    merge(spark, tmp_path, "summer")
    assert_applied(spark, tmp_path, "spring", "summer")


def test_merge_join_command_applies_batch(spark, tmp_path):
    paths = [f"{tmp_path}/students.parquet", f"{tmp_path}/records.parquet"]
    for table, path in zip(make_batch_tables("spring"), paths):
        pq.write_table(table, path)
    assert main(["merge-join", "spring", *paths, f"{tmp_path}/join"]) == 0
    assert_applied(spark, tmp_path / "join", "spring")
