"""Tests for physical plan properties that affect performance on large datasets."""

import re

import pytest

from linemill.queries import lookups, marks, parsing, scores, words
from linemill.session import settings
from linemill.sources.text import LEFT_TAG, read_tagged_lines
from tests.support import get_physical_plan, write_text


@pytest.fixture
def plan(spark, supplied):
    """Yield a function that returns a query's physical plan.

    Automatic broadcast joins are disabled because Spark would use them for the small test tables.
    """
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda query: get_physical_plan(query(spark, supplied))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        parsing.split_fields,
        parsing.parse_long_key,
        parsing.union_tagged,
        words.tokenize_words,
        scores.range_bucket,
        scores.score_ranks,
        lookups.join_semi_filter,
    ],
)
def test_plan_has_no_shuffles_or_python_udfs(plan, query):
    plan_text = plan(query)
    assert count_shuffles(plan_text) == 0
    assert not re.search("Python|Arrow|Pandas", plan_text)


@pytest.mark.parametrize(
    "query", [words.word_count_documents, scores.sum_by_key, lookups.lookup_last_wins]
)
def test_partial_aggregation_precedes_single_shuffle(plan, query):
    plan_text = plan(query)
    assert count_shuffles(plan_text) == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*Aggregate.*partial_", plan_text)


def test_three_way_join_shuffles_each_input_once(plan):
    assert count_shuffles(plan(marks.join_three_inputs)) == 3


@pytest.mark.parametrize(
    "query, n_tables", [(scores.sum_by_key, 1), (marks.student_statistics, 2)]
)
def test_reads_only_line_column_and_splits_once_per_table(plan, query, n_tables):
    plan_text = plan(query)
    assert "ReadSchema: struct<line:string>" in plan_text
    assert plan_text.count("split(") == n_tables


def test_tag_filter_prunes_files_with_other_tag(spark, tmp_path):
    write_text(tmp_path / "in" / "student.txt", ["1,a"])
    # Deliberately invalid gzip file: reading it would fail.
    write_text(tmp_path / "in" / "record.gz", ["not compressed"])
    lines_df = read_tagged_lines(spark, "in", root=str(tmp_path))
    assert [row.line for row in lines_df.where(lines_df.tag == LEFT_TAG).collect()] == [
        "1,a"
    ]
