"""Tests that the inverted index bounds the text per task, regardless of file size or count."""

from pyspark.sql import functions as F

from linemill.operators.aggregates import with_group_total
from linemill.reports import words
from linemill.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)


def create_lines_df(spark, n_lines: int, file_path_expr: str, line_expr: str):
    """Create a single-partition DataFrame of lines from SQL expressions over `id`."""
    columns = "id AS line_id", f"{file_path_expr} AS file_path", f"{line_expr} AS line"
    return spark.range(0, n_lines, 1, 1).selectExpr(*columns)


def get_postings_plan(lines_df, monkeypatch) -> str:
    """Return the physical plan that aggregates line IDs into postings lists."""
    plans = []

    def capture_plan(postings_df, *args):
        plans.append(get_physical_plan(postings_df))
        return with_group_total(postings_df, *args)

    monkeypatch.setattr(words, "with_group_total", capture_plan)
    words.inverted_index(lines_df)
    return plans[0]


def test_partitions_scale_with_input_size_without_changing_session_config(spark):
    lines_df = create_lines_df(
        spark, 3000, "string(id % 100)", "lpad(string(id), 4000, 'x')"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        original_conf = spark.conf.getAll
        assert max_partition_fraction(words.inverted_index(lines_df)) < 0.5
        assert spark.conf.getAll == original_conf


def test_words_in_small_files_are_grouped_with_one_sort_and_no_shuffle(
    spark, monkeypatch
):
    plan = get_postings_plan(
        create_lines_df(spark, 100, "string(id % 50)", "'a b a'"), monkeypatch
    )
    words_plan, _, lines_plan = plan.partition("Generate")
    assert "Exchange" not in words_plan and lines_plan.count("Exchange") == 1
    assert words_plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan


def test_large_file_is_repartitioned_and_yields_one_row_per_word(spark, monkeypatch):
    lines_df = create_lines_df(spark, 2000, "if(id < 1990, 'long', 'short')", "'a a'")
    assert (
        "line_id"
        in get_postings_plan(lines_df, monkeypatch)
        .rpartition("Exchange")[2]
        .split("\n")[0]
    )
    assert collect_sorted_rows(words.inverted_index(lines_df)) == [
        ("a", "long", 3980, list(range(1990)), 2),
        ("a", "short", 20, list(range(1990, 2000)), 2),
    ]


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [(2, "f", "a  b a"), (2, "f", "a  b a"), (-1, "f", "a"), (None, "f", "c")]
    rows += [(3, None, "a"), (4, "g", None), (5, "h", ""), (6, "h", " ")]
    lines_df = spark.createDataFrame(
        rows, "line_id bigint, file_path string, line string"
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert list(map(tuple, words.inverted_index(lines_df).collect())) == [
            ("a", None, 1, [3], 2),
            ("a", "f", 5, [-1, 2], 2),
            ("b", "f", 2, [2], 1),
            ("c", "f", 1, [], 1),
        ]
        assert words.inverted_index(lines_df.where(F.isnull("line"))).isEmpty()
