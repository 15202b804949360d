"""Tests that results are unchanged when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from linemill.operators.joins import salted_join
from linemill.operators.scans import ScanSpec, scan_in_order
from linemill.plans.sorted_output import write_equal_parts
from linemill.session import settings
from linemill.sources.text import read_lines
from linemill.sources.unpack import unpack_files
from tests.support import LARGE_INPUT_CONF, collect_sorted_rows, read_output_lines


@pytest.fixture
def steady(spark):
    """Yield a skewed DataFrame in which half of the rows have key 0."""
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    with settings(spark, {**LARGE_INPUT_CONF, **small_batch_conf}):
        yield spark.range(0, 4000, 1, 2).selectExpr(
            "id", "id % 2 * id AS k", "string(id) AS line"
        )


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after three Arrow batches."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this attempt is meant to fail")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_salted_join_is_retry_safe(steady):
    right_df = steady.select("k", F.col("id").alias("partner")).where("partner < 5")
    joined_df = salted_join(inject_task_failures(steady), right_df, "k", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        steady.join(right_df, "k", "left")
    )


def test_ordered_scan_is_retry_safe(steady):
    numbered_df = scan_in_order(
        inject_task_failures(steady), ["id"], ScanSpec({"pos": F.lit(1)}), keys=["k"]
    )
    expected = [(n, 1 if n % 2 else n // 2 + 1) for n in range(4000)]
    assert collect_sorted_rows(numbered_df.select("id", "pos")) == expected


def test_sorted_output_is_retry_safe(steady, tmp_path):
    write_equal_parts(inject_task_failures(steady), str(tmp_path))
    assert read_output_lines(tmp_path) == [
        row.line for row in steady.orderBy(F.desc("k"), "line").collect()
    ]


def test_unpack_files_is_retry_safe(spark, steady, tmp_path):
    files_df = steady.where("id < 200").selectExpr(
        "line AS file_path", "binary(line) AS file_bytes"
    )
    assert unpack_files(inject_task_failures(files_df), f"{tmp_path}/out") == 200
    restored_df = read_lines(spark, ".", root=f"{tmp_path}/out")
    assert collect_sorted_rows(restored_df) == sorted(
        (str(n), str(n)) for n in range(200)
    )
