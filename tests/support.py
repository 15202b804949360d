"""Shared test helpers."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.session import (
    BROADCAST_LIMIT_SETTING,
    FILTER_LIMIT_SETTING,
    SAMPLE_FRACTION_SETTING,
)
from linemill.sources.tables import SCHEMAS
from linemill.sources.text import read_lines

NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)

LINE_ARROW_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "file_path": pa.string(),
        "file_time": pa.timestamp("us", "UTC"),
        "line": pa.string(),
    }
)

# Force large-input code paths on small data: lookups are not broadcast, hot keys are split, and
# sorts produce many blocks.
LARGE_INPUT_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    FILTER_LIMIT_SETTING: "32768",
    SAMPLE_FRACTION_SETTING: "0.8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_data_folder(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after the start of 2024."""
    return NEW_YEAR + timedelta(days=offset)


def make_line_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow line table from (line_id, file_path, file_time, line) tuples."""
    return pa.Table.from_pylist(
        [dict(zip(LINE_ARROW_SCHEMA.names, row)) for row in rows], LINE_ARROW_SCHEMA
    )


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame with the line table schema from the lines of a single file."""
    rows = ((line_id, "in/a.txt", NEW_YEAR, line) for line_id, line in enumerate(lines))
    return spark.createDataFrame(make_line_table(rows))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    return _sorted_rows(df.toArrow())


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files under a directory, in path order."""
    files = sorted(output_dir.rglob("part-*"), key=str)
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def counting_reads(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator of the rows read across all jobs."""
    n_rows = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_rows


@contextmanager
def counting_text_reads(*modules: object) -> Iterator[Counter]:
    """Count the lines that the given modules read via `read_lines`, keyed by input paths.

    The yielded counter is only populated once the block exits.
    """
    accumulators, n_lines = [], Counter()

    def read_and_count(spark, paths, **options):
        lines_df, n_read = counting_reads(read_lines(spark, paths, **options))
        accumulators.append(
            (paths if isinstance(paths, str) else ",".join(paths), n_read)
        )
        return lines_df

    with ExitStack() as patches:
        for module in modules:
            patches.enter_context(patch.object(module, "read_lines", read_and_count))
        yield n_lines
    for paths, n_read in accumulators:
        n_lines[paths] += n_read.value


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


@contextmanager
def stop_at(owner: object, function: str, *, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise `SimulatedCrash` instead of running call number `call`."""
    original = getattr(owner, function)
    call_counter = count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, function, crash_or_delegate):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as a sorted list of tuples."""
    return _sorted_rows(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` matches the DuckDB result in schema and rows, within float tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_type(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {_normalize_type(dtype.value_type)}"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in non_float_indices]
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
