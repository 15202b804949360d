"""Input table schemas and helpers for reading and writing Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.columns import quoted
from linemill.sources.filesystem import check_no_input_overwrite

LINE_SCHEMA = "line_id bigint, file_path string, file_time timestamp, line string"

# The columns that the library uses. Explicit schemas avoid a schema inference job per table.
SCHEMAS = {
    "text_lines": LINE_SCHEMA,
    "student_lines": LINE_SCHEMA,
    "record_lines": LINE_SCHEMA,
    "score_lines": LINE_SCHEMA,
    "lookup_lines": "line_no bigint, line string",
    "raw_files": "file_path string, file_time timestamp, file_bytes binary",
    "documents": "doc_id bigint, text string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderpriority string",
}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a named table, which may be a single Parquet file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several of the tables in `SCHEMAS` from a folder."""
    return [read_table(spark, folder, name) for name in names]


def overwrite_table(
    df: DataFrame, path: str, *, split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return the stored rows.

    The output is partitioned by the `split_by` columns. Raises if `path` contains input files of
    `df`.
    """
    check_no_input_overwrite(df, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(list(split_by)).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )
