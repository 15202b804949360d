"""Streaming sources for line tables."""

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession

from linemill.sources import filesystem
from linemill.sources.tables import LINE_SCHEMA

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_FILES_PER_COPY = 100_000


def read_feed(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream (line_id, file_path, file_time, line) rows from Parquet files arriving in a folder."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(folder)


def replay_table(
    spark: SparkSession, path: str, staging_path: str, n_batches: int = 3
) -> DataFrame:
    """Stream a stored line table in about `n_batches` micro-batches to backfill a streaming job.

    A micro-batch consists of whole files, so the table is first split into files under
    `staging_path`. That step is itself a stream, so later calls copy only the table's new files.
    """
    filesystem.check_no_path_overlap(spark, [staging_path], [path])
    reader = spark.read.schema(LINE_SCHEMA)
    files_path = f"{staging_path}/files"
    rows_per_file = math.ceil(reader.parquet(path).count() / n_batches)
    # Passing the path as a glob lets it refer to either a single file or a folder.
    folder, name = posixpath.split(path.rstrip("/"))
    (
        read_feed(spark, posixpath.join(folder, f"{{{name}}}"), _FILES_PER_COPY)
        .writeStream.trigger(availableNow=True)
        .options(
            checkpointLocation=f"{staging_path}/progress",
            maxRecordsPerFile=rows_per_file,
        )
        .start(files_path, "parquet", compression="zstd")
        .awaitTermination()
    )
    n_files = filesystem.count_input_files(reader.parquet(files_path))
    return read_feed(spark, files_path, max(n_files // n_batches, 1))
