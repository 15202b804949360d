"""Shared storage for intermediate data, accessible to all executors and safe from executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linemill.errors import NoSharedFolderError
from linemill.session import settings
from linemill.sources.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
KEPT_FOLDER_SETTING = "spark.linemill.keepIn"

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RUN_FOLDERS: dict[tuple[str, str], str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    Only a local-mode session may leave it unset and fall back to the system temp folder.
    """
    sc = spark.sparkContext
    configured_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_root:
        return configured_root
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{tempfile.gettempdir()}"
    raise NoSharedFolderError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. It is deleted when the application exits."""
    return f"{_get_run_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def get_output_path(spark: SparkSession, name: str) -> str:
    """Return the output path for the named query.

    If a persistent output folder is configured, the path is stable across runs, so a rerun
    overwrites or resumes the existing output. Otherwise the path comes from `new_scratch_path`.
    """
    output_root = spark.conf.get(KEPT_FOLDER_SETTING, None)
    return f"{output_root}/{name}" if output_root else new_scratch_path(spark, name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(df.observe(observation, *metric_columns)), observation.get


class ScratchTable:
    """A DataFrame materialized as Parquet in the shared folder and exposed as `rows`.

    Unlike a `checkpoint`, it is compressed, supports column pruning and can be deleted as soon as
    it is no longer needed. Upstream shuffle files are cleaned up once it is written.
    """

    def __init__(self, df: DataFrame, purpose: str) -> None:
        spark = df.sparkSession
        self._folder = ManagedFolder(spark, _get_run_folder(spark), purpose)
        with settings(spark, _DROP_SHUFFLE_FILES):
            df.write.mode("append").parquet(self._folder.path)
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)

    def delete(self) -> None:
        """Delete the table's files. `rows` can no longer be read afterwards."""
        self._folder.delete()


def _get_run_folder(spark: SparkSession) -> str:
    run_key = spark.sparkContext.applicationId, get_scratch_root(spark)
    if run_key not in _RUN_FOLDERS:
        folder = ManagedFolder(spark, get_scratch_root(spark), "linemill")
        folder.delete_on_exit()
        _RUN_FOLDERS[run_key] = folder.path
    return _RUN_FOLDERS[run_key]
