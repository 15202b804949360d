"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linemill.sources import filesystem


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one folder.

    Restarting it with the same folder resumes from the checkpoint with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at the interval `every` ("30 seconds")."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self._writer(*feeds).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*feeds).awaitTermination()
        return self.read()

    def unused_paths(self) -> list[str]:
        """Return the paths written by earlier runs that readers no longer need."""
        return []

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writer(self, *feeds: DataFrame) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""

    def _write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Append a micro-batch to the subfolder `name`, overwriting any earlier attempt at it."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def _read_batches(self, name: str, schema: str) -> DataFrame:
        """Read all micro-batches written to the subfolder `name`."""
        paths = filesystem.glob_paths(self.spark, f"{self.folder}/{name}")
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
