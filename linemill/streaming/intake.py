"""Streaming ingestion jobs that validate, deduplicate and partition incoming rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linemill.formats import routed_scores
from linemill.functions.numbers import ValueRanges
from linemill.sources import filesystem
from linemill.sources.tables import LINE_SCHEMA
from linemill.sources.weekly_table import WeeklyTable, get_weekly_spans
from linemill.streaming.job import StreamJob

_REJECTS_BUCKET = "rejects"


class RoutedScores(StreamJob):
    """Append each score line to the `<folder>/routed/bucket=N` partition for its value range.

    Lines whose number is invalid or too negative go to the `bucket=rejects` partition. One file
    sink writes both, so each micro-batch is read once and committed to all partitions atomically.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ranges: ValueRanges = ValueRanges()
    ) -> None:
        super().__init__(spark, folder)
        self._ranges = ranges
        self._routed = f"{folder}/routed"

    def read(self) -> DataFrame:
        valid_df = self._read_all().where(F.col("bucket") != _REJECTS_BUCKET)
        return valid_df.select("line_id", "line", "k", F.col("bucket").try_cast("int"))

    def rejects(self) -> DataFrame:
        """Return the raw rejected rows with their rejection `reason`."""
        return (
            self._read_all()
            .where(F.col("bucket") == _REJECTS_BUCKET)
            .drop("k", "bucket")
        )

    def _read_all(self) -> DataFrame:
        reader = self.spark.read.schema(
            f"{LINE_SCHEMA}, k bigint, reason string, bucket string"
        )
        return reader.parquet(*filesystem.glob_paths(self.spark, self._routed))

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        bucket = F.when(
            F.col("reason").isNull(), F.col("bucket").cast("string")
        ).otherwise(_REJECTS_BUCKET)
        routed_df = routed_scores(lines, self._ranges).withColumn("bucket", bucket)
        writer = routed_df.writeStream.format("parquet").partitionBy("bucket")
        return writer.option("path", self._routed)


class FirstDeliveries(StreamJob):
    """Deduplicate a feed by `line_id`, regardless of how late the duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = WeeklyTable(spark, f"{folder}/table", LINE_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def unused_paths(self) -> list[str]:
        return self._table.unused_paths()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._take)

    def _take(self, lines: DataFrame, _batch_id: int) -> None:
        self._table.append_new(lines, "line_id", get_weekly_spans(lines))
