"""Stream-static lookup joins and stream-stream interval joins."""

from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linemill.errors import MissingInputError
from linemill.functions.fields import first_field
from linemill.operators.joins import Lookup, sparse_join
from linemill.reports.enrichment import enrich, get_enrichment_rejects, read_lookup
from linemill.reports.matching import union_keyed_inputs
from linemill.sources import filesystem
from linemill.sources.tables import LINE_SCHEMA
from linemill.sources.text import LEFT_TAG, RIGHT_TAG
from linemill.sources.weekly_table import WeeklyTable, get_weekly_spans
from linemill.streaming.job import StreamJob

_ENRICHED_SCHEMA = "line_id bigint, key string, name string, f1 string, f2 string"
_JOIN_STATE_SCHEMA = (
    "tag tinyint, line_id bigint, file_time timestamp, line string, batch_id bigint"
)
_PAIR_SCHEMA = (
    "key string, left_id bigint, right_id bigint, left_line string, right_line string"
)
_WEEK = timedelta(weeks=1)


class EnrichedRecords(StreamJob):
    """Append (line_id, key, name, f1, f2) for each record with a valid name in a static lookup.

    Malformed records go to `<folder>/rejects` and do not fail the stream.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Lookup) -> None:
        super().__init__(spark, folder)
        self._names = names

    def read(self) -> DataFrame:
        return self._read_batches("enriched", _ENRICHED_SCHEMA)

    def rejects(self) -> DataFrame:
        """Return the raw rejected rows with their rejection `reason`."""
        return self._read_batches("rejects", f"{LINE_SCHEMA}, reason string")

    def _writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.foreachBatch(self._take)

    def _take(self, records: DataFrame, batch_id: int, *extra_columns: Column) -> None:
        enriched_df = enrich(records, self._names).select(
            "line_id", "key", "name", "f1", "f2", *extra_columns
        )
        self._write_batch(enriched_df, "enriched", batch_id)
        self._write_batch(
            get_enrichment_rejects(records, self._names), "rejects", batch_id
        )


class ReloadingEnrichedRecords(EnrichedRecords):
    """Like `EnrichedRecords`, but the lookup file may be replaced while the stream runs.

    Before each micro-batch, the lookup is reloaded if its modification time has changed. A batch
    uses one version throughout, and its rows record that version's time as `lookup_time`. While the
    file is missing or being written, the last complete version stays in use.
    """

    def __init__(self, spark: SparkSession, folder: str, lookup_path: str) -> None:
        self._lookup_path = lookup_path
        self._written_at = filesystem.get_modification_time(spark, lookup_path)
        if self._written_at is None:
            raise MissingInputError(f"there is no complete lookup at {lookup_path}")
        super().__init__(spark, folder, read_lookup(spark, lookup_path))

    def read(self) -> DataFrame:
        return self._read_batches(
            "enriched", f"{_ENRICHED_SCHEMA}, lookup_time timestamp"
        )

    def _take(self, records: DataFrame, batch_id: int) -> None:
        self._reload_if_replaced()
        lookup_time = F.timestamp_millis(F.lit(self._written_at)).alias("lookup_time")
        super()._take(records, batch_id, lookup_time)

    def _reload_if_replaced(self) -> None:
        modified_at = filesystem.get_modification_time(self.spark, self._lookup_path)
        if modified_at in (None, self._written_at):
            return

        def was_modified_during_read() -> bool:
            return (
                filesystem.get_modification_time(self.spark, self._lookup_path)
                != modified_at
            )

        try:
            names = read_lookup(self.spark, self._lookup_path)
        except (MissingInputError, PySparkException, Py4JJavaError):
            if was_modified_during_read():
                return
            raise
        if not was_modified_during_read():
            self._names, self._written_at = names, modified_at


class PairedStreams(StreamJob):
    """Append each pair of left and right lines with equal keys and file times up to `within` apart.

    Spark's built-in stream-stream join holds a key's rows in one task and needs a watermark to
    evict state. This job instead stores past lines in `<folder>/seen`, partitioned by time. For each
    side, a micro-batch reads only the time ranges near its new lines from the other side.

    Pass the smaller feed as the left side: while its lines in those ranges are small enough to
    broadcast, the right side is not shuffled. Beyond that, only lines likely to match are shuffled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = _WEEK
    ) -> None:
        if within <= timedelta(0):
            raise ValueError("the time span must be positive")
        super().__init__(spark, folder)
        self._within = within // timedelta(microseconds=1)
        self._seen = WeeklyTable(spark, f"{folder}/seen", _JOIN_STATE_SCHEMA)

    def read(self) -> DataFrame:
        return self._read_batches("pairs", _PAIR_SCHEMA)

    def unused_paths(self) -> list[str]:
        return self._seen.unused_paths()

    def _writer(self, left: DataFrame, right: DataFrame) -> DataStreamWriter:
        lines = union_keyed_inputs(left, right).drop("file_path", "key")
        return lines.writeStream.foreachBatch(self._take)

    def _take(self, lines: DataFrame, batch_id: int) -> None:
        batch_df = lines.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        spans = {
            tag: get_weekly_spans(batch_df.where(F.col("tag") == tag))
            for tag in (LEFT_TAG, RIGHT_TAG)
        }

        def read_state_near(tag: int) -> DataFrame:
            search_spans = [span.widened(self._within) for span in spans[tag]]
            return self._seen.read(search_spans).where(F.col("batch_id") < batch_id)

        new_right_matches = self._pairs(
            read_state_near(RIGHT_TAG).unionByName(batch_df), batch_df
        )
        new_left_matches = self._pairs(batch_df, read_state_near(LEFT_TAG))
        self._write_batch(new_right_matches.union(new_left_matches), "pairs", batch_id)
        self._seen.put_batch(batch_df, spans[LEFT_TAG] + spans[RIGHT_TAG], batch_id)

    def _pairs(self, left_source: DataFrame, right_source: DataFrame) -> DataFrame:
        """Join the left-tagged lines of `left_source` to the right-tagged lines of `right_source`.

        Timestamps are grouped into bins twice as wide as the join tolerance, so a line's matches
        fall in two bins and the join never compares lines that are far apart. The right side is
        exploded across both bins, since the left side has to be materialized and broadcast.
        """

        def select_side(lines: DataFrame, tag: int, prefix: str) -> DataFrame:
            side_df = lines.where(F.col("tag") == tag)
            projected_df = side_df.select(
                first_field("line"), "line_id", "line", F.unix_micros("file_time")
            )
            return projected_df.toDF(
                "key", f"{prefix}_id", f"{prefix}_line", f"{prefix}_time"
            )

        def floor_to_bin(micros: Column) -> Column:
            return micros - F.pmod(micros, F.lit(2 * self._within))

        left_time = F.col("left_time")
        right_time = F.col("right_time")
        bins = F.array(
            floor_to_bin(right_time - self._within),
            floor_to_bin(right_time + self._within),
        )
        left = select_side(left_source, LEFT_TAG, "left").withColumn(
            "slot", floor_to_bin(left_time)
        )
        right = select_side(right_source, RIGHT_TAG, "right").withColumn(
            "slot", F.explode(bins)
        )
        return (
            sparse_join(right, left, ["key", "slot"])
            .where(F.abs(left_time - right_time) <= self._within)
            .select("key", "left_id", "right_id", "left_line", "right_line")
        )
