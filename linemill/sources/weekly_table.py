"""An append-only Parquet table, partitioned by the week of `file_time`."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.times import utc_week
from linemill.sources import filesystem
from linemill.sources.layers import Layers, select_layers_to_compact

_EPOCH = date(1970, 1, 1)
# Roughly 100,000 compressed lines; at this size, read time outweighs the cost of opening the files.
_LARGE_SEGMENT_BYTES = 1024 * 1024


class TimeSpan(NamedTuple):
    """An inclusive time range from `first` to `last`, in microseconds since the Unix epoch."""

    first: int
    last: int

    def widened(self, microseconds: int) -> "TimeSpan":
        """Return the span extended by `microseconds` at both ends."""
        return TimeSpan(self.first - microseconds, self.last + microseconds)

    def weeks(self) -> list[str]:
        """Return the start date (Monday) of each UTC week that overlaps the span."""
        start_date, end_date = (
            _EPOCH + timedelta(microseconds=micros) for micros in self
        )
        day_offsets = range(-start_date.weekday(), (end_date - start_date).days + 1, 7)
        return [
            (start_date + timedelta(days=offset)).isoformat() for offset in day_offsets
        ]


def get_weekly_spans(df: DataFrame) -> list[TimeSpan]:
    """Return the `file_time` range of each week. Only one row per week is collected."""
    file_time_micros = F.unix_micros("file_time")
    bounds = df.groupBy(utc_week("file_time")).agg(
        F.min(file_time_micros), F.max(file_time_micros)
    )
    return [TimeSpan(*row[1:]) for row in bounds.collect()]


class WeeklyTable:
    """A table partitioned by week and sorted by time, so a batch scans only the ranges it needs.

    A batch adds a segment to each week it affects, and small segments are compacted as they
    accumulate. Each week therefore has only a few small files, regardless of how many batches have
    written to it. Large segments are never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._schema = schema
        self._layers = Layers(spark, folder)
        self._written: dict[str, filesystem.ManagedFolder] = {}

    def read(self, spans: Sequence[TimeSpan] | None = None) -> DataFrame:
        """Return the rows within `spans`, or all rows if it is None.

        The result stays readable until two more batches are committed.
        """
        weeks = self._layers.note(self._layers.newest()).get("weeks", {})
        if spans is None:
            return self._read_pieces(_list_segments(weeks))
        matching_weeks = {
            week: weeks.get(week, {}) for span in spans for week in span.weeks()
        }
        return self._read_pieces(_list_segments(matching_weeks)).where(
            _build_span_predicate(_merge_spans(spans))
        )

    def append_new(
        self, df: DataFrame, id_column: str, spans: Sequence[TimeSpan]
    ) -> None:
        """Deduplicate by ID and append the rows that are not stored yet. The call is idempotent.

        All rows must fall within `spans`, and rows with the same ID must be exact duplicates.
        """
        stored_ids = self.read(spans).select(id_column)
        new_df = df.dropDuplicates([id_column]).join(stored_ids, id_column, "left_anti")
        self.put_batch(new_df, spans)

    def put_batch(
        self, df: DataFrame, spans: Sequence[TimeSpan], batch_id: int | None = None
    ) -> None:
        """Append rows that fall within `spans`. Replaying the last `batch_id` is a no-op."""
        latest_layer = self._layers.newest()
        prev_manifest = self._layers.note(latest_layer)
        if batch_id is not None and batch_id == prev_manifest.get("number"):
            return
        weeks = prev_manifest.get("weeks", {})
        compacted = {
            w: _select_segments_to_compact(weeks.get(w, {}))
            for span in spans
            for w in span.weeks()
        }

        layer = self._layers.begin(latest_layer)
        (
            self._read_pieces(_list_segments(compacted))
            .unionByName(df)
            .withColumn("week", utc_week("file_time"))
            # Rebalance to write few files per week; Spark splits a week too large for one task.
            .hint("rebalance", F.col("week"))
            .sortWithinPartitions("week", "file_time")
            .write.mode("append")
            .partitionBy("week")
            .parquet(layer.path, compression="zstd")
        )
        for name in filesystem.list_folder(self._spark, layer.path):
            if (week := name.removeprefix("week=")) != name:
                batch_counts = weeks.setdefault(week, {})
                n_batches = 1 + sum(map(batch_counts.pop, compacted.get(week, [])))
                n_bytes = filesystem.n_bytes(self._spark, f"{layer.path}/{name}")
                batch_counts[layer.name] = (
                    n_batches if n_bytes < _LARGE_SEGMENT_BYTES else None
                )
        self._layers.commit(
            layer,
            {"weeks": weeks, "folded": compacted, "number": batch_id},
            latest_layer,
        )

        self._written[layer.name] = layer
        self._delete_own(
            _list_segments(prev_manifest.get("folded", {})),
            _list_segments(weeks) + _list_segments(compacted),
        )

    def unused_paths(self) -> list[str]:
        """Return the paths of obsolete segments, which are safe to delete while no job is writing.

        Each run deletes its own obsolete segments; those from earlier runs are left to the operator.
        """
        manifest = self._layers.note(self._layers.newest())
        referenced = {
            *_list_segments(manifest.get("weeks", {})),
            *_list_segments(manifest.get("folded", {})),
        }
        paths = filesystem.glob_paths(self._spark, self._layers.path("*", "week=*"))
        return [path for path in paths if tuple(path.split("/")[-2:]) not in referenced]

    def _delete_own(
        self, obsolete: list[tuple[str, str]], referenced: list[tuple[str, str]]
    ) -> None:
        for layer, name in obsolete:
            if layer in self._written:
                self._written[layer].delete(name)
        for layer in (
            self._written.keys()
            - {layer for layer, _ in referenced}
            - {max(self._written)}
        ):
            self._written.pop(layer).delete()

    def _read_pieces(self, segments: list[tuple[str, str]]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(self._layers.path(*segment) for segment in segments))


def _select_segments_to_compact(batch_counts: dict[str, int | None]) -> list[str]:
    """Apply `select_layers_to_compact` to a week's small segments; a large one has a None count."""
    return select_layers_to_compact(
        {layer: n for layer, n in batch_counts.items() if n is not None}
    )


def _list_segments(layers_by_week: dict) -> list[tuple[str, str]]:
    """Return a (layer, partition folder) pair for every segment of every week."""
    return [
        (layer, f"week={week}")
        for week, layers in layers_by_week.items()
        for layer in layers
    ]


def _merge_spans(spans: Sequence[TimeSpan]) -> list[TimeSpan]:
    """Merge overlapping spans to reduce the number of range checks per row."""
    merged: list[TimeSpan] = []
    for span in sorted(spans):
        if merged and span.first <= merged[-1].last:
            merged[-1] = TimeSpan(merged[-1].first, max(merged[-1].last, span.last))
        else:
            merged.append(span)
    return merged


def _build_span_predicate(spans: Sequence[TimeSpan]) -> Column:
    """Build a `file_time` predicate for Parquet pushdown, as a balanced OR tree to limit depth."""
    if len(spans) > 1:
        return _build_span_predicate(spans[::2]) | _build_span_predicate(spans[1::2])
    if not spans:
        return F.lit(False)
    return F.col("file_time").between(
        *(F.timestamp_micros(F.lit(micros)) for micros in spans[0])
    )
