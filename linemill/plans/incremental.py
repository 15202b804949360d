"""Tables that are updated incrementally, batch by batch, without reprocessing earlier input.

Merges are order-independent and idempotent, and an interrupted run leaves a readable table that
the next run completes. Late-arriving lines must go in a new batch; submitting them under an
already applied batch name is an error.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.formats import (
    ENTRY_ORDER,
    RECORD_COLUMNS,
    parse_dated_records,
    parse_roster_entries,
    parse_valid_scores,
)
from linemill.functions.fields import join_fields
from linemill.operators.lines import filter_not_blank
from linemill.operators.ordering import sort_rows
from linemill.reports.scores import rank_labels
from linemill.reports.words import occurrences
from linemill.sources import filesystem
from linemill.sources.merged_table import MergedTable, MergeRule
from linemill.sources.scratch import checkpoint
from linemill.sources.text import write_lines


class IncrementalTable(ABC):
    """Base class that transforms raw lines into updates and merges them into a `MergedTable`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = MergedTable(spark, folder, self._rule())

    def merge(self, batch_name: str, lines: DataFrame) -> bool:
        """Merge a named batch of lines; return False if it was already applied."""
        fingerprint = lines.agg(batch_fingerprint()).first()[0]
        if not self._table.is_new(batch_name, fingerprint):
            return False
        pending = self._admit(
            lines.withColumn("batch", F.lit(batch_name)), {batch_name: fingerprint}
        )
        return self._table.merge(batch_name, self._changes(pending), fingerprint)

    def merge_all(self, batch_expr: Column, lines: DataFrame) -> list[str]:
        """Merge one batch per value of `batch_expr`; return the new batch names.

        For batches already applied, only the line IDs are read, to verify that they are unchanged.
        """
        batched = lines.withColumn("batch", batch_expr.cast("string"))
        fingerprints = batched.groupBy("batch").agg(batch_fingerprint()).collect()
        new_batches = {
            name: fingerprint
            for name, fingerprint in fingerprints
            if self._table.is_new(name, fingerprint)
        }
        if new_batches:
            pending = self._admit(
                batched.where(F.col("batch").isin(list(new_batches))), new_batches
            )
            self._table.merge_all(self._changes(pending, "batch"), new_batches)
        return sorted(new_batches)

    def read(self) -> DataFrame:
        """Return the current rows of the table."""
        return self._table.read()

    def unused_paths(self) -> list[str]:
        """Return obsolete paths from earlier runs that readers no longer need."""
        return self._table.unused_paths()

    def _admit(self, lines: DataFrame, fingerprints: Mapping[str, str]) -> DataFrame:
        """Select the lines to merge from the new batches in `fingerprints`. Defaults to all."""
        return lines

    @abstractmethod
    def _rule(self) -> MergeRule:
        """Return the rule defining the table's schema, merge keys and aggregations."""

    @abstractmethod
    def _changes(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Transform lines into update rows with the table's columns plus `passthrough_cols`."""


class WordTotals(IncrementalTable):
    """Word totals (word, cnt, first_seen, last_seen) across all merged batches."""

    def _rule(self) -> MergeRule:
        return MergeRule(
            "word string, cnt bigint, first_seen timestamp, last_seen timestamp",
            ["word"],
            {
                "cnt": F.sum("cnt"),
                "first_seen": F.min("first_seen"),
                "last_seen": F.max("last_seen"),
            },
        )

    def _changes(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        file_time = F.col("file_time")
        words = occurrences(lines, *passthrough_cols, "file_time", keep_empty=True)
        return words.withColumns(
            {"cnt": F.lit(1), "first_seen": file_time, "last_seen": file_time}
        )


class CurrentRoster(IncrementalTable):
    """The latest roster entry per student, as (key, name, class_code, file_time).

    A blank name deletes the student. The entry is retained as a tombstone, hidden from readers, so
    that a late-arriving older entry cannot restore the student.
    """

    def read(self) -> DataFrame:
        entries = (
            super()
            .read()
            .select("key", "entry.name", "entry.class_code", "entry.file_time")
        )
        return filter_not_blank(entries, "name")

    def _rule(self) -> MergeRule:
        entry_type = "struct<file_time: timestamp, line_id: bigint, name: string, class_code: string>"
        return MergeRule(
            f"key string, entry {entry_type}", ["key"], {"entry": F.max("entry")}
        )

    def _changes(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        entry = F.struct(*ENTRY_ORDER, "name", "class_code")
        return parse_roster_entries(lines).select(
            *passthrough_cols, "key", entry.alias("entry")
        )


class LatestMarks(IncrementalTable):
    """The latest exam per student and subject, as (key, subject, mark, exam_date, n_attempts).

    Records are deduplicated within and across batches, so a redelivered record counts as one
    attempt. The line IDs processed by each batch are tracked in `<folder>/counted`.
    """

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select("key", "subject", "exam.mark", "exam.exam_date", "n_attempts")
        )

    def _rule(self) -> MergeRule:
        exam_type = "struct<exam_date: date, line_id: bigint, mark: int>"
        return MergeRule(
            f"key string, subject string, exam {exam_type}, n_attempts bigint",
            ["key", "subject"],
            {"exam": F.max("exam"), "n_attempts": F.sum("n_attempts")},
        )

    def _admit(self, lines: DataFrame, fingerprints: Mapping[str, str]) -> DataFrame:
        """Deduplicate records, keeping the first delivery of each.

        Their IDs are written immediately but only take effect once their batch is committed.
        """
        spark = lines.sparkSession
        ids_folder = f"{self._folder}/counted"
        time_bounds = lines.agg(
            *(agg_fn(F.unix_micros("file_time")) for agg_fn in (F.min, F.max))
        ).first()
        # Duplicates share a file_time, so Parquet predicate pushdown can skip other time ranges.
        time_range = (F.timestamp_micros(F.lit(micros or 0)) for micros in time_bounds)
        processed_ids = (
            spark.read.schema("line_id bigint, file_time timestamp, stamp string")
            .option("recursiveFileLookup", True)
            .parquet(*filesystem.glob_paths(spark, ids_folder))
            .where(F.col("file_time").between(*time_range))
            .where(F.col("stamp").isin(list(self._table.stamps.values())))
        )
        records = parse_dated_records(lines).select(
            "line_id", "batch", "file_time", *RECORD_COLUMNS
        )
        first_delivery = F.min(F.struct(*records.columns[1:])).alias("delivery")
        deduplicated = (
            records.groupBy("line_id")
            .agg(first_delivery)
            .select("line_id", "delivery.*")
        )
        new_records = checkpoint(
            deduplicated.join(processed_ids, "line_id", "left_anti")
        )

        fingerprint = F.map_from_arrays(
            F.lit(list(fingerprints)), F.lit(list(fingerprints.values()))
        )[F.col("batch")]
        new_ids = new_records.select("line_id", "file_time", fingerprint.alias("stamp"))
        new_ids.write.mode("append").parquet(
            filesystem.ManagedFolder(spark, ids_folder, "ids").path
        )
        return new_records

    def _changes(self, records: DataFrame, *passthrough_cols: str) -> DataFrame:
        exam = F.struct("exam_date", "line_id", "mark").alias("exam")
        return records.select(
            *passthrough_cols, "key", "subject", exam, F.lit(1).alias("n_attempts")
        )


class BestScores(IncrementalTable):
    """The maximum score per label, as (label, best_k)."""

    @property
    def version(self) -> int:
        """The number of batches applied so far."""
        return self._table.version

    def _rule(self) -> MergeRule:
        return MergeRule(
            "label string, best_k bigint", ["label"], {"best_k": F.max("best_k")}
        )

    def _changes(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        return parse_valid_scores(lines).select(
            *passthrough_cols, "label", F.col("k").alias("best_k")
        )


class ScoreRanking:
    """A ranking of best scores that includes each label's rank before the latest batch.

    A snapshot of the ranking is written to `<folder>/rankings/<batch count>` after each batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._best = BestScores(spark, f"{folder}/best")

    def merge(self, batch_name: str, lines: DataFrame) -> bool:
        """Merge a named batch of lines; return False if it was already applied."""
        self._store_ranking()
        is_new = self._best.merge(batch_name, lines)
        self._store_ranking()
        return is_new

    def read(self) -> DataFrame:
        """Return (label, best_k, place, old_place); `old_place` is null for a new label."""
        version = self._best.version
        if version and not filesystem.is_finished(self._spark, self._path(version)):
            version -= 1
        previous_ranks = self._ranking(version - 1).select(
            "label", F.col("place").alias("old_place")
        )
        return self._ranking(version).join(previous_ranks, "label", "left")

    def publish(self, folder: str) -> None:
        """Overwrite `folder` with `label,best_k` lines in descending score order."""
        sorted_scores = sort_rows(self._best.read(), [F.desc("best_k"), "label"])
        write_lines(sorted_scores, folder, join_fields(["label", "best_k"]))

    def unused_paths(self) -> list[str]:
        """Return obsolete paths from earlier runs that readers no longer need."""
        versions = map(
            int, filesystem.list_folder(self._spark, f"{self._folder}/rankings")
        )
        expired_paths = [
            self._path(version)
            for version in versions
            if version < self._best.version - 2
        ]
        return expired_paths + self._best.unused_paths()

    def _store_ranking(self) -> None:
        """Write the current ranking snapshot if missing, including after an interrupted run."""
        path = self._path(self._best.version)
        if self._best.version and not filesystem.is_finished(self._spark, path):
            rank_labels(self._best.read()).write.mode("overwrite").parquet(path)
            filesystem.mark_finished(self._spark, path)

    def _ranking(self, version: int) -> DataFrame:
        paths = [self._path(version)] if version > 0 else []
        return self._spark.read.schema(
            "label string, best_k bigint, place bigint"
        ).parquet(*paths)

    def _path(self, version: int) -> str:
        return f"{self._folder}/rankings/{version}"


def batch_by_line_id(lines: DataFrame, n_batches: int) -> Column:
    """Return an expression that assigns lines to similarly sized batches by ascending `line_id`.

    Each batch name contains its index and last line ID, so the names change with the input.
    """
    quantiles = [i / n_batches for i in range(1, n_batches)]
    cut_points, max_id = lines.agg(
        F.percentile_approx("line_id", quantiles), F.max("line_id")
    ).first()
    upper_bounds = [*(cut_points or []), max_id]
    batch_index = sum(
        (F.col("line_id") > bound).cast("int") for bound in upper_bounds[:-1]
    )
    return F.get(
        F.lit([f"{i:04d}-to-{bound}" for i, bound in enumerate(upper_bounds)]),
        batch_index,
    )


def batch_fingerprint() -> Column:
    """Return a row count and ID checksum aggregate that detects added, removed or replaced lines."""
    checksum = F.zeroifnull(F.sum(F.hash("line_id")))
    return F.format_string("%d lines (%x)", F.count("*"), checksum)
