"""Streaming jobs that incrementally merge micro-batches into a keyed table."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linemill.formats import (
    ENTRY_ORDER,
    parse_dated_records,
    parse_lookup_entries,
    parse_valid_scores,
)
from linemill.functions.times import utc_date, utc_week
from linemill.operators.ordering import top_rows
from linemill.reports.words import occurrences
from linemill.sources.merged_table import MergedTable, MergeRule
from linemill.sources.tables import LINE_SCHEMA
from linemill.streaming.job import StreamJob


class TableStream(StreamJob):
    """Base class for streams that merge each micro-batch into the `MergedTable` at `<folder>/table`."""

    def read(self) -> DataFrame:
        return self._open_table().read()

    def unused_paths(self) -> list[str]:
        return self._open_table().unused_paths()

    def _open_table(self) -> MergedTable:
        return MergedTable(self.spark, f"{self.folder}/table", self._rule())

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(partial(self._take, self._open_table()))

    def _take(self, table: MergedTable, lines: DataFrame, batch_id: int) -> None:
        table.merge_numbered(batch_id, self._changes(lines))

    @abstractmethod
    def _rule(self) -> MergeRule:
        """Return the table's schema, merge keys and aggregations."""

    @abstractmethod
    def _changes(self, lines: DataFrame) -> DataFrame:
        """Transform a micro-batch of lines into the rows to merge into the table."""


class RunningWordCounts(TableStream):
    """Maintain running (word, cnt) totals. Empty tokens are counted, as in the batch word count."""

    def _rule(self) -> MergeRule:
        return MergeRule("word string, cnt bigint", ["word"], {"cnt": F.sum("cnt")})

    def _changes(self, lines: DataFrame) -> DataFrame:
        return occurrences(lines, keep_empty=True).withColumn("cnt", F.lit(1))


class WeeklyWordCounts(TableStream):
    """Maintain (week_start, word, cnt). A late-arriving file updates the week it was written in."""

    def _rule(self) -> MergeRule:
        schema = "week_start date, word string, cnt bigint"
        return MergeRule(schema, ["week_start", "word"], {"cnt": F.sum("cnt")})

    def _changes(self, lines: DataFrame) -> DataFrame:
        week_start = utc_week("file_time").alias("week_start")
        return occurrences(lines, week_start).withColumn("cnt", F.lit(1))


class LatestNames(TableStream):
    """Maintain the latest name per key as (key, name, file_time, n_lines).

    An older line that arrives late only increments the count.
    """

    def read(self) -> DataFrame:
        return super().read().select("key", "entry.name", "entry.file_time", "n_lines")

    def _rule(self) -> MergeRule:
        entry_type = "struct<file_time: timestamp, line_id: bigint, name: string>"
        return MergeRule(
            f"key string, entry {entry_type}, n_lines bigint",
            ["key"],
            {"entry": F.max("entry"), "n_lines": F.sum("n_lines")},
        )

    def _changes(self, lines: DataFrame) -> DataFrame:
        entry = F.struct(*ENTRY_ORDER, "name")
        return parse_lookup_entries(lines).withColumns(
            {"entry": entry, "n_lines": F.lit(1)}
        )


class DailyMarks(TableStream):
    """Maintain daily mark statistics as (exam_date, subject, n_marks, mean_mark, n_late).

    A record written more than `grace_days` after its exam is late. Late records are excluded from
    `n_marks` and `mean_mark` and quarantined in `<folder>/late`.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 7) -> None:
        super().__init__(spark, folder)
        self._is_late = F.datediff(utc_date("file_time"), "exam_date") > grace_days

    def read(self) -> DataFrame:
        mean_mark = F.try_divide("mark_sum", "n_marks").alias("mean_mark")
        return (
            super()
            .read()
            .select("exam_date", "subject", "n_marks", mean_mark, "n_late")
        )

    def late_records(self) -> DataFrame:
        """Return the raw rows that were quarantined as late."""
        return self._read_batches("late", LINE_SCHEMA)

    def _rule(self) -> MergeRule:
        return MergeRule(
            "exam_date date, subject string, n_marks bigint, mark_sum bigint, n_late bigint",
            ["exam_date", "subject"],
            {name: F.sum(name) for name in ("n_marks", "mark_sum", "n_late")},
        )

    def _changes(self, lines: DataFrame) -> DataFrame:
        on_time = (~self._is_late).cast("int")
        return parse_dated_records(lines).withColumns(
            {
                "n_marks": on_time,
                "mark_sum": on_time * F.col("mark"),
                "n_late": 1 - on_time,
            }
        )

    def _take(self, table: MergedTable, lines: DataFrame, batch_id: int) -> None:
        late_df = parse_dated_records(lines).where(self._is_late).select(lines.columns)
        self._write_batch(late_df, "late", batch_id)
        super()._take(table, lines, batch_id)


class LiveLeaderboard(TableStream):
    """Publish the top `size` labels as (pos, label, best_k) to `<folder>/leaderboard`.

    Only the top rows of each micro-batch are stored. A label's best score never decreases, so a
    score outside the top of its own batch can never reach the leaderboard.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = 100) -> None:
        super().__init__(spark, folder)
        self._size = size

    def read(self) -> DataFrame:
        return self._read_batches("leaderboard", "pos int, label string, best_k bigint")

    def _rule(self) -> MergeRule:
        return MergeRule(
            "label string, best_k bigint", ["label"], {"best_k": F.max("best_k")}
        )

    def _changes(self, lines: DataFrame) -> DataFrame:
        return self._top(
            parse_valid_scores(lines).groupBy("label").agg(F.max("k").alias("best_k"))
        )

    def _take(self, table: MergedTable, lines: DataFrame, batch_id: int) -> None:
        super()._take(table, lines, batch_id)
        self._top(table.read()).write.mode("overwrite").parquet(
            f"{self.folder}/leaderboard"
        )

    def _top(self, best_scores: DataFrame) -> DataFrame:
        return top_rows(best_scores, [F.desc("best_k"), "label"], self._size)
