"""An incrementally maintained join of records and roster names, with a per-batch change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.formats import ENTRY_ORDER, parse_complete_records, parse_lookup_entries
from linemill.functions.fields import is_blank
from linemill.operators.joins import Lookup, lookup_join
from linemill.operators.lines import union_labelled
from linemill.plans.incremental import batch_fingerprint
from linemill.sources.layers import Layers
from linemill.sources.merged_table import MergedTable, MergeRule, is_new_batch
from linemill.sources.scratch import new_scratch_path
from linemill.sources.tables import overwrite_table

_NAME_SCHEMA = (
    "key string, entry struct<file_time: timestamp, line_id: bigint, name: string>"
)
_JOINED_ROW_TYPE = (
    "struct<number: int, key: string, name: string, f1: string, f2: string>"
)
_RECORD_SCHEMA = "line_id bigint, key string, f1 string, f2 string"
_PART_SCHEMAS = {
    "names": f"{_NAME_SCHEMA}, old_name string",
    "records": f"{_RECORD_SCHEMA}, file_time timestamp",
    "changes": f"number int, batch string, {_RECORD_SCHEMA}, change string, "
    "old_name string, new_name string",
}


class JoinedRecords:
    """A materialized join of all records to current student names. Supports one writer at a time.

    Parsing matches the lookup join: empty fields are dropped, the latest roster line per key wins,
    and a blank name deletes the student. Records are deduplicated by `line_id`.

    Each batch is first committed as one of the folder's `Layers`, containing its name updates, its
    new records (matched or not) and its changes. That layer is then merged into the names and
    joined tables; if the run is interrupted, the next run completes the merge. Existing records
    are never rewritten, and are rejoined only when a name changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._newest_entry = MergeRule(_NAME_SCHEMA, ["key"], {"entry": F.max("entry")})
        self._names = MergedTable(spark, f"{folder}/names", self._newest_entry)
        latest_row_rule = MergeRule(
            f"line_id bigint, row {_JOINED_ROW_TYPE}",
            ["line_id"],
            {"row": F.max("row")},
        )
        self._joined = MergedTable(spark, f"{folder}/joined", latest_row_rule)
        self._layers = Layers(spark, folder)
        self._stored = self._layers.finished()
        self._stamps = {
            meta["batch"]: meta["stamp"]
            for meta in map(self._layers.note, self._stored)
        }

    def merge(self, batch_name: str, students: DataFrame, records: DataFrame) -> bool:
        """Merge a named batch of both inputs; return False if it was already applied.

        Reusing an applied batch name with different lines is an error.
        """
        lines = union_labelled({True: students, False: records}, "is_student")
        return self._merge(
            lines, batch_name, *lines.agg(*_batch_summary_aggs()).first()
        )

    def merge_all(
        self, batch_expr: Column, students: DataFrame, records: DataFrame
    ) -> list[str]:
        """Merge one batch per value of `batch_expr`, in name order; return the new batch names.

        The input is staged once, partitioned by batch, so each merge reads only its own partition.
        """
        lines = union_labelled({True: students, False: records}, "is_student")
        lines = lines.withColumn("batch", batch_expr.cast("string"))
        summaries = sorted(lines.groupBy("batch").agg(*_batch_summary_aggs()).collect())
        new_batches = [
            row
            for row in summaries
            if is_new_batch(self._folder, self._stamps, *row[:2])
        ]
        batch_names = [row.batch for row in new_batches]
        pending = lines.where(F.col("batch").isin(batch_names))
        pending = overwrite_table(
            pending, new_scratch_path(self._spark, "batches"), split_by=["batch"]
        )
        self._catch_up()
        for row in new_batches:
            self._merge(pending.where(F.col("batch") == row.batch), *row)
        return batch_names

    def read(self) -> DataFrame:
        """Return the current join result as (line_id, key, name, f1, f2)."""
        rows = self._joined.read().select("line_id", "row.*")
        return rows.where(F.isnotnull("name")).drop("number")

    def changes(self, since: int = 0) -> DataFrame:
        """Return the change feed from batch number `since` onward.

        The columns are (number, batch, line_id, key, f1, f2, change, old_name, new_name). Batches
        are numbered from 0 in the order applied. A record is added to the join (`insert`), removed
        from it (`delete`) or renamed (`update`). `old_name` is null for inserts and `new_name` is
        null for deletes.
        """
        return self._read("changes", *self._stored[since : self._joined.version])

    def unused_paths(self) -> list[str]:
        """Return obsolete paths from earlier runs that readers no longer need."""
        uncommitted_layers = sorted(
            set(self._layers.names()) - set(self._layers.finished())
        )
        superseded_paths = self._names.unused_paths() + self._joined.unused_paths()
        return [*map(self._layers.path, uncommitted_layers), *superseded_paths]

    def _merge(
        self, lines: DataFrame, batch_name: str, fingerprint: str, *time_range: int
    ) -> bool:
        self._catch_up()
        if not is_new_batch(self._folder, self._stamps, batch_name, fingerprint):
            return False
        previous_layer = self._stored[-1] if self._stored else None
        layer = self._layers.begin(previous_layer)

        def materialize(part: str, df: DataFrame) -> DataFrame:
            df.select(self._read(part).columns).write.parquet(f"{layer.path}/{part}")
            return self._read(part, layer.name)

        name_updates = materialize(
            "names", self._newer_names(lines.where("is_student"))
        )
        new_records = materialize(
            "records", self._new_records(lines.where(~F.col("is_student")), *time_range)
        )
        batch_columns = {"number": F.lit(len(self._stored)), "batch": F.lit(batch_name)}
        materialize(
            "changes",
            self._changes(name_updates, new_records).withColumns(batch_columns),
        )

        self._layers.commit(
            layer, {"batch": batch_name, "stamp": fingerprint}, previous_layer
        )
        self._stored.append(layer.name)
        self._stamps[batch_name] = fingerprint
        self._catch_up()
        return True

    def _newer_names(self, students: DataFrame) -> DataFrame:
        """Return (key, entry, old_name) for keys that are new or have a newer roster entry."""
        entry = F.struct(*ENTRY_ORDER, "name").alias("entry")
        latest_entries = self._newest_entry.apply(
            parse_lookup_entries(students).select("key", entry)
        )
        joined = latest_entries.join(
            self._names.read().toDF("key", "old"), "key", "left"
        )
        updates = joined.where(F.isnull("old") | (F.col("entry") > F.col("old")))
        return updates.withColumn("old_name", _null_if_blank("old.name"))

    def _new_records(self, lines: DataFrame, *time_range: int) -> DataFrame:
        # Duplicates share a file_time, so Parquet predicate pushdown can skip other time ranges.
        in_time_range = F.col("file_time").between(
            *(F.timestamp_micros(F.lit(t)) for t in time_range)
        )
        existing = self._read("records", *self._stored).where(in_time_range)
        return (
            parse_complete_records(lines)
            .dropDuplicates(["line_id"])
            .join(existing, "line_id", "left_anti")
        )

    def _changes(self, name_updates: DataFrame, new_records: DataFrame) -> DataFrame:
        old_name = F.col("old_name")
        new_name = F.col("new_name")
        entry_name = _null_if_blank("entry.name").alias("new_name")
        current_names = self._newest_entry.apply(
            self._names.read().union(name_updates.drop("old_name"))
        )
        changes = lookup_join(
            new_records, current_names.select("key", entry_name).dropna(), "key"
        )
        changes = changes.withColumn("old_name", F.lit(None).cast("string"))

        changed_names = Lookup(
            name_updates.select("key", old_name, entry_name).where(
                ~old_name.eqNullSafe(new_name)
            ),
            "key",
        )
        if changed_names.n_rows:
            changes = changes.unionByName(
                changed_names.join(self._read("records", *self._stored))
            )
        change_type = (
            F.when(old_name.isNull(), "insert")
            .when(new_name.isNull(), "delete")
            .otherwise("update")
        )
        return changes.withColumn("change", change_type)

    def _catch_up(self) -> None:
        """Merge the last committed batch, if pending, into the names table, then the joined one."""
        if self._joined.version < len(self._stored):
            batch_number = len(self._stored) - 1
            layer = self._stored[-1]
            self._names.merge_numbered(batch_number, self._read("names", layer))
            row = F.struct("number", "key", F.col("new_name").alias("name"), "f1", "f2")
            self._joined.merge_numbered(
                batch_number, self._read("changes", layer).withColumn("row", row)
            )

    def _read(self, part: str, *layers: str) -> DataFrame:
        paths = (self._layers.path(name, part) for name in layers)
        return self._spark.read.schema(_PART_SCHEMAS[part]).parquet(*paths)


def _batch_summary_aggs() -> list[Column]:
    """Return aggregates for a batch's fingerprint and its min and max file time in microseconds."""
    time_bounds = (
        F.zeroifnull(agg_fn(F.unix_micros("file_time"))) for agg_fn in (F.min, F.max)
    )
    return [batch_fingerprint(), *time_bounds]


def _null_if_blank(col_name: str) -> Column:
    return F.when(~is_blank(col_name), F.col(col_name))
