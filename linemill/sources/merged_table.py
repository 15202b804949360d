"""A keyed Parquet table with exactly-once batch merges."""

from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from linemill.errors import TableStateError
from linemill.sources import filesystem
from linemill.sources.layers import Layers, select_layers_to_compact
from linemill.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same key are aggregated into one.

    `aggregates` maps every non-key column to an aggregate of that column. Each aggregate must be
    associative and commutative, like `sum`, `min`, `max` and `max_by`.
    """

    schema: str
    keys: Sequence[str]
    aggregates: Mapping[str, Column]

    def apply(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate to one row per key, also grouping by any `extra_keys`."""
        agg_columns = [
            aggregate.alias(name) for name, aggregate in self.aggregates.items()
        ]
        return df.groupBy(*extra_keys, *self.keys).agg(*agg_columns)


def is_new_batch(
    folder: str, fingerprints: Mapping[str, str], batch: str, fingerprint: str
) -> bool:
    """Return whether a batch is absent from `fingerprints`. Raise on a fingerprint mismatch."""
    stored_fingerprint = fingerprints.get(batch)
    if stored_fingerprint not in (None, fingerprint):
        raise TableStateError(
            f"batch {batch} of {folder} was applied as {stored_fingerprint} and is now {fingerprint}; "
            "give the new rows a batch of their own"
        )
    return stored_fingerprint is None


class MergedTable:
    """An incrementally updated table with one row per key. Supports one writer at a time.

    Rewriting a large table for every small batch would cause heavy write amplification, so the
    table is merge-on-read: each batch is written as a layer (see `Layers`) of only the changed keys.

    A named batch carries a fingerprint of its content. Replaying a name with the same fingerprint
    is a no-op; replaying it with a different fingerprint raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str, rule: MergeRule) -> None:
        self._spark = spark
        self._folder = folder
        self._rule = rule
        self._layers = Layers(spark, folder)
        self._newest = self._layers.newest()
        self._sizes: dict[str, int] = self._layers.note(self._newest).get("layers", {})
        self._stamps_in = {
            name: self._layers.note(name)["batches"] for name in self._sizes
        }
        self._written: dict[str, filesystem.ManagedFolder] = {}

    @property
    def version(self) -> int:
        """The number of batches applied so far."""
        return sum(self._sizes.values())

    @property
    def stamps(self) -> dict[str, str]:
        """The fingerprint of each named batch that has been applied."""
        return dict(ChainMap(*self._stamps_in.values()))

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable until two more batches are applied."""
        df = self._read_layers(self._sizes)
        return df if len(self._sizes) <= 1 else self._rule.apply(df).select(df.columns)

    def is_new(self, batch: str, fingerprint: str) -> bool:
        """Return whether a batch has yet to be applied. Raise on a fingerprint mismatch."""
        return is_new_batch(self._folder, self.stamps, batch, fingerprint)

    def merge(self, batch: str, changes: DataFrame, fingerprint: str = "") -> bool:
        """Merge a named batch; return False if it was already applied."""
        if is_new := self.is_new(batch, fingerprint):
            self._commit(self._rule.apply(changes), {batch: fingerprint})
        return is_new

    def merge_numbered(self, batch_id: int, changes: DataFrame) -> None:
        """Merge a micro-batch idempotently. IDs count up from 0, so no batch names accumulate."""
        if batch_id > self.version:
            raise TableStateError(
                f"{self._folder} lacks the batches before number {batch_id}"
            )
        if batch_id == self.version:
            self._commit(self._rule.apply(changes), {})

    def merge_all(self, changes: DataFrame, fingerprints: Mapping[str, str]) -> None:
        """Merge the new batches listed in `fingerprints`, in name order.

        The `batch` column assigns each row to a batch. The input is read and aggregated once,
        regardless of the number of batches.
        """
        staging_path = new_scratch_path(self._spark, "batches")
        self._rule.apply(changes, "batch").write.partitionBy("batch").parquet(
            staging_path
        )
        folders = {
            unquote(name): name
            for name in filesystem.list_folder(self._spark, staging_path)
        }
        for batch, fingerprint in sorted(fingerprints.items()):
            folder = folders.get(f"batch={batch}")
            batch_df = self._read([f"{staging_path}/{folder}"] if folder else [])
            if self.is_new(batch, fingerprint):
                self._commit(batch_df, {batch: fingerprint})

    def unused_paths(self) -> list[str]:
        """Return the paths of obsolete layers, which are safe to delete while no job is writing.

        Each run deletes its own obsolete layers; those from earlier runs are left to the operator.
        """
        return self._layers.unused_paths()

    def _commit(self, df: DataFrame, fingerprints: dict[str, str]) -> None:
        compacted = select_layers_to_compact(self._sizes)
        if compacted:
            df = self._rule.apply(df.unionByName(self._read_layers(compacted)))
        layer = self._layers.begin(self._newest)
        df.write.mode("append").parquet(layer.path)

        batch_counts = {
            name: count for name, count in self._sizes.items() if name not in compacted
        }
        batch_counts[layer.name] = self.version + 1 - sum(batch_counts.values())
        fingerprints = dict(
            ChainMap(fingerprints, *(self._stamps_in[name] for name in compacted))
        )
        manifest = {
            "layers": batch_counts,
            "absorbed": compacted,
            "batches": fingerprints,
        }
        self._layers.commit(layer, manifest, self._newest)

        self._newest, self._sizes, self._written[layer.name] = (
            layer.name,
            batch_counts,
            layer,
        )
        self._stamps_in = {
            name: self._stamps_in.get(name, fingerprints) for name in batch_counts
        }
        for name in self._written.keys() - batch_counts - set(compacted):
            self._written.pop(name).delete()

    def _read_layers(self, names: Iterable[str]) -> DataFrame:
        return self._read(map(self._layers.path, names))

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._rule.schema).parquet(*paths)
