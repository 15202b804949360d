"""Shared storage for updatable tables: numbered subfolders that are committed atomically."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from linemill.errors import TableStateError
from linemill.sources import filesystem

_LAYERS_PER_COMPACTION = 4
_STATE_FILE = "_state.json"


def select_layers_to_compact(batch_counts: Mapping[str, int]) -> list[str]:
    """Select the layers to compact with the next batch, given each layer's batch count.

    Compaction is size-tiered: four layers of equal size merge into one. As a result, n batches
    occupy O(log n) layers and each row is rewritten O(log n) times.
    """
    tier_size = 1
    while list(batch_counts.values()).count(tier_size) >= _LAYERS_PER_COMPACTION - 1:
        tier_size *= _LAYERS_PER_COMPACTION
    return [name for name, n_batches in batch_counts.items() if n_batches < tier_size]


class Layers:
    """The table layers stored under `<folder>/layers`. Supports one writer at a time.

    A layer is committed when it is marked finished, and its metadata becomes the table state.
    An interrupted job therefore never leaves a batch partially applied.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def path(self, *parts: str) -> str:
        """Return the path of a layer or of an entry inside it."""
        return "/".join([self._folder, "layers", *parts])

    def names(self) -> list[str]:
        """Return all layer names from oldest to newest, including uncommitted ones."""
        return filesystem.list_folder(self._spark, self.path())

    def finished(self) -> list[str]:
        """Return the committed layer names from oldest to newest."""
        return [
            n for n in self.names() if filesystem.is_finished(self._spark, self.path(n))
        ]

    def newest(self) -> str | None:
        """Return the name of the latest committed layer, or None if there is none."""
        names = reversed(self.names())
        return next(
            (n for n in names if filesystem.is_finished(self._spark, self.path(n))),
            None,
        )

    def note(self, name: str | None) -> dict:
        """Return a layer's commit metadata, or an empty dict if `name` is None (no commits yet)."""
        if name is None:
            return {}
        return json.loads(
            filesystem.read_small_file(self._spark, self.path(name, _STATE_FILE))
        )

    def unused_paths(self) -> list[str]:
        """Return the paths of layers not listed in the latest commit's `layers` or `absorbed`."""
        metadata = self.note(self.newest())
        referenced = {*metadata.get("layers", []), *metadata.get("absorbed", [])}
        return [self.path(name) for name in self.names() if name not in referenced]

    def begin(self, previous: str | None) -> filesystem.ManagedFolder:
        """Create an empty, uncommitted layer with the next version number after `previous`."""
        version = int(previous.partition("-")[0]) + 1 if previous else 1
        return filesystem.ManagedFolder(self._spark, self.path(), f"{version:010d}")

    def commit(
        self, layer: filesystem.ManagedFolder, metadata: dict, previous: str | None
    ) -> None:
        """Commit a layer, or raise if another layer has been committed since `previous`."""
        filesystem.write_small_file(
            self._spark, f"{layer.path}/{_STATE_FILE}", json.dumps(metadata)
        )
        if self.newest() != previous:
            raise TableStateError(f"another job has written to {self._folder}")
        filesystem.mark_finished(self._spark, layer.path)
