"""Compact the small files in a landing zone into a table of fewer, larger files."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.errors import CorruptInputError
from linemill.operators.scans import ScanSpec, scan_in_order
from linemill.sources.file_tree import FileTree
from linemill.sources.filesystem import check_no_path_overlap
from linemill.sources.layers import Layers
from linemill.sources.scratch import checkpoint, checkpoint_with_metrics

DEFAULT_TARGET_BYTES = 256 * 1024 * 1024

_SCHEMAS = {
    "lines": "file_path string, line_no bigint, line string",
    "files": "file_path string, n_bytes bigint, n_lines bigint",
}


class CompactedFiles:
    """A table of the lines from all compacted files, with their source paths and line numbers.

    Each run commits one of the table's `Layers`, containing both the lines and a manifest of their
    source files. Each file is therefore compacted atomically and exactly once, even if a run is
    interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._layers = Layers(spark, folder)
        self._newest = self._layers.newest()
        self._text_bytes: dict[str, int] = self._layers.note(self._newest).get(
            "layers", {}
        )

    def pack(
        self,
        root: str,
        subfolder: str = "",
        *,
        target_bytes: int = DEFAULT_TARGET_BYTES,
        rejects: str | None = None,
    ) -> int:
        """Compact the new files under a subfolder of `root` and return how many were added.

        Source files are identified by their path relative to `root` and are not modified. Each
        output file holds whole source files that are adjacent in path order, totalling about
        `target_bytes` of text. Only the file listing is shuffled, never the lines.

        A file is rejected if it is `corrupt` or its size has `changed` since it was compacted.
        Rejected files add no rows and are listed in the Parquet folder `rejects`, which is
        overwritten. If `rejects` is None, any rejected file fails the run before it writes output.
        """
        if target_bytes < 1:
            raise ValueError("the target size must be positive")
        output_paths = [self._folder] if rejects is None else [self._folder, rejects]
        check_no_path_overlap(
            self._spark, output_paths, [posixpath.join(root, subfolder)]
        )

        tree = FileTree(self._spark, root)
        compacted = self.files().select(
            "file_path", F.col("n_bytes").alias("packed_bytes")
        )
        candidates = tree.files(subfolder).join(compacted, "file_path", "left")
        candidates = checkpoint(
            candidates.where(~F.col("n_bytes").eqNullSafe(F.col("packed_bytes")))
        )
        new_files, metrics = checkpoint_with_metrics(
            tree.text_sizes(candidates.where(F.isnull("packed_bytes"))),
            n_sound=F.count("text_bytes"),
            text_bytes=F.sum("text_bytes"),
        )
        corrupt = new_files.where(F.isnull("text_bytes")).select(
            "file_path", F.lit("corrupt")
        )
        changed = candidates.where(F.isnotnull("packed_bytes")).select(
            "file_path", F.lit("changed")
        )
        _quarantine_or_raise(
            corrupt.union(changed).toDF("file_path", "reason"), rejects
        )

        if metrics["n_sound"]:
            self._add(
                tree,
                new_files.where(F.isnotnull("text_bytes")),
                metrics["text_bytes"],
                target_bytes,
            )
        return metrics["n_sound"]

    def lines(self) -> DataFrame:
        """Return (file_path, line_no, line), with lines numbered from 1 within each file."""
        return self._read("lines", self._text_bytes)

    def files(self) -> DataFrame:
        """Return (file_path, n_bytes, n_lines) for every compacted file, including empty ones."""
        return self._read("files", self._text_bytes)

    def unused_paths(self) -> list[str]:
        """Return the paths of obsolete layers, which are safe to delete while no job is writing."""
        return self._layers.unused_paths()

    def _add(
        self, tree: FileTree, files: DataFrame, text_bytes: int, target_bytes: int
    ) -> None:
        """Write a layer, merging in any under half the target size so they do not accumulate."""
        small_layers = [
            name for name, size in self._text_bytes.items() if size < target_bytes / 2
        ]
        n_partitions = max(-(-text_bytes // target_bytes), 1)
        lines = tree.lines(_partition_by_size(files, n_partitions, text_bytes))
        layer = self._layers.begin(self._newest)
        lines = (
            lines.union(self._read("lines", small_layers)).coalesce(n_partitions)
            if small_layers
            else lines
        )
        lines.write.parquet(f"{layer.path}/lines")

        line_counts = self._read("lines", [layer.name]).groupBy("file_path").count()
        existing_files = self._read("files", small_layers).drop("n_lines")
        manifest = (
            files.select(existing_files.columns)
            .union(existing_files)
            .join(line_counts, "file_path", "left")
        )
        manifest = manifest.select(
            *existing_files.columns, F.zeroifnull("count").alias("n_lines")
        )
        manifest.hint("rebalance").write.parquet(f"{layer.path}/files")

        layer_sizes = {
            name: size
            for name, size in self._text_bytes.items()
            if name not in small_layers
        }
        layer_sizes[layer.name] = text_bytes + sum(
            self._text_bytes[name] for name in small_layers
        )
        self._layers.commit(
            layer, {"layers": layer_sizes, "absorbed": small_layers}, self._newest
        )
        self._newest, self._text_bytes = layer.name, layer_sizes

    def _read(self, part: str, layers: Iterable[str]) -> DataFrame:
        paths = (self._layers.path(name, part) for name in layers)
        return self._spark.read.schema(_SCHEMAS[part]).parquet(*paths)


def _partition_by_size(
    files: DataFrame, n_partitions: int, total_bytes: int
) -> DataFrame:
    """Assign files to partitions in path order, balancing the partitions by text size."""
    scan_spec = ScanSpec(running_sums={"through": F.col("text_bytes")})
    midpoint = F.col("through") - F.col("text_bytes") / 2
    partition_id = F.floor(midpoint * n_partitions / (total_bytes + 1)).cast("int")
    with_offsets = scan_in_order(files, ["file_path"], scan_spec)
    return with_offsets.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("file_path")


def _quarantine_or_raise(rejected: DataFrame, folder: str | None) -> None:
    if folder is not None:
        rejected.hint("rebalance").write.mode("overwrite").parquet(folder)
    elif first_reject := rejected.first():
        raise CorruptInputError(f"{first_reject.reason}: {first_reject.file_path}")
