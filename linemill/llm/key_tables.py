"""Look up each text's 64-bit keys in a table of any size and sum their values.

The table is partitioned by key range and is never broadcast. Each block of texts sends one packed
lookup request per partition. The partition responds with one packed row of partial sums, and the
responses are aggregated per block before being expanded to one row per text.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm import arrays, packed
from linemill.llm.tasks import (
    MIB,
    Batches,
    Columns,
    iter_rows,
    repartition_and_sort,
    map_batches,
    map_sorted_groups,
    one_row,
    rebatch_by_text_bytes,
)
from linemill.operators.joins import Lookup
from linemill.sources.scratch import ScratchTable

ENTRY_SCHEMA = "part bigint, load bigint, keys binary, values binary"

_TEXT_METADATA_SCHEMA = "block bigint, text_keys binary, lengths binary"
_REQUEST_SCHEMA = f"{_TEXT_METADATA_SCHEMA}, part bigint, keys binary, uses binary"
_RESPONSE_SCHEMA = f"{_TEXT_METADATA_SCHEMA}, sums binary"
_BLOCK_BYTES = 16 * MIB

# Returns the concatenated keys of a batch of texts and the key count per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def build_entry_rows(
    keys: np.ndarray, values: np.ndarray, loads: np.ndarray, n_parts: int
) -> Iterator[Columns]:
    """Yield `ENTRY_SCHEMA` rows from distinct keys, their value columns and expected lookup counts."""
    order = np.argsort(keys)
    for partition_id, positions in arrays.groups(
        packed.hash_partition_ids(keys[order], n_parts)
    ):
        indices = order[positions]
        yield one_row(
            part=partition_id,
            load=int(loads[indices].sum()),
            keys=packed.pack_ascending(keys[indices]),
            values=packed.pack(values[:, indices]),
        )


@dataclass(frozen=True)
class KeyTable:
    """A partitioned lookup table of stored `build_entry_rows` output and its value `names`."""

    entries: DataFrame
    n_parts: int
    names: Sequence[str]

    def sums(self, texts: DataFrame, keys_of: KeyExtractor) -> DataFrame:
        """Aggregate (text_key, text) rows by `text_key` into `n_keys` and one sum per value name.

        Keys missing from the table contribute zero to the sums. To handle skew from hot keys such
        as frequent words, partitions with far above average load are replicated so that several
        tasks share their requests.
        """
        loads = self.entries.groupBy("part").agg(F.sum("load").alias("load"))
        mean_load = loads.agg(F.sum("load") / self.n_parts).scalar()
        replica_counts = loads.select(
            "part", F.floor(F.col("load") / mean_load).alias("n_copies")
        )
        hot_partitions = Lookup(replica_counts.where(F.col("n_copies") > 1), "part")
        n_replicas = F.coalesce("n_copies", F.lit(1))

        requests = map_batches(
            texts,
            partial(_build_lookup_requests, keys_of, self.n_parts),
            _REQUEST_SCHEMA,
        )
        # Block boundaries may change on a task retry, so choose the replica by task, not by block.
        requests = hot_partitions.join(
            requests.withColumn("task", F.spark_partition_id()), "left"
        )
        requests = requests.withColumn("copy", F.col("task") % n_replicas)
        replica_ids = F.explode(F.sequence(F.lit(0), n_replicas - 1))
        entries = hot_partitions.join(self.entries.drop("load"), "left").withColumn(
            "copy", replica_ids
        )
        # The stride assigns the replicas of a partition to different tasks.
        salted_key = F.col("part") + F.col("copy") * (self.n_parts + 1)
        combined = entries.unionByName(requests, allowMissingColumns=True).withColumn(
            "cell", salted_key
        )

        partitioned = repartition_and_sort(
            combined, "cell", self.n_parts, F.isnull("values")
        )
        responses = map_sorted_groups(
            partitioned,
            "cell",
            partial(_serve_lookup_requests, len(self.names)),
            _RESPONSE_SCHEMA,
        )
        partial_sums = map_sorted_groups(
            repartition_and_sort(responses, "block", self.n_parts),
            "block",
            partial(_sum_responses, self.names),
            "text_key bigint, n_keys bigint, "
            + ", ".join(f"{name} double" for name in self.names),
        )
        totals = (F.sum(name).alias(name) for name in ("n_keys", *self.names))
        return ScratchTable(partial_sums.groupBy("text_key").agg(*totals), "sums").rows


def _build_lookup_requests(
    keys_of: KeyExtractor, n_parts: int, batches: Batches
) -> Iterator[Columns]:
    for block in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        keys, counts = keys_of(block["text"])
        text_keys = block["text_key"].to_numpy()
        text_indices = np.repeat(np.arange(len(block), dtype=np.int32), counts)
        block_id = zlib.crc32(text_keys, TaskContext.get().partitionId())
        for partition_id, positions in arrays.groups(
            packed.hash_partition_ids(keys, n_parts)
        ):
            distinct_keys, key_indices = arrays.factorize(keys[positions])
            run_offsets = arrays.run_offsets(text_indices[positions])
            yield one_row(
                block=block_id,
                part=partition_id,
                keys=packed.pack_ascending(distinct_keys),
                uses=packed.pack(key_indices),
                text_keys=packed.pack(
                    text_keys[text_indices[positions[run_offsets[:-1]]]]
                ),
                lengths=packed.pack(np.diff(run_offsets)),
            )


def _serve_lookup_requests(
    n_values: int, _: int, batches: Batches
) -> Iterator[Columns]:
    """Load a partition's entries, then yield one response per request. Entries must sort first."""
    # The last entry is a zero-valued sentinel for missing keys.
    keys = np.array([2**64 - 1], np.uint64)
    values = np.zeros((n_values, 1))
    for is_entry, rows in groupby(
        iter_rows(batches), lambda row: row["values"].is_valid
    ):
        if is_entry:
            rows = list(rows)
            keys = np.concatenate(
                [*(packed.unpack_ascending(row["keys"]) for row in rows), keys]
            )
            columns = (
                packed.unpack(row["values"], float).reshape(n_values, -1)
                for row in rows
            )
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            values = np.hstack([*columns, values])[:, order]
            continue
        for row in rows:
            requested_keys = packed.unpack_ascending(row["keys"])
            positions = np.searchsorted(keys, requested_keys)
            matched_values = values[
                :, np.where(keys[positions] == requested_keys, positions, -1)
            ]
            key_indices = packed.unpack(row["uses"])
            offsets = arrays.lengths_to_offsets(packed.unpack(row["lengths"]))
            sums = np.array(
                [
                    arrays.row_sums(field[key_indices], offsets)
                    for field in matched_values
                ]
            )
            text_metadata = {
                name: row[name].as_py() for name in ("block", "text_keys", "lengths")
            }
            yield one_row(**text_metadata, sums=packed.pack(sums))


def _sum_responses(names: Sequence[str], _: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        text_keys = np.concatenate([packed.unpack(blob) for blob in batch["text_keys"]])
        lengths = np.concatenate([packed.unpack(blob) for blob in batch["lengths"]])
        sums = [
            packed.unpack(blob, float).reshape(len(names), -1) for blob in batch["sums"]
        ]
        distinct_text_keys, text_indices = arrays.factorize(text_keys)
        yield {
            "text_key": distinct_text_keys,
            "n_keys": np.bincount(text_indices, lengths).astype(np.int64),
            **{
                name: np.bincount(text_indices, field)
                for name, field in zip(names, np.hstack(sums))
            },
        }
