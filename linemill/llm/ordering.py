"""Range-partition a corpus by document id, using boundaries that depend only on the data."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.tasks import ROW_BYTES, sanitized_text
from linemill.operators.scans import ScanSpec, scan_in_order
from linemill.sources.scratch import checkpoint_with_metrics

_MAX_RANGES = 100_000


def range_partition_by_id(docs: DataFrame, range_bytes: int) -> DataFrame:
    """Return (range_no, doc_id, text) in ascending id order, with one range per partition.

    A range holds about `range_bytes` of text, or more if needed to stay within 100,000 ranges.
    Unlike the sampled boundaries of a sort, the ranges are deterministic across runs and clusters.
    Null ids sort last. Rows with the same id are ordered by a hash of their text, and even
    identical rows are distributed across ranges. The texts are read twice and shuffled once.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), sanitized_text()).withColumn(
        "place", _sort_key()
    )
    size_bytes = F.sum(F.octet_length("text") + ROW_BYTES)
    key_sizes = rows.groupBy("place").agg(size_bytes.alias("size"))
    key_sizes, metrics = checkpoint_with_metrics(
        key_sizes, total=F.zeroifnull(F.sum("size"))
    )
    target_bytes = max(range_bytes, math.ceil(metrics["total"] / _MAX_RANGES))

    running_totals = scan_in_order(
        key_sizes, ["place"], ScanSpec(running_sums={"through": F.col("size")})
    )
    boundary_rows = (
        running_totals.where(F.col("through") % target_bytes < F.col("size"))
        .select("place")
        .collect()
    )
    boundaries = docs.sparkSession.sparkContext.broadcast(
        np.array(sorted(boundary_rows), bytes).ravel()
    )

    @F.arrow_udf("int")
    def assign_range(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries.value, np.array(sort_keys, bytes)), pa.int32()
        )

    return (
        rows.withColumn("range_no", assign_range("place"))
        .repartitionById(len(boundary_rows) + 1, "range_no")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "place")
        .select("range_no", "doc_id", "text")
    )


def _sort_key() -> Column:
    """Build a string key that sorts by (id with nulls last, text hash, input partition)."""

    def to_padded_hex(value: Column) -> Column:
        return F.lpad(F.hex(value), 16, "0")

    unsigned_id = F.col("doc_id").bitwiseXOR(-(2**63))
    return F.concat(
        F.coalesce(to_padded_hex(unsigned_id), F.lit("~")),
        to_padded_hex(F.xxhash64("text")),
        F.hex(F.spark_partition_id()),
    )
