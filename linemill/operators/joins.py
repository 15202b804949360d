"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from linemill.operators.sketches import build_bloom_filter, apply_bloom_filter
from linemill.operators.skew import compute_salt_grids, salt_join_side
from linemill.session import (
    get_broadcast_limit,
    get_sample_fraction,
    get_shuffle_partitions,
)
from linemill.sources.scratch import checkpoint, checkpoint_with_metrics

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    samples: Sequence[DataFrame] = (),
) -> DataFrame:
    """Run a many-to-many shuffle join (`inner`, `left` or `full`), salting hot keys.

    Each key with a large share of the input or output rows is spread over a salt grid; other keys
    are not replicated. Detecting hot keys costs an extra scan of both inputs, unless the caller
    provides `samples` of both.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    fraction = get_sample_fraction(left.sparkSession)
    samples = samples or (left.sample(fraction, seed=1), right.sample(fraction, seed=0))
    salt_grids = compute_salt_grids(*samples, keys)
    if salt_grids is None:
        return left.join(right, keys, how)

    left = salt_join_side(left, keys, salt_grids, is_left=True, copies="_left_copies")
    right = salt_join_side(
        right, keys, salt_grids, is_left=False, copies="_right_copies"
    )
    # Set the partition count explicitly: AQE coalesces by input size and ignores join output size.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    salted_keys = [*keys, "_row", "_column"]
    left, right = (
        side.repartition(n_partitions, *salted_keys) for side in (left, right)
    )
    joined_df = left.join(right.hint("merge"), salted_keys, how)

    # A row is replicated only if its key appears in the other side's sample, so a replica with no
    # match in its grid cell must not be emitted as an unmatched row.
    is_matched = F.isnotnull("_left_copies") & F.isnotnull("_right_copies")
    is_unreplicated = F.coalesce("_left_copies", "_right_copies") == 1
    result_df = joined_df.where(is_matched | is_unreplicated)
    return result_df.drop("_row", "_column", "_left_copies", "_right_copies")


class Lookup:
    """A lookup table that is checkpointed and sized once, then joined to larger tables.

    It is broadcast if its size is within the session's broadcast limit. Otherwise the join falls
    back to a shuffle join that salts the larger table's hot keys.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str]) -> None:
        self._keys = [on] if isinstance(on, str) else list(on)
        row_bytes = sum(
            (_estimate_value_bytes(rows[f.name], f.dataType) for f in rows.schema),
            _BYTES_PER_ROW,
        )
        self.rows, metrics = checkpoint_with_metrics(
            rows, rows=F.count("*"), bytes=F.sum(row_bytes)
        )
        self.n_rows = metrics["rows"]
        self.is_small = (metrics["bytes"] or 0) <= get_broadcast_limit(
            rows.sparkSession
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup's columns to `facts`; `how` is `inner` or `left`."""
        if how not in ("inner", "left"):
            raise ValueError(f"unsupported join type {how!r}")
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self._keys, how)
        return salted_join(facts, self.rows.hint("merge"), self._keys, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a lookup table, usually the smaller of the two. See `Lookup`."""
    return Lookup(lookup, on).join(facts, how)


def semi_join(facts: DataFrame, other_df: DataFrame, on: str) -> DataFrame:
    """Return each row of `facts` whose key is in `other_df` once, regardless of duplicate matches."""
    return lookup_join(facts, other_df.select(on).distinct(), on).select(facts.columns)


def sparse_join(
    facts: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner `lookup_join` optimized for inputs in which most rows have no match.

    If `other_df` is too large to broadcast, each side is prefiltered with a Bloom filter of the
    other's join keys. The filters have no false negatives, and only rows that pass are shuffled.
    """
    lookup = Lookup(other_df, keys)
    if lookup.is_small:
        return lookup.join(facts)
    candidates = checkpoint(_prefilter_by_join_keys(facts, lookup.rows, keys))
    return lookup_join(
        candidates, _prefilter_by_join_keys(lookup.rows, candidates, keys), keys
    )


def _prefilter_by_join_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose join keys are in `other_df`, plus a few Bloom filter false positives."""
    key_hash = F.xxhash64(*keys).alias("_code")
    bloom_filter = checkpoint(build_bloom_filter(other_df.select(key_hash), "_code"))
    return apply_bloom_filter(rows.select("*", key_hash), "_code", bloom_filter).drop(
        "_code"
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size in a broadcast table, in bytes."""
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in kind), F.lit(0)
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, AtomicType):
        payload_bytes = F.lit(0)
    else:
        raise TypeError(f"a lookup cannot hold a column of type {kind.simpleString()}")
    return F.coalesce(payload_bytes, F.lit(0)) + _BYTES_PER_VALUE
