"""Deterministic, hash-based pseudo-random values that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket index in [0, `n_buckets`)."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")


def hash_fraction(column: Column | str, seed: int = 0) -> Column:
    """Hash a column to a uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 64 - _FRACTION_BITS)
    return bits / float(1 << _FRACTION_BITS)
