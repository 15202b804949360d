"""Hash-based sampling that keeps or drops whole keys, so samples of two tables remain joinable."""

from pyspark.sql import DataFrame

from linemill.functions.hashing import hash_fraction


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for about `fraction` of the keys, chosen deterministically by key and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie from 0 to 1, not {fraction}")
    return df.where(hash_fraction(key, seed) < fraction)
