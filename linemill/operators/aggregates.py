"""Grouped aggregations. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import lookup_join
from linemill.sources.scratch import checkpoint


def sum_by_key(
    df: DataFrame, key: str, value: str, *, strict: bool = True
) -> DataFrame:
    """Return the exact 64-bit sum per key as (key, n_lines, total).

    Partial sums use wide decimals, so only the final total can overflow and row order does not
    matter. An overflow fails the job if `strict`, and otherwise gives a null total.
    """
    decimal_sum = F.sum(F.col(value).cast("decimal(28, 0)"))
    total = decimal_sum.try_cast("bigint")
    if strict:
        message = F.format_string(
            "the total of key '%s' does not fit 64 bits: %s", key, decimal_sum
        )
        total = F.when(
            decimal_sum.isNotNull() & total.isNull(), F.raise_error(message)
        ).otherwise(total)
    return df.groupBy(key).agg(F.count("*").alias("n_lines"), total.alias("total"))


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values."""
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    latest = df.groupBy(key).agg(F.max(F.struct(*order_by, *other_cols)).alias("_last"))
    return latest.select(key, "_last.*").select(df.columns)


def with_group_total(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Add a per-key aggregate to every row without shuffling all of a key's rows to one task."""
    checkpointed = checkpoint(df)
    return lookup_join(checkpointed, checkpointed.groupBy(key).agg(agg_expr), key)
