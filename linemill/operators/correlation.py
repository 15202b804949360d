"""Pairwise item correlations over a sparse table, using block matrix multiplication."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.hashing import hash_bucket
from linemill.operators.joins import Lookup, salted_join
from linemill.sources.scratch import checkpoint

# The sums needed for Pearson correlation, as the exponents (p, q) in sum(x**p * y**q).
_POWERS = {
    "n": (0, 0),
    "x": (1, 0),
    "y": (0, 1),
    "xx": (2, 0),
    "yy": (0, 2),
    "xy": (1, 1),
}


def item_correlations(
    df: DataFrame, *, fewest_keys: int = 3, block_size: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of each item pair over the keys that have a value for both.

    `df` has one (key, item, value) row per key and item, with small integer values. The result
    is (item_a, item_b, n_keys, correlation) with item_a < item_b, for items that share at least
    `fewest_keys` keys. The correlation is null if either item is constant.

    To avoid a row-level self-join, items are hashed into blocks of about `block_size`. Each key
    gets one vector per block, and each task multiplies its vectors as matrices.
    """
    df = checkpoint(df)
    frequent_items = Lookup(
        df.groupBy("item").count().where(F.col("count") >= fewest_keys).drop("count"),
        "item",
    )
    n_blocks = max(math.ceil(frequent_items.n_rows / block_size), 1)
    vectors = (
        frequent_items.join(df)
        .groupBy("key", hash_bucket(n_blocks, "item").alias("block"))
        .agg(F.collect_list(F.struct("item", "value")).alias("cells"))
    )
    if n_blocks == 1:
        tiles = vectors.select(F.lit(0), "cells", "cells").toDF("tile", "a", "b")
    else:
        vectors = checkpoint(vectors)
        tiles = (
            salted_join(
                vectors.toDF("key", "i", "a"), vectors.toDF("key", "j", "b"), "key"
            )
            .where(F.col("i") <= F.col("j"))
            .select(
                (F.col("i").cast("bigint") * n_blocks + F.col("j")).alias("tile"),
                "a",
                "b",
            )
            .sortWithinPartitions("tile")
        )

    totals = (
        _compute_tile_sums(tiles, n_blocks)
        .groupBy("a", "b")
        .agg(*(F.sum(name).cast("decimal(19, 0)").alias(name) for name in _POWERS))
    )
    n, x, y, xx, yy, xy = (F.col(name) for name in _POWERS)
    denominator = F.sqrt(
        (n * xx - x * x).cast("double") * (n * yy - y * y).cast("double")
    )
    return totals.where(n >= fewest_keys).select(
        F.least("a", "b").alias("item_a"),
        F.greatest("a", "b").alias("item_b"),
        n.cast("bigint").alias("n_keys"),
        F.try_divide((n * xy - x * y).cast("double"), denominator).alias("correlation"),
    )


def _compute_tile_sums(tiles: DataFrame, n_blocks: int) -> DataFrame:
    """Compute partial sums per item pair from consecutive vector pairs in the same tile."""

    def build_power_matrices(
        vectors: pa.ListArray,
    ) -> tuple[pa.Array, list[np.ndarray]]:
        cells = vectors.flatten()
        items = pc.unique(cells.field("item")).sort()
        rows = np.repeat(np.arange(len(vectors)), vectors.value_lengths())
        columns = pc.index_in(cells.field("item"), items).to_numpy()
        indicator, values = np.zeros((2, len(vectors), len(items)))
        indicator[rows, columns] = 1
        values[rows, columns] = cells.field("value").to_numpy()
        return items, [indicator, values, values * values]

    def multiply_tiles(batches):
        for batch in batches:
            runs = np.unique(
                batch["tile"].to_numpy(), return_index=True, return_counts=True
            )
            for tile, start, size in zip(*runs):
                items_a, a = build_power_matrices(batch["a"].slice(start, size))
                items_b, b = build_power_matrices(batch["b"].slice(start, size))
                sums = {name: a[p].T @ b[q] for name, (p, q) in _POWERS.items()}
                is_diagonal = tile // n_blocks == tile % n_blocks
                i, j = np.nonzero(np.triu(sums["n"], 1) if is_diagonal else sums["n"])
                pair_sums = {
                    name: matrix[i, j].astype(np.int64) for name, matrix in sums.items()
                }
                yield pa.record_batch(
                    {"a": items_a.take(i), "b": items_b.take(j), **pair_sums}
                )

    schema = "a string, b string, " + ", ".join(f"{name} bigint" for name in _POWERS)
    return tiles.mapInArrow(multiply_tiles, schema)
