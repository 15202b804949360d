"""Detect and salt hot keys that are too large for a single task.

Hot keys are detected from a sample, which costs an extra scan of the input but no full shuffle.
The sample affects only how work is distributed, never the result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.hashing import hash_bucket
from linemill.functions.numbers import share
from linemill.session import get_sample_fraction, get_shuffle_partitions

_MIN_SAMPLED_ROWS = 8
_CELLS_PER_PARTITION = 16
_MAX_CELLS = 500_000
_FINGERPRINT_COLUMNS = ["_hash", "_check"]


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate that matches keys with more rows than the average shuffle partition.

    Return None if no key is hot. There are always fewer hot keys than shuffle partitions.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    row_count = F.col("count")
    key_counts = (
        df.sample(get_sample_fraction(spark), seed=0)
        .groupBy(key_hash.alias("code"))
        .count()
    )
    rows_per_partition = key_counts.agg(
        F.sum(row_count) / get_shuffle_partitions(spark)
    ).scalar()
    hot_keys = key_counts.where(
        (row_count > rows_per_partition) & (row_count >= _MIN_SAMPLED_ROWS)
    ).collect()
    return key_hash.isin([row.code for row in hot_keys]) if hot_keys else None


def compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the salt grid size (_rows, _columns) for each hot join key, or None if no key is hot.

    `left` and `right` are samples of the join inputs. A key is hot if it exceeds one grid cell's
    share of the input or output rows. There are therefore at most twice as many hot keys as cells,
    regardless of input size, so the result can be broadcast.
    """
    spark = left.sparkSession
    n_cells = min(_CELLS_PER_PARTITION * get_shuffle_partitions(spark), _MAX_CELLS)

    def select_fingerprints(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(*_fingerprint(keys, is_left), F.lit(is_left).alias("is_left"))

    key_counts = (
        select_fingerprints(left, True)
        .union(select_fingerprints(right, False))
        .groupBy(_FINGERPRINT_COLUMNS)
        .agg(F.count_if("is_left").alias("m"), F.count_if(~F.col("is_left")).alias("n"))
    )
    n_left = F.col("m").cast("double")
    n_right = F.col("n").cast("double")
    cells = F.col("cells")
    totals = key_counts.agg(
        F.struct(
            F.sum(n_left + n_right).alias("rows"),
            F.sum(n_left * n_right).alias("pairs"),
        )
    ).scalar()
    load_fraction = F.greatest(
        share(n_left + n_right, "total.rows"), share(n_left * n_right, "total.pairs")
    )
    hot_keys = (
        key_counts.withColumn("total", totals)
        .withColumn("cells", F.ceil(load_fraction * n_cells))
        .where((cells > 1) & (n_left + n_right >= _MIN_SAMPLED_ROWS))
    )
    # Splitting both sides into equally sized chunks minimizes replication.
    balanced_rows = F.least(
        F.greatest(F.round(F.sqrt(cells * n_left / n_right)), F.lit(1)), cells
    )
    n_rows = F.when(n_right == 0, cells).otherwise(balanced_rows).cast("int")
    n_columns = F.ceil(cells / n_rows).cast("int")
    salt_grids = hot_keys.select(
        *_FINGERPRINT_COLUMNS, n_rows.alias("_rows"), n_columns.alias("_columns")
    ).toArrow()
    return spark.createDataFrame(salt_grids) if salt_grids.num_rows else None


def salt_join_side(
    df: DataFrame,
    keys: Sequence[str],
    salt_grids: DataFrame,
    *,
    is_left: bool,
    copies: str,
) -> DataFrame:
    """Salt one join input, adding (_row, _column) and the replica count in column `copies`.

    A left record is hashed to one grid row and replicated across its columns, and a right record
    the other way round, so every pair matches in exactly one cell. A key without a salt grid uses
    a single cell.
    """
    salt_col, replica_col = ("_row", "_column") if is_left else ("_column", "_row")
    n_salts = F.col(f"{salt_col}s")
    n_replicas = F.col(f"{replica_col}s")
    # Include the input partition ID so that even duplicate rows are spread across salts.
    seed = F.xxhash64(*df.columns, F.spark_partition_id())
    return (
        df.select("*", *_fingerprint(keys, is_left), seed.alias("_seed"))
        .join(F.broadcast(salt_grids), _FINGERPRINT_COLUMNS, "left")
        .fillna(1, ["_rows", "_columns"])
        .select(
            *df.columns,
            hash_bucket(n_salts, "_seed").alias(salt_col),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
            n_replicas.alias(copies),
        )
    )


def _fingerprint(keys: Sequence[str], is_left: bool) -> list[Column]:
    """Hash a join key to 96 bits. Null keys never match, so they hash differently on each side."""
    has_null_key = reduce(or_, map(F.isnull, keys))
    hash_inputs = [*keys, F.when(has_null_key, is_left)]
    return [
        hash_fn(*hash_inputs).alias(name)
        for hash_fn, name in zip((F.xxhash64, F.hash), _FINGERPRINT_COLUMNS)
    ]
