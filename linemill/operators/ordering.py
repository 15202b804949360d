"""Distributed sorting and row numbering that avoid sending all rows, or all ties, to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.columns import row_index_in_partition
from linemill.operators.joins import lookup_join
from linemill.session import get_shuffle_partitions
from linemill.sources.scratch import checkpoint_with_metrics

Order = Sequence[Column | str]

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in order.
_MAX_SORTED_FILES = 100_000
_SMALL_PARTITION_BYTES = 128 * 1024


def sort_rows(df: DataFrame, order: Order) -> DataFrame:
    """Sort rows globally across partitions.

    Unlike `orderBy`, this spreads a heavily repeated sort key over several partitions.
    """
    return _range_partition(df, order).sortWithinPartitions(*order)


def sort_into_blocks(df: DataFrame, order: Order) -> tuple[DataFrame, int]:
    """Sort and checkpoint rows so that every consumer sees the same block boundaries.

    Return the rows, with their partition ID `_block` and index `_row`, and the number of blocks.
    """
    position_cols = {"_block": F.spark_partition_id(), "_row": row_index_in_partition()}
    sorted_df = sort_rows(df, order).withColumns(position_cols)
    blocks, metrics = checkpoint_with_metrics(
        sorted_df, last=F.zeroifnull(F.max("_block"))
    )
    return blocks, metrics["last"] + 1


def number_rows(
    df: DataFrame, order: Order, name: str = "pos", *, total: str | None = None
) -> DataFrame:
    """Sort and add a 1-based global row number. `total` optionally names a row count column.

    The result stays sorted. The rows are shuffled once and not checkpointed: one pass over the
    shuffle output counts each block, and a second sorts it. The window and the broadcast table
    contain only one row per block.
    """
    partitioned_df = _pin_partitioning(_range_partition(df, order))
    block_id = F.spark_partition_id()
    block_sizes = (
        partitioned_df.withColumn("_block", block_id)
        .groupBy("_block")
        .agg(F.count("*").alias("size"))
    )
    offset = F.sum("size").over(Window.orderBy("_block")) - F.col("size")
    total_cols = (
        [F.sum("size").over(Window.partitionBy()).alias(total)] if total else []
    )
    return (
        partitioned_df.sortWithinPartitions(*order)
        .withColumns({"_block": block_id, "_row": row_index_in_partition()})
        .join(
            F.broadcast(
                block_sizes.select("_block", offset.alias("_before"), *total_cols)
            ),
            "_block",
        )
        .withColumn(name, F.col("_before") + F.col("_row") + 1)
        .drop("_block", "_row", "_before")
    )


def number_lines(lines: DataFrame, *, keys: Sequence[str] = ()) -> DataFrame:
    """Add `pos`, the 1-based line number across the input files in name order.

    `lines` must come from `read_lines(..., with_place=True)`. Numbering restarts for each value of
    `keys`, which must be columns derived from the file path. The lines are neither sorted nor
    checkpointed: one scan counts each input split, and a second numbers the lines within it.
    """
    lines = _pin_partitioning(lines)
    split_cols = ["file_path", "split_start"]
    split_sizes = lines.groupBy(*keys, *split_cols).agg(
        F.count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    offset = F.sum("size").over(Window.partitionBy(*keys).orderBy(split_cols)) - F.col(
        "last_id"
    )
    return (
        lookup_join(
            lines, split_sizes.select(*split_cols, offset.alias("_shift")), split_cols
        )
        .withColumn("pos", F.col("row_id") + F.col("_shift"))
        .drop("split_start", "row_id", "_shift")
    )


def top_rows(
    df: DataFrame,
    order: Order,
    limit: int,
    *,
    keys: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Return the top `limit` rows by `order`, overall or per key, with a 1-based row number.

    Spark applies the limit within each task before the shuffle.
    """
    candidates = df if keys else df.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return candidates.withColumn(name, row_number).where(F.col(name) <= limit)


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    target_count = get_shuffle_partitions(df.sparkSession)
    # AQE coalesces partitions by compressed size, which would put tied rows back together. An
    # explicit partition count prevents that, so it is omitted only for small inputs.
    is_small = (
        target_count <= _MAX_SORTED_FILES
        and _estimated_bytes(df) < target_count * _SMALL_PARTITION_BYTES
    )
    n_partitions = [] if is_small else [min(target_count, _MAX_SORTED_FILES)]
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(*n_partitions, *order, "_origin").drop(
        "_origin"
    )


def _pin_partitioning(df: DataFrame) -> DataFrame:
    """Pin the partitioning so every consumer sees the same partitions; lost ones are recomputed.

    Otherwise Spark resamples range boundaries and replans input splits for each job.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
