"""Window functions that scale to groups of any size.

A standard window function processes a whole group in one task. Groups too large for that are
range-partitioned into sorted blocks of similar size instead. Each block is windowed separately,
and state from the other blocks is propagated in a carry table of at most two rows per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linemill.operators.ordering import Order, sort_into_blocks
from linemill.operators.skew import build_hot_key_predicate


@dataclass(frozen=True)
class ScanSpec:
    """One pass over ordered rows. Each mapping is from output column name to input expression.

    * `running_sums`: the cumulative sum up to and including the current row;
    * `previous`: the last non-null value before the current row;
    * `following`: the first non-null value after the current row.

    `keep` is an optional predicate that filters the output of the pass.
    """

    running_sums: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)
    keep: Column | None = None

    @property
    def values(self) -> dict[str, Column]:
        """The input expression for each output column."""
        return {**self.running_sums, **self.previous, **self.following}


def scan_in_order(
    df: DataFrame, order: Order, *scans: ScanSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Apply one or more scans to rows sorted by `order`, globally or per key.

    Each key's rows stay contiguous and sorted, even when they span several partitions. Only hot
    keys are split into blocks; the others need a single shuffle for all scans. The input is read
    several times, so checkpoint it if it is expensive to compute.
    """

    def apply_scans(
        result_df: DataFrame, scan_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        for scan in scans:
            result_df = scan_fn(result_df, scan, keys, order)
            result_df = result_df if scan.keep is None else result_df.where(scan.keep)
        return result_df

    if not keys:
        return apply_scans(df, _scan_blocks)
    is_hot = build_hot_key_predicate(df, keys)
    non_hot_df = df if is_hot is None else df.where(~is_hot)
    scanned_df = apply_scans(non_hot_df.repartition(*keys), _scan_groups)
    return (
        scanned_df
        if is_hot is None
        else apply_scans(df.where(is_hot), _scan_blocks).unionByName(scanned_df)
    )


def value_ranks(df: DataFrame, value_col: str) -> DataFrame:
    """Rank distinct values in descending order, returning (value_col, n_rows, place, dense_place).

    Ties share a rank, so rows are aggregated by value before sorting.
    """
    counts = df.groupBy(value_col).agg(F.count("*").alias("n_rows"))
    scan = ScanSpec(running_sums={"through": F.col("n_rows"), "dense_place": F.lit(1)})
    rank = F.col("through") - F.col("n_rows") + 1
    ranked_df = scan_in_order(counts, [F.desc(value_col)], scan)
    return ranked_df.select(value_col, "n_rows", rank.alias("place"), "dense_place")


def _scan_groups(
    df: DataFrame, scan: ScanSpec, keys: Sequence[str], order: Order
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(scan.values).withColumns(
        _build_window_columns(scan, window, Window.currentRow)
    )


def _scan_blocks(
    df: DataFrame, scan: ScanSpec, keys: Sequence[str], order: Order
) -> DataFrame:
    blocks, n_blocks = sort_into_blocks(df, [*keys, *order])
    blocks = blocks.withColumn("_key", F.struct(F.lit(0), *keys))
    partitioned_df = blocks.repartitionById(n_blocks, "_block")
    scanned_df = _scan_groups(partitioned_df, scan, ["_block", *keys], ["_row"])
    if n_blocks > 1:
        carry = F.col("_carry")
        adjusted_cols = {
            **{
                name: F.col(name) + F.zeroifnull(carry[name])
                for name in scan.running_sums
            },
            **{
                name: F.coalesce(name, carry[name])
                for name in (*scan.previous, *scan.following)
            },
        }
        scanned_df = (
            scanned_df.join(
                F.broadcast(_compute_block_carries(blocks, scan)),
                ["_key", "_block"],
                "left",
            )
            .sortWithinPartitions("_block", *keys, "_row")
            .withColumns(adjusted_cols)
        )
    return scanned_df.drop("_key", "_block", "_row", "_carry")


def _compute_block_carries(blocks: DataFrame, scan: ScanSpec) -> DataFrame:
    """Return (_key, _block, _carry): the state carried into a block from the key's other blocks.

    A key that spans blocks must be the first key of one of them, which bounds the size of both the
    broadcast table and the result.
    """

    def row_index_if_not_null(name: str) -> Column:
        return F.when(F.isnotnull(name), F.col("_row"))

    boundary_keys = blocks.where((F.col("_row") == 0) & (F.col("_block") > 0)).select(
        "_key"
    )
    return (
        blocks.join(F.broadcast(boundary_keys), "_key", "left_semi")
        .withColumns(scan.values)
        .groupBy("_key", "_block")
        .agg(
            *(F.sum(name).alias(name) for name in scan.running_sums),
            *(
                F.max_by(name, row_index_if_not_null(name)).alias(name)
                for name in scan.previous
            ),
            *(
                F.min_by(name, row_index_if_not_null(name)).alias(name)
                for name in scan.following
            ),
        )
        .withColumns(
            _build_window_columns(
                scan, Window.partitionBy("_key").orderBy("_block"), -1
            )
        )
        .select("_key", "_block", F.struct(*scan.values).alias("_carry"))
    )


def _build_window_columns(
    scan: ScanSpec, window: WindowSpec, sum_frame_end: int
) -> dict[str, Column]:
    """Build a scan's window expressions, each reading the column that it will replace."""
    sum_window = window.rowsBetween(Window.unboundedPreceding, sum_frame_end)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.zeroifnull(F.sum(name).over(sum_window))
            for name in scan.running_sums
        },
        **{
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in scan.previous
        },
        **{
            name: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)
            for name in scan.following
        },
    }
