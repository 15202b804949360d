"""Partition an ordered corpus into contiguous shards, minimizing the maximum shard size.

Rows are sorted by group and may be split only at group boundaries. Binary search finds the minimum
capacity at which greedy partitioning fits in the requested number of shards. There may be billions
of boundaries, so the search runs on a summary of them, which Spark refines only around the split
points. All row-level processing uses built-in DataFrame functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.scans import ScanSpec, scan_in_order
from linemill.sources.scratch import checkpoint, checkpoint_with_metrics

_STRETCHES_PER_SHARD = 256
_ZOOM_BITS = 6
_NEIGHBOURS = 4


def assign_shards(
    rows: DataFrame, n_shards: int, *, group: Column, size: Column
) -> DataFrame:
    """Add each row's zero-based `shard` and its consecutive, zero-based `slot` within that shard.

    Rows are ordered by `group`, then by `doc_id`; a group is never split. The largest shard by
    total `size` is minimal over all contiguous partitionings. Spare capacity is distributed
    evenly, and no shard is empty unless there are fewer groups than shards.

    Null is treated as a regular group, and a null or non-positive size counts as 1. Duplicate rows
    get distinct slots. Existing `shard` and `slot` columns are replaced. All columns go through the
    sort, so pass ids rather than texts. A large group is spread over many tasks.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row = F.struct("*")
    sized_rows = rows.select(
        F.struct(group).alias("group"),
        "doc_id",
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
        row.alias("row"),
    )
    scan_spec = ScanSpec(
        running_sums={"through": F.col("size"), "n_rows": F.lit(1)},
        following={"next_group": F.col("group")},
    )
    scanned = scan_in_order(
        checkpoint(sized_rows), ["group", "doc_id", "size"], scan_spec
    )
    is_group_end = ~F.col("group").eqNullSafe(F.col("next_group"))
    scanned, metrics = checkpoint_with_metrics(
        scanned.select("row", "through", "n_rows", is_group_end.alias("ends_group")),
        total=F.zeroifnull(F.max("through")),
    )

    summary = _BoundarySummary(scanned.where("ends_group"), metrics["total"], n_shards)
    while unresolved := summary.unsure(splits := _minimax_cuts(summary, n_shards)):
        summary.refine(unresolved)
    target = _shard_and_slot([0, *map(summary.rows_before, splits)], 0, n_shards)
    output_row = (
        F.col("row")
        .withField("shard", target["shard"])
        .withField("slot", target["slot"])
    )
    return scanned.select(output_row.alias("row")).select("row.*")


class _BoundaryRange(NamedTuple):
    """The first and last group boundary in one aligned bucket of `2 ** level` bytes."""

    first: int
    last: int
    rows_at_first: int
    rows_at_last: int
    level: int


class _BoundarySummary:
    """A summary of group boundaries that treats every offset within a range as a boundary.

    This is a relaxation of the problem, so if the optimal split points for the summary all fall on
    known boundaries, they are also optimal for the data.
    """

    def __init__(self, boundaries: DataFrame, total: int, n_shards: int) -> None:
        self.total, self._ends = total, boundaries
        level = (total // (n_shards * _STRETCHES_PER_SHARD)).bit_length()
        self._adopt(
            [_BoundaryRange(0, 0, 0, 0, 0)],
            boundaries.withColumn("level", F.lit(level)),
        )

    def floor(self, offset: int) -> int:
        """Return the last boundary at or before `offset`."""
        return min(offset, self._stretches[self._number_of(offset)].last)

    def ceiling(self, offset: int) -> int:
        """Return the first boundary at or after `offset`, or the total size if there is none."""
        offset = min(offset, self.total)
        return max(offset, self._stretches[bisect_left(self._lasts, offset)].first)

    def unsure(self, offsets: Iterable[int]) -> list[int]:
        """Return the offsets that are not confirmed group boundaries."""
        return [offset for offset in offsets if self.rows_before(offset) is None]

    def rows_before(self, offset: int) -> int | None:
        """Return the row count before `offset`, or None if it is not a known boundary."""
        span = self._stretches[self._number_of(offset)]
        row_counts = {span.first: span.rows_at_first, span.last: span.rows_at_last}
        return row_counts.get(offset)

    def refine(self, offsets: Iterable[int]) -> None:
        """Subdivide the ranges around `offsets` in a single pass over the boundaries."""
        coarse_spans = {
            span
            for index in map(self._number_of, offsets)
            for span in self._stretches[
                max(0, index - _NEIGHBOURS) : index + _NEIGHBOURS + 1
            ]
            if span.first < span.last
        }
        buckets = [(span.level, span.first >> span.level) for span in coarse_spans]
        level = F.coalesce(
            *(
                F.when(
                    F.shiftright("through", lvl).isin(
                        [b for n, b in buckets if n == lvl]
                    ),
                    lvl,
                )
                for lvl in {span.level for span in coarse_spans}
            )
        )
        boundaries = self._ends.where(level.isNotNull())
        refined = boundaries.withColumn(
            "level", F.greatest(level - _ZOOM_BITS, F.lit(0))
        )
        self._adopt(set(self._stretches) - coarse_spans, refined)

    def _adopt(self, kept: Iterable[_BoundaryRange], boundaries: DataFrame) -> None:
        aggs = [
            agg_fn(name) for name in ("through", "n_rows") for agg_fn in (F.min, F.max)
        ]
        buckets = (
            boundaries.groupBy("level", F.expr("shiftright(through, level)"))
            .agg(*aggs)
            .collect()
        )
        self._stretches = sorted(
            [*kept, *(_BoundaryRange(*row[2:], row.level) for row in buckets)]
        )
        self._firsts = [span.first for span in self._stretches]
        self._lasts = [span.last for span in self._stretches]

    def _number_of(self, offset: int) -> int:
        return bisect_right(self._firsts, offset) - 1


def _minimax_cuts(summary: _BoundarySummary, n_shards: int) -> list[int]:
    """Return the `n_shards - 1` split points that minimize the maximum shard size."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = summary.floor(offset + capacity)
        return offset == summary.total

    capacity = bisect_left(range(summary.total + 1), True, key=is_feasible)

    # A backward pass bounds each split point: the earliest offset at which the remaining rows
    # still fit, and the latest that leaves a group for every subsequent shard.
    earliest = [summary.total]
    latest = [summary.total]
    for _ in range(n_shards - 1):
        earliest.append(summary.ceiling(earliest[-1] - capacity))
        latest.append(summary.floor(max(latest[-1] - 1, 0)))

    splits = [0]
    for n_remaining in reversed(range(1, n_shards)):
        start = splits[-1]
        ideal = start + (summary.total - start) // (n_remaining + 1)
        nearest = min(
            summary.floor(ideal), summary.ceiling(ideal), key=lambda x: abs(x - ideal)
        )
        capped = min(nearest, summary.floor(start + capacity), latest[n_remaining])
        splits.append(max(capped, earliest[n_remaining], summary.ceiling(start + 1)))
    return splits[1:]


def _shard_and_slot(starts: Sequence[int], low: int, high: int) -> Column:
    """Build a CASE expression that binary-searches shards [low, high) for a row's (shard, slot)."""
    if high - low == 1:
        slot = F.col("n_rows") - starts[low] - 1
        return F.struct(F.lit(low).alias("shard"), slot.alias("slot"))
    middle = (low + high) // 2
    left = _shard_and_slot(starts, low, middle)
    right = _shard_and_slot(starts, middle, high)
    return F.when(F.col("n_rows") <= starts[middle], left).otherwise(right)
