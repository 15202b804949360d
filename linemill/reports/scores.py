"""Rankings, quantiles and validation checks for score lines.

Scores have many ties, so most computations run on counts per distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.formats import get_latest_roster_entries, parse_valid_scores
from linemill.functions.fields import first_field
from linemill.functions.numbers import ValueRanges, share
from linemill.operators.joins import lookup_join
from linemill.operators.ordering import top_rows
from linemill.operators.scans import ScanSpec, scan_in_order, value_ranks
from linemill.sources.scratch import checkpoint

INVALID_BUCKET = -1


def top_scores(
    scores: DataFrame, students: DataFrame, *, limit: int = 100
) -> DataFrame:
    """Return (pos, line, k, name) for the highest scores; `name` is null for an unknown label.

    Both broadcasts contain at most `limit` rows, and the full roster is never shuffled.
    """
    lines = parse_valid_scores(scores).select(F.col("label").alias("key"), "line", "k")
    top = checkpoint(top_rows(lines, [F.desc("k"), "line"], limit))
    top_keys = F.broadcast(top.select("key"))
    top_students = students.join(
        top_keys, first_field("line") == F.col("key"), "left_semi"
    )
    names = get_latest_roster_entries(top_students, "name")
    return top.join(F.broadcast(names), "key", "left").select(
        "pos", "line", "k", "name"
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Return (line_id, k, place, dense_place, share_at_or_below) for every valid line."""
    lines = parse_valid_scores(scores).select("line_id", "k")
    ranks = checkpoint(value_ranks(lines, "k"))
    n_lines = ranks.agg(F.sum("n_rows")).scalar()
    cume_dist = (n_lines - F.col("place") + 1) / n_lines
    rank_lookup = ranks.select(
        "k", "place", "dense_place", cume_dist.alias("share_at_or_below")
    )
    return lookup_join(lines, rank_lookup, "k").select("line_id", *rank_lookup.columns)


def rank_labels(best_scores: DataFrame) -> DataFrame:
    """Add the rank column `place` to (label, best_k) rows; tied scores get the same rank."""
    best_scores = checkpoint(best_scores)
    ranks = value_ranks(best_scores, "best_k").select("best_k", "place")
    return lookup_join(best_scores, ranks, "best_k").select("label", "best_k", "place")


def compute_percentiles(scores: DataFrame) -> DataFrame:
    """Return the exact nearest-rank value of each integer percentile as (pct, k, n_at_or_below)."""
    counts = parse_valid_scores(scores).groupBy("k").agg(F.count("*").alias("n"))
    cumulative_spec = ScanSpec(running_sums={"n_at_or_below": F.col("n")})
    cumulative_counts = checkpoint(scan_in_order(counts, ["k"], cumulative_spec))
    n_lines = cumulative_counts.agg(F.sum("n")).scalar()

    def floor_percentile(rank: Column) -> Column:
        return F.call_function("div", rank * 100, n_lines).cast("int")

    n_below = F.col("n_at_or_below") - F.col("n")
    percentile_ranges = cumulative_counts.withColumns(
        {
            "first": F.when(n_below == 0, 0).otherwise(floor_percentile(n_below) + 1),
            "last": floor_percentile(F.col("n_at_or_below")),
        }
    )
    return percentile_ranges.where(F.col("first") <= F.col("last")).select(
        F.explode(F.sequence("first", "last")).alias("pct"), "k", "n_at_or_below"
    )


def compute_range_balance(
    scores: DataFrame, layouts: Sequence[ValueRanges]
) -> DataFrame:
    """Return (n_ranges, bucket, n_lines, min_k, max_k, share) for every range of every layout.

    Empty ranges are included, and bucket -1 counts out-of-range values.
    """

    def bucket_struct(layout: ValueRanges, bucket: Column) -> Column:
        return F.struct(F.lit(layout.count).alias("n_ranges"), bucket.alias("bucket"))

    counts = parse_valid_scores(scores).groupBy("k").agg(F.count("*").alias("n"))
    buckets = [
        bucket_struct(r, F.coalesce(r.bucket_of("k"), F.lit(INVALID_BUCKET)))
        for r in layouts
    ]
    bucket_ids = scores.sparkSession.range(
        INVALID_BUCKET, max(r.count for r in layouts), 1, 1
    )
    all_buckets = bucket_ids.select(
        F.inline(
            F.array(*(bucket_struct(r, F.col("id").cast("int")) for r in layouts))
        ),
        F.lit(0).alias("n"),
    ).where(F.col("bucket") < F.col("n_ranges"))
    totals = (
        counts.select(F.inline(F.array(*buckets)), "n", "k")
        .unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("n_ranges", "bucket")
        .agg(
            F.sum("n").alias("n_lines"),
            F.min("k").alias("min_k"),
            F.max("k").alias("max_k"),
        )
    )
    total_lines = F.sum("n_lines").over(Window.partitionBy("n_ranges"))
    return totals.withColumn("share", share("n_lines", total_lines))


def check_sorted_files(scores: DataFrame) -> DataFrame:
    """Return (file_path, n_lines, min_k, max_k, n_rises, follows_previous) for each score file.

    Scores are globally descending if and only if all files have `n_rises` 0 and `follows_previous`.
    """
    lines = parse_valid_scores(scores).select("file_path", "line_id", "k")
    file_stats = (
        scan_in_order(
            lines,
            ["line_id"],
            ScanSpec(previous={"before": F.col("k")}),
            keys=["file_path"],
        )
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("k").alias("min_k"),
            F.max("k").alias("max_k"),
            F.count_if(F.col("k") > F.col("before")).alias("n_rises"),
        )
    )
    follows_previous = F.coalesce(F.col("max_k") <= F.col("floor"), F.lit(True))
    lagged = scan_in_order(
        file_stats, ["file_path"], ScanSpec(previous={"floor": F.col("min_k")})
    )
    return lagged.withColumn("follows_previous", follows_previous).drop("floor")
