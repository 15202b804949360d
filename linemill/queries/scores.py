"""Queries that aggregate, sort, rank and bucket contest scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.formats import parse_valid_scores
from linemill.functions.numbers import ValueRanges
from linemill.operators import aggregates
from linemill.operators.lines import with_bucket, with_key
from linemill.plans.sorted_output import (
    read_in_order,
    write_sorted_by_key,
    write_equal_parts,
)
from linemill.queries import sql_views as views
from linemill.reports import scores
from linemill.sources.scratch import get_output_path
from linemill.sources.tables import read_table, read_tables


def sum_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact sum of scores per label, returning null on 64-bit overflow."""
    scores_df = parse_valid_scores(
        read_table(spark, sf_dir, "score_lines")
    ).withColumnRenamed("label", "key")
    return aggregates.sum_by_key(scores_df, "key", "k", strict=False)


SUM_BY_KEY_SQL = f"""
    SELECT label AS key, count(*) AS n_lines, TRY_CAST(sum(k) AS BIGINT) AS total
    FROM {views.SCORES} GROUP BY label"""


def range_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each score to a fixed-width bucket in both a 3-bucket and a 10-bucket layout."""
    scores_df = parse_valid_scores(read_table(spark, sf_dir, "score_lines")).select(
        "line_id", "k"
    )
    bucketed = with_bucket(scores_df, "k", ValueRanges(3), strict=False)
    return with_bucket(
        bucketed, "k", ValueRanges(10), name="bucket_of_10", strict=False
    )


RANGE_BUCKET_SQL = f"""
    SELECT line_id, k,
           (CASE WHEN k >= 100 THEN 2 WHEN k // 34 >= 0 THEN k // 34 END)::INT AS bucket,
           (CASE WHEN k >= 100 THEN 9 WHEN k // 11 >= 0 THEN k // 11 END)::INT AS bucket_of_10
    FROM {views.SCORES}"""


def range_balance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the skew from partitioning scores into 3, 8 and 32 fixed-width ranges."""
    layouts = [ValueRanges(n_ranges) for n_ranges in (3, 8, 32)]
    return scores.compute_range_balance(
        read_table(spark, sf_dir, "score_lines"), layouts
    )


RANGE_BALANCE_REPORT_SQL = f"""
    WITH buckets AS (
        SELECT n_ranges, unnest(range(-1, n_ranges))::INT AS bucket
        FROM (SELECT unnest([3, 8, 32]) AS n_ranges)),
    placed AS (
        SELECT n_ranges, k,
               CASE WHEN k >= 100 THEN n_ranges - 1 ELSE greatest(k // width, -1) END AS bucket
        FROM (SELECT k, unnest([3, 8, 32]) AS n_ranges, unnest([34, 13, 4]) AS width
              FROM {views.SCORES}))
    SELECT n_ranges, buckets.bucket, count(k) AS n_lines, min(k) AS min_k, max(k) AS max_k,
           count(k) / greatest((SELECT count(*) FROM {views.SCORES}), 1) AS share
    FROM buckets LEFT JOIN placed USING (n_ranges, bucket) GROUP BY 1, 2"""


def sort_total_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the scores in global descending order as three equal-sized partitions."""
    output_path = get_output_path(spark, "sort_total_ranges")
    write_equal_parts(
        parse_valid_scores(read_table(spark, sf_dir, "score_lines")),
        output_path,
        n_parts=3,
    )
    sorted_scores = parse_valid_scores(read_in_order(spark, output_path))
    return sorted_scores.select("pos", "line", "k", F.col("subfolder").alias("part_no"))


SORT_TOTAL_RANGES_SQL = f"""
    SELECT row_number() OVER (ORDER BY k DESC, line) AS pos, line, k,
           ((pos - 1) * 3 // count(*) OVER ())::INT AS part_no
    FROM {views.SCORES}"""


def sort_by_text_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write record lines sorted by key in byte order and return them with row numbers."""
    output_path = get_output_path(spark, "sort_by_text_key")
    write_sorted_by_key(
        with_key(read_table(spark, sf_dir, "record_lines")), output_path
    )
    return with_key(read_in_order(spark, output_path)).select("pos", "key", "line")


SORT_BY_TEXT_KEY_SQL = f"""
    SELECT row_number() OVER (ORDER BY key, line) AS pos, key, line FROM {views.KEYED_RECORDS}"""


def top_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the hundred highest score lines with their students' names."""
    return scores.top_scores(
        *read_tables(spark, sf_dir, "score_lines", "student_lines")
    )


TOP_SCORES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY k DESC, line))::INT AS pos, line, k, name
    FROM {views.SCORES} LEFT JOIN {views.CURRENT_ROSTER_ENTRIES} ON label = key QUALIFY pos <= 100"""


def score_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each score's global rank and percentile; ties share a rank."""
    return scores.rank_scores(read_table(spark, sf_dir, "score_lines"))


SCORE_RANKS_SQL = f"""
    SELECT line_id, k, rank() OVER (ORDER BY k DESC) AS place,
           dense_rank() OVER (ORDER BY k DESC) AS dense_place,
           cume_dist() OVER (ORDER BY k) AS share_at_or_below
    FROM {views.SCORES}"""


def score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact score percentiles for choosing balanced range boundaries."""
    return scores.compute_percentiles(read_table(spark, sf_dir, "score_lines"))


SCORE_QUANTILES_SQL = f"""
    WITH placed AS (
        SELECT k, row_number() OVER (ORDER BY k) AS place,
               count(*) OVER (ORDER BY k) AS n_at_or_below
        FROM {views.SCORES}),
    wanted AS (
        SELECT pct::INT AS pct,
               greatest((pct * (SELECT count(*) FROM placed) + 99) // 100, 1) AS place
        FROM range(101) AS t(pct))
    SELECT pct, k, n_at_or_below FROM wanted JOIN placed USING (place)"""


def sorted_file_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether scores are sorted within and across files."""
    return scores.check_sorted_files(read_table(spark, sf_dir, "score_lines"))


SORTED_FILE_CHECK_SQL = f"""
    WITH steps AS (
        SELECT file_path, k, lag(k) OVER (PARTITION BY file_path ORDER BY line_id) AS k_before
        FROM {views.SCORES})
    SELECT file_path, count(*) AS n_lines, min(k) AS min_k, max(k) AS max_k,
           count(*) FILTER (k > k_before) AS n_rises,
           coalesce(max(k) <= lag(min(k)) OVER (ORDER BY file_path), true) AS follows_previous
    FROM steps GROUP BY file_path"""
