"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.formats import parse_valid_scores
from linemill.functions.fields import folder_of
from linemill.operators import sampling, sketches
from linemill.operators.lines import with_key
from linemill.plans.sorted_output import (
    read_cut_points,
    read_in_order,
    write_between_cuts,
)
from linemill.reports.matching import union_keyed_inputs
from linemill.reports.words import occurrences
from linemill.sources import filesystem
from linemill.sources.scratch import get_output_path
from linemill.sources.tables import read_table, read_tables, overwrite_table
from linemill.sources.text import LEFT_TAG, RIGHT_TAG, write_lines


def approx_distinct_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct word counts per directory and overall, using only the stored sketches."""
    lines = read_table(spark, sf_dir, "text_lines")
    words = occurrences(lines, folder_of("file_path").alias("folder"))
    word_sketches = sketches.build_distinct_sketches(words, "folder", "word")
    stored = overwrite_table(
        word_sketches, get_output_path(spark, "approx_distinct_words")
    )
    return sketches.estimate_distinct_counts(stored, "folder").withColumnRenamed(
        "n_values", "n_words"
    )


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find words with a frequency of at least 0.1%, without counting every word."""
    words = occurrences(read_table(spark, sf_dir, "text_lines"))
    frequent_words = sketches.find_frequent_values(words, "word", one_in=1000)
    return frequent_words.withColumnRenamed("n_values", "n_words")


def approx_range_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate and store the cut points that split the scores into 16 balanced ranges."""
    quantiles = sketches.estimate_quantiles(
        parse_valid_scores(read_table(spark, sf_dir, "score_lines")), "k", 16
    )
    cut_points = quantiles.toDF("cut_no", "cut_k", "n_lines")
    return overwrite_table(cut_points, get_output_path(spark, "approx_range_bounds"))


def sort_by_stored_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Range-partition and sort the scores using the stored cut points.

    Cut points from a previous run are reused so that partition boundaries stay consistent
    across runs. They are estimated only if none are stored.
    """
    cut_points_dir = get_output_path(spark, "approx_range_bounds")
    if filesystem.exists(spark, f"{cut_points_dir}/_SUCCESS"):
        cut_points = read_cut_points(spark, cut_points_dir)
    else:
        cut_points = [row.cut_k for row in approx_range_bounds(spark, sf_dir).collect()]
    output_dir = get_output_path(spark, "sort_by_stored_bounds")
    write_between_cuts(
        parse_valid_scores(read_table(spark, sf_dir, "score_lines")),
        output_dir,
        cut_points,
    )
    sorted_scores = parse_valid_scores(read_in_order(spark, output_dir))
    return sorted_scores.select("pos", "line", "k", F.col("subfolder").alias("part_no"))


def approx_semi_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prefilter records using a stored Bloom filter of roster keys, with no false negatives."""
    students, records = read_tables(spark, sf_dir, "student_lines", "record_lines")
    filter_dir = get_output_path(spark, "approx_semi_filter")
    sketches.write_bloom_filter(with_key(students), "key", filter_dir)
    keyed = with_key(records).select("line_id", "key", "line")
    return sketches.apply_bloom_filter(
        keyed, "key", sketches.read_bloom_filter(spark, filter_dir)
    )


def approx_join_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of the join between the roster and the records."""
    students, records = read_tables(spark, sf_dir, "student_lines", "record_lines")
    return sketches.estimate_join_size(with_key(students), with_key(records), "key")


def sample_join_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of the join keys and write their lines from both inputs, for trial runs."""
    combined = union_keyed_inputs(
        *read_tables(spark, sf_dir, "student_lines", "record_lines")
    )
    sample = sampling.sample_by_key(combined, "key", 0.1).select(
        "tag", "line_id", "key", "line"
    )
    output_dir = get_output_path(spark, "sample_join_inputs")
    write_lines(sample.where(F.col("tag") == LEFT_TAG), f"{output_dir}/student")
    write_lines(sample.where(F.col("tag") == RIGHT_TAG), f"{output_dir}/record")
    return sample
