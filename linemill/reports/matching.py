"""Join two line tables on their first field, and report on join cardinality and unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.fields import loose_key
from linemill.functions.numbers import share
from linemill.operators.aggregates import with_group_total
from linemill.operators.joins import lookup_join, salted_join
from linemill.operators.lines import union_tagged, with_key
from linemill.sources.scratch import checkpoint
from linemill.sources.text import LEFT_TAG, RIGHT_TAG, ROSTER_MARKER


def union_keyed_inputs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the lines of both inputs, adding `tag` (1 left, 2 right) and `key`."""
    return union_tagged({LEFT_TAG: with_key(left), RIGHT_TAG: with_key(right)})


def join_lines_by_key(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    *,
    samples: Sequence[DataFrame] = ()
) -> DataFrame:
    """Join lines on their key into (key, left_line, right_line) rows, keeping duplicates.

    Pass `samples` of both inputs' lines to skip the scan that detects hot keys.
    """

    def prepare_side(lines: DataFrame, alias: str) -> DataFrame:
        return with_key(lines).select("key", F.col("line").alias(alias))

    sides = prepare_side(left, "left_line"), prepare_side(right, "right_line")
    return salted_join(
        *sides, "key", how, samples=[with_key(lines) for lines in samples]
    )


def reconcile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join the inputs, setting `side` to `both`, `left` or `right` for each row."""
    side = (
        F.when(F.col("right_line").isNull(), "left")
        .when(F.col("left_line").isNull(), "right")
        .otherwise("both")
    )
    joined = join_lines_by_key(left, right, "full")
    return joined.select("key", side.alias("side"), "left_line", "right_line")


def profile_join_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """(key, n_left, n_right, n_pairs, pair_share): what each key would add to the join."""
    counts = _count_by_key(left, right).withColumn(
        "n_pairs", F.col("n_left") * F.col("n_right")
    )
    return counts.withColumn(
        "pair_share", share("n_pairs", counts.agg(F.sum("n_pairs")).scalar())
    )


def find_near_miss_keys(students: DataFrame, records: DataFrame) -> DataFrame:
    """Return (record_key, student_key, n_records, n_candidates) for keys that almost match.

    Each unmatched record key is paired with every student key that has the same `loose_key`.
    """
    counts = _count_by_key(students, records).withColumn("loose", loose_key("key"))
    counts = checkpoint(counts).where(F.col("loose") != "")
    unmatched = counts.where(F.col("n_left") == 0).select(
        "loose", F.col("key").alias("record_key"), F.col("n_right").alias("n_records")
    )
    known = counts.where(F.col("n_left") > 0).select(
        "loose", F.col("key").alias("student_key")
    )
    candidates = salted_join(unmatched, known, "loose").select(
        "record_key", "student_key", "n_records"
    )
    return with_group_total(
        candidates, "record_key", F.count("*").alias("n_candidates")
    )


def repair_keys(students: DataFrame, records: DataFrame) -> DataFrame:
    """Return (line_id, line, old_key) for all keyed records, replacing near-miss keys in `line`.

    Only a key with exactly one candidate in the roster is replaced; `old_key` is null otherwise.
    """
    key_mapping = (
        find_near_miss_keys(students, records)
        .where(F.col("n_candidates") == 1)
        .select(F.col("record_key").alias("key"), "student_key")
    )
    repaired_line = F.concat("student_key", F.substr("line", F.length("key") + 1))
    return lookup_join(
        with_key(records.select("line_id", "line")), key_mapping, "key", "left"
    ).select(
        "line_id",
        F.coalesce(repaired_line, "line").alias("line"),
        F.when(F.isnotnull("student_key"), F.col("key")).alias("old_key"),
    )


def misfiled_files(
    students: DataFrame, records: DataFrame, marker: str = ROSTER_MARKER
) -> DataFrame:
    """Return (tag, file_path, n_lines, n_lost_pairs) for files that `marker` misclassifies.

    These are roster files (tag 1) without the marker in their path, and record files (tag 2) with
    it. `n_lost_pairs` counts matches between a file's lines and those of correctly named files in
    the other input. A path-based join misses them because it assigns both to the same side.
    """
    tag, n = F.col("tag"), F.col("n")
    is_misfiled = F.col("file_path").contains(marker) != (tag == LEFT_TAG)
    counts = checkpoint(
        union_keyed_inputs(students, records)
        .groupBy(
            "tag", "key", F.when(is_misfiled, F.col("file_path")).alias("file_path")
        )
        .agg(F.count("*").alias("n"))
    )
    match_counts = counts.where(F.isnull("file_path")).select(
        (LEFT_TAG + RIGHT_TAG - tag).cast("tinyint").alias("tag"),
        "key",
        n.alias("n_partners"),
    )
    return (
        salted_join(
            counts.where(F.isnotnull("file_path")), match_counts, ["tag", "key"], "left"
        )
        .groupBy("tag", "file_path")
        .agg(
            F.sum(n).alias("n_lines"),
            F.sum(n * F.zeroifnull("n_partners")).alias("n_lost_pairs"),
        )
    )


def _count_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        union_keyed_inputs(left, right)
        .groupBy("key")
        .agg(
            F.count_if(F.col("tag") == LEFT_TAG).alias("n_left"),
            F.count_if(F.col("tag") == RIGHT_TAG).alias("n_right"),
        )
    )
