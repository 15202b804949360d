"""Exam mark statistics.

Records are pre-aggregated per student, or per student and subject, before joining the roster.
This avoids join skew: a hot key with a third of all records contributes only a few rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.formats import (
    get_latest_roster_entries,
    parse_mark_records,
    parse_valid_scores,
)
from linemill.operators.correlation import item_correlations
from linemill.operators.joins import lookup_join
from linemill.operators.ordering import number_rows
from linemill.operators.scans import ScanSpec, scan_in_order
from linemill.sources.scratch import checkpoint


def get_best_marks(records: DataFrame) -> DataFrame:
    """Return each student's highest mark per subject as (key, subject, best_mark)."""
    return (
        parse_mark_records(records)
        .groupBy("key", "subject")
        .agg(F.max("mark").alias("best_mark"))
    )


def compute_student_statistics(students: DataFrame, records: DataFrame) -> DataFrame:
    """Return the name and mark statistics of each student in the roster with at least one mark."""
    mark_stats = (
        parse_mark_records(records)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_marks"),
            F.count_distinct("subject").alias("n_subjects"),
            F.min("mark").alias("min_mark"),
            F.max("mark").alias("max_mark"),
            F.avg("mark").alias("mean_mark"),
        )
    )
    return get_latest_roster_entries(students, "name").join(mark_stats, "key")


def build_student_report(
    students: DataFrame, records: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return (key, name, n_marks, mean_mark, n_scores, best_k) for every student in the roster."""
    mark_stats = (
        parse_mark_records(records)
        .groupBy("key")
        .agg(F.count("*").alias("n_marks"), F.avg("mark").alias("mean_mark"))
    )
    score_stats = (
        parse_valid_scores(scores)
        .groupBy(F.col("label").alias("key"))
        .agg(F.count("*").alias("n_scores"), F.max("k").alias("best_k"))
    )
    return (
        get_latest_roster_entries(students, "name")
        .join(mark_stats, "key", "left")
        .join(score_stats, "key", "left")
        .fillna(0, ["n_marks", "n_scores"])
    )


def class_subject_totals(students: DataFrame, records: DataFrame) -> DataFrame:
    """Return (class_code, subject, n_marks, n_students, mean_mark), with nulls marking subtotals.

    Marks are pre-aggregated per student into one row per subject and one across all subjects. Each
    student belongs to one class, so counting those rows gives distinct students at every level.
    """
    per_student = (
        parse_mark_records(records)
        .groupingSets([["key", "subject"], ["key"]], "key", "subject")
        .agg(F.count("*").alias("n"), F.sum("mark").alias("total"))
    )
    classes = get_latest_roster_entries(students, "class_code")
    return (
        lookup_join(checkpoint(per_student), classes, "key")
        .groupingSets([["class_code", "subject"], ["subject"]], "class_code", "subject")
        .agg(
            F.sum("n").alias("n_marks"),
            F.count("*").alias("n_students"),
            (F.sum("total") / F.sum("n")).alias("mean_mark"),
        )
    )


def leaderboard(students: DataFrame, records: DataFrame) -> DataFrame:
    """Rank students by the sum of their best marks, returning (key, name, total, pos)."""
    totals = (
        get_best_marks(records).groupBy("key").agg(F.sum("best_mark").alias("total"))
    )
    totals_with_names = get_latest_roster_entries(students, "name").join(totals, "key")
    return number_rows(totals_with_names, [F.desc("total"), "key"])


def get_top_students(records: DataFrame, *, max_rank: int = 3) -> DataFrame:
    """Return (subject, key, best_mark, place) for the top students per subject, including ties.

    Only distinct marks are ranked. Marks have at most three digits, so window partitions stay small.
    """
    best_marks = checkpoint(get_best_marks(records))
    rank = F.dense_rank().over(
        Window.partitionBy("subject").orderBy(F.desc("best_mark"))
    )
    ranks = (
        best_marks.select("subject", "best_mark").distinct().withColumn("place", rank)
    )
    top_students = lookup_join(
        best_marks, ranks.where(F.col("place") <= max_rank), ["subject", "best_mark"]
    )
    return top_students.select("subject", "key", "best_mark", "place")


def compute_subject_correlations(
    records: DataFrame, *, min_students: int = 3
) -> DataFrame:
    """Correlate students' best marks, returning (subject_a, subject_b, n_students, correlation)."""
    best_marks = get_best_marks(records).toDF("key", "item", "value")
    correlations = item_correlations(best_marks, fewest_keys=min_students)
    return correlations.toDF("subject_a", "subject_b", "n_students", "correlation")


def build_transcripts(records: DataFrame) -> DataFrame:
    """Return each student's mark records, sorted and numbered by subject and time.

    `previous_mark` is the student's mark from the previous attempt in the same subject.
    """
    attempts = scan_in_order(
        parse_mark_records(records).select(
            "key", "subject", "file_time", "line_id", "mark"
        ),
        ["subject", "file_time", "line_id"],
        ScanSpec(
            running_sums={"pos": F.lit(1)},
            previous={"before": F.struct("subject", "mark")},
        ),
        keys=["key"],
    )
    is_resit = F.col("before.subject") == F.col("subject")
    previous_mark = F.when(is_resit, F.col("before.mark")).alias("previous_mark")
    return attempts.select("key", "pos", "subject", "mark", "line_id", previous_mark)


def resit_gains(records: DataFrame) -> DataFrame:
    """Compare each resit with the previous attempt and aggregate the gains by subject.

    Returns (subject, n_resits, n_improved, mean_gain). Duplicate deliveries do not count as resits.
    """
    resits = scan_in_order(
        parse_mark_records(records).select(
            "key", "subject", "file_time", "line_id", "mark"
        ),
        ["file_time", "line_id"],
        ScanSpec(
            previous={"before": F.struct("line_id", "mark")},
            keep=F.col("before.line_id") != F.col("line_id"),
        ),
        keys=["key", "subject"],
    )
    gain = F.col("mark") - F.col("before.mark")
    return resits.groupBy("subject").agg(
        F.count("*").alias("n_resits"),
        F.count_if(gain > 0).alias("n_improved"),
        F.avg(gain).alias("mean_gain"),
    )


def compute_group_statistics(key_mapping: DataFrame, records: DataFrame) -> DataFrame:
    """Return (group_key, n_numbers, n_marks, mean_mark) across each student's keys that have marks.

    `key_mapping` maps each key to its `group_key`; records with unmapped keys are dropped.
    """
    totals_by_key = (
        parse_mark_records(records)
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.sum("mark").alias("total"))
    )
    return (
        totals_by_key.join(key_mapping, "key")
        .groupBy("group_key")
        .agg(
            F.count("*").alias("n_numbers"),
            F.sum("n").alias("n_marks"),
            (F.sum("total") / F.sum("n")).alias("mean_mark"),
        )
    )
