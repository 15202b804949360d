"""Queries over exam marks."""

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.fields import join_fields
from linemill.queries import sql_views as views
from linemill.reports import marks
from linemill.sources.scratch import get_output_path
from linemill.sources.tables import read_table, read_tables, overwrite_table
from linemill.sources.text import write_lines


def student_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each student's current name with the count, min, max and mean of their marks."""
    return marks.compute_student_statistics(
        *read_tables(spark, sf_dir, "student_lines", "record_lines")
    )


STUDENT_STATISTICS_SQL = f"""
    SELECT key, name, count(*) AS n_marks, count(DISTINCT subject) AS n_subjects,
           min(mark) AS min_mark, max(mark) AS max_mark, avg(mark) AS mean_mark
    FROM {views.CURRENT_ROSTER_ENTRIES} JOIN {views.MARKS} USING (key) GROUP BY key, name"""


def class_subject_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate marks by class and subject, with subtotals for each and a grand total."""
    return marks.class_subject_totals(
        *read_tables(spark, sf_dir, "student_lines", "record_lines")
    )


CLASS_SUBJECT_TOTALS_SQL = f"""
    SELECT class_code, subject, count(*) AS n_marks, count(DISTINCT key) AS n_students,
           avg(mark) AS mean_mark
    FROM {views.CURRENT_ROSTER_ENTRIES} JOIN {views.MARKS} USING (key)
    GROUP BY CUBE (class_code, subject) HAVING count(*) > 0"""


def join_three_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the roster, exam records and contest scores into one row per student."""
    tables = read_tables(spark, sf_dir, "student_lines", "record_lines", "score_lines")
    return marks.build_student_report(*tables)


JOIN_THREE_INPUTS_SQL = f"""
    SELECT key, name, coalesce(m.n, 0) AS n_marks, mean_mark, coalesce(s.n, 0) AS n_scores, best_k
    FROM {views.CURRENT_ROSTER_ENTRIES}
    LEFT JOIN (SELECT key, count(*) AS n, avg(mark) AS mean_mark
               FROM {views.MARKS} GROUP BY key) m USING (key)
    LEFT JOIN (SELECT label AS key, count(*) AS n, max(k) AS best_k
               FROM {views.SCORES} GROUP BY label) s USING (key)"""


def student_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all students by the total of their best marks, and write `key,total` lines in order."""
    ranked = marks.leaderboard(
        *read_tables(spark, sf_dir, "student_lines", "record_lines")
    )
    write_lines(
        ranked,
        get_output_path(spark, "student_leaderboard"),
        join_fields(["key", "total"]),
    )
    return ranked


STUDENT_LEADERBOARD_SQL = f"""
    SELECT key, name, sum(best_mark)::BIGINT AS total,
           row_number() OVER (ORDER BY sum(best_mark) DESC, key) AS pos
    FROM {views.CURRENT_ROSTER_ENTRIES} JOIN {views.BEST_MARKS} USING (key) GROUP BY key, name"""


def top_students_per_subject(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the students with the top three marks in each subject, including ties."""
    return marks.get_top_students(read_table(spark, sf_dir, "record_lines"))


TOP_STUDENTS_PER_SUBJECT_SQL = f"""
    SELECT subject, key, best_mark,
           (dense_rank() OVER (PARTITION BY subject ORDER BY best_mark DESC))::INT AS place
    FROM {views.BEST_MARKS} QUALIFY place <= 3"""


def subject_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation of students' best marks for each pair of subjects."""
    return marks.compute_subject_correlations(read_table(spark, sf_dir, "record_lines"))


SUBJECT_CORRELATIONS_SQL = f"""
    SELECT a.subject AS subject_a, b.subject AS subject_b, count(*) AS n_students,
           CASE WHEN min(a.best_mark) < max(a.best_mark) AND min(b.best_mark) < max(b.best_mark)
                THEN corr(a.best_mark, b.best_mark) END AS correlation
    FROM {views.BEST_MARKS} a JOIN {views.BEST_MARKS} b ON a.key = b.key AND a.subject < b.subject
    GROUP BY 1, 2 HAVING count(*) >= 3"""


def records_secondary_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write transcripts with records grouped by student and sorted by subject and time."""
    transcripts = marks.build_transcripts(read_table(spark, sf_dir, "record_lines"))
    return overwrite_table(
        transcripts, get_output_path(spark, "records_secondary_sort")
    )


RECORDS_SECONDARY_SORT_SQL = f"""
    WITH numbered AS (
        SELECT key,
               row_number() OVER (PARTITION BY key ORDER BY subject, file_time, line_id) AS pos,
               subject, mark, line_id
        FROM {views.MARKS})
    SELECT *, lag(mark) OVER (PARTITION BY key, subject ORDER BY pos) AS previous_mark
    FROM numbered"""


def resit_gains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per subject how often, and by how much, resits improve on the previous attempt."""
    return marks.resit_gains(read_table(spark, sf_dir, "record_lines"))


RESIT_GAINS_SQL = f"""
    WITH attempts AS (
        SELECT subject,
               mark - lag(mark) OVER (PARTITION BY key, subject ORDER BY file_time, line_id) AS gain
        FROM (SELECT DISTINCT * FROM {views.MARKS}))
    SELECT subject, count(*) AS n_resits, count(*) FILTER (gain > 0) AS n_improved,
           avg(gain) AS mean_gain
    FROM attempts WHERE gain IS NOT NULL GROUP BY subject"""
