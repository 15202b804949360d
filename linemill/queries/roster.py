"""Queries that track roster changes over time."""

from pyspark.sql import DataFrame, SparkSession

from linemill.queries import sql_views as views
from linemill.reports import marks, roster
from linemill.sources.scratch import get_output_path
from linemill.sources.tables import read_table, read_tables, overwrite_table


def roster_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each student's name and class history with validity intervals (SCD Type 2)."""
    history = roster.build_roster_history(read_table(spark, sf_dir, "student_lines"))
    return overwrite_table(history, get_output_path(spark, "roster_history"))


ROSTER_HISTORY_SQL = f"""
    WITH starts AS (
        FROM {views.ROSTER_ENTRIES}
        WINDOW by_time AS (PARTITION BY key ORDER BY file_time, line_id)
        QUALIFY name IS DISTINCT FROM lag(name) OVER by_time
             OR class_code IS DISTINCT FROM lag(class_code) OVER by_time)
    SELECT key, (row_number() OVER in_turn)::INT AS version_no, name, class_code,
           file_time AS valid_from, lead(file_time) OVER in_turn AS valid_to
    FROM starts WINDOW in_turn AS (PARTITION BY key ORDER BY file_time, line_id)"""


def join_as_of_roster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each record to the student's name as of the record's `file_time`."""
    return roster.join_names_as_of(
        *read_tables(spark, sf_dir, "student_lines", "record_lines")
    )


JOIN_AS_OF_ROSTER_SQL = f"""
    WITH versions AS (
        SELECT key, file_time, arg_max(name, line_id) AS name, max(line_id) AS entry_id
        FROM {views.ROSTER_ENTRIES} GROUP BY key, file_time)
    SELECT m.line_id, m.key, subject, mark, name, entry_id
    FROM {views.MARKS} m
    ASOF LEFT JOIN versions v ON m.key = v.key AND m.file_time >= v.file_time"""


def student_number_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each student's current and former student numbers to one canonical join key."""
    return roster.group_student_numbers(read_table(spark, sf_dir, "student_lines"))


STUDENT_NUMBER_GROUPS_SQL = """
    WITH RECURSIVE used AS (
        SELECT split_part(line, ',', 1) AS a, split_part(line, ',', 4) AS former,
               CASE WHEN regexp_full_match(former, '[0-9]+') THEN former ELSE a END AS b
        FROM student_lines WHERE regexp_full_match(a, '[0-9]+')),
    links AS MATERIALIZED (
        SELECT DISTINCT * FROM (SELECT a, b FROM used UNION ALL SELECT b, a FROM used)),
    reached(key, origin) AS (
        SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
        UNION SELECT b, origin FROM reached JOIN links ON key = a WHERE origin < b)
    SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size
    FROM (SELECT key, min(origin) AS group_key FROM reached GROUP BY key)"""


def renumbered_student_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each student's mark count and mean across all of their student numbers."""
    students, records = read_tables(spark, sf_dir, "student_lines", "record_lines")
    return marks.compute_group_statistics(
        roster.group_student_numbers(students), records
    )


RENUMBERED_STUDENT_MARKS_SQL = f"""
    SELECT group_key, count(DISTINCT key) AS n_numbers, count(*) AS n_marks, avg(mark) AS mean_mark
    FROM ({STUDENT_NUMBER_GROUPS_SQL}) JOIN {views.MARKS} USING (key) GROUP BY group_key"""
