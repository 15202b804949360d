"""Queries that join the roster with the records, and diagnostics for that join."""

from pyspark.sql import DataFrame, SparkSession

from linemill.queries import sql_views as views
from linemill.reports import matching
from linemill.sources.scratch import get_output_path
from linemill.sources.tables import read_tables, overwrite_table


def join_full_outer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full outer join of students and records, partitioned by match status (`side`)."""
    students, records = read_tables(spark, sf_dir, "student_lines", "record_lines")
    reconciled = matching.reconcile(students, records)
    return overwrite_table(
        reconciled, get_output_path(spark, "join_full_outer"), split_by=["side"]
    )


JOIN_FULL_OUTER_SQL = f"""
    SELECT key, CASE WHEN r.line IS NULL THEN 'left' WHEN l.line IS NULL THEN 'right'
                     ELSE 'both' END AS side, l.line AS left_line, r.line AS right_line
    FROM {views.KEYED_STUDENTS} l FULL JOIN {views.KEYED_RECORDS} r USING (key)"""


def join_key_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the output rows per join key to detect skew before running the join."""
    students, records = read_tables(spark, sf_dir, "student_lines", "record_lines")
    return matching.profile_join_keys(students, records)


JOIN_KEY_PROFILE_SQL = f"""
    WITH counts AS (
        SELECT key, coalesce(l.n, 0) AS n_left, coalesce(r.n, 0) AS n_right,
               n_left * n_right AS n_pairs
        FROM (SELECT key, count(*) AS n FROM {views.KEYED_STUDENTS} GROUP BY key) l
        FULL JOIN (SELECT key, count(*) AS n FROM {views.KEYED_RECORDS} GROUP BY key) r USING (key))
    SELECT *, n_pairs / greatest(sum(n_pairs) OVER (), 1) AS pair_share FROM counts"""


def join_near_miss_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find record keys unmatched only because of padding, leading zeros or full-width digits."""
    students, records = read_tables(spark, sf_dir, "student_lines", "record_lines")
    return matching.find_near_miss_keys(students, records)


_NORMALIZED_KEY = (
    "ltrim(translate(trim(key, ' '), '０１２３４５６７８９', '0123456789'), '0')"
)

JOIN_NEAR_MISS_KEYS_SQL = f"""
    WITH known AS (SELECT DISTINCT key, {_NORMALIZED_KEY} AS loose FROM {views.KEYED_STUDENTS}),
    lost AS (
        SELECT key, {_NORMALIZED_KEY} AS loose, count(*) AS n_records
        FROM {views.KEYED_RECORDS} ANTI JOIN known USING (key) GROUP BY key)
    SELECT lost.key AS record_key, known.key AS student_key, n_records,
           count(*) OVER (PARTITION BY lost.key) AS n_candidates
    FROM lost JOIN known USING (loose) WHERE loose <> ''"""


def repair_record_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the record lines, repairing malformed keys that resolve to exactly one roster key."""
    students, records = read_tables(spark, sf_dir, "student_lines", "record_lines")
    repaired = matching.repair_keys(students, records)
    return overwrite_table(repaired, get_output_path(spark, "repair_record_keys"))


REPAIR_RECORD_KEYS_SQL = f"""
    WITH repairs AS (FROM ({JOIN_NEAR_MISS_KEYS_SQL}) WHERE n_candidates = 1)
    SELECT line_id, coalesce(student_key || regexp_replace(line, '^[^,]*', ''), line) AS line,
           record_key AS old_key
    FROM {views.KEYED_RECORDS} LEFT JOIN repairs ON key = record_key"""


def misfiled_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List files that path tagging assigns to the wrong join side, with counts of lost pairs."""
    students, records = read_tables(spark, sf_dir, "student_lines", "record_lines")
    return matching.misfiled_files(students, records)


MISFILED_FILES_SQL = f"""
    WITH lines AS (
        SELECT 1::TINYINT AS tag, key, file_path, NOT contains(file_path, 'stu') AS is_misfiled
        FROM {views.KEYED_STUDENTS}
        UNION ALL SELECT 2::TINYINT, key, file_path, contains(file_path, 'stu')
        FROM {views.KEYED_RECORDS}),
    partners AS (SELECT tag, key, count(*) AS n FROM lines WHERE NOT is_misfiled GROUP BY ALL)
    SELECT l.tag, file_path, count(*) AS n_lines, coalesce(sum(n), 0)::BIGINT AS n_lost_pairs
    FROM lines l LEFT JOIN partners p ON l.key = p.key AND l.tag = 3 - p.tag
    WHERE is_misfiled GROUP BY ALL"""
