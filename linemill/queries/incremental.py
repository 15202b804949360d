"""Queries that build a stored table incrementally and return its final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.times import is_before, utc_month, utc_quarter
from linemill.plans.change_feed import JoinedRecords
from linemill.plans.incremental import (
    CurrentRoster,
    LatestMarks,
    ScoreRanking,
    WordTotals,
    batch_by_line_id,
)
from linemill.plans.record_table import RecordTable
from linemill.queries import sql_views as views
from linemill.queries.periods import LAST_QUARTER
from linemill.sources.scratch import get_output_path
from linemill.sources.tables import read_table, read_tables


def word_count_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the essays' word counts into the stored totals in monthly batches."""
    totals = WordTotals(spark, get_output_path(spark, "word_count_merge"))
    totals.merge_all(utc_month("file_time"), read_table(spark, sf_dir, "text_lines"))
    return totals.read()


WORD_COUNT_MERGE_SQL = f"""
    SELECT word, count(*) AS cnt, min(file_time) AS first_seen, max(file_time) AS last_seen
    FROM {views.TOKENS} GROUP BY word"""


def roster_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert student lines into the current roster in four batches, in load order."""
    students = read_table(spark, sf_dir, "student_lines")
    roster = CurrentRoster(spark, get_output_path(spark, "roster_upsert"))
    roster.merge_all(batch_by_line_id(students, 4), students)
    return roster.read()


ROSTER_UPSERT_SQL = f"""
    SELECT * FROM {views.CURRENT_ROSTER_ENTRIES} WHERE NOT regexp_full_match(name, {views.BLANK_PATTERN})"""


def latest_marks_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each student's latest mark per subject in quarterly batches."""
    latest_marks = LatestMarks(spark, get_output_path(spark, "latest_marks_upsert"))
    latest_marks.merge_all(
        utc_quarter("file_time"), read_table(spark, sf_dir, "record_lines")
    )
    return latest_marks.read()


LATEST_MARKS_UPSERT_SQL = f"""
    SELECT key, subject, last(mark ORDER BY exam_date, line_id) AS mark,
           max(exam_date) AS exam_date, count(DISTINCT line_id) AS n_attempts
    FROM {views.MARKS} WHERE exam_date IS NOT NULL GROUP BY key, subject"""


def score_ranking_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the last quarter's scores into the stored ranking, keeping each label's prior rank."""
    scores = read_table(spark, sf_dir, "score_lines")
    is_before_last_quarter = is_before("file_time", LAST_QUARTER)
    output_dir = get_output_path(spark, "score_ranking_merge")
    ranking = ScoreRanking(spark, output_dir)
    ranking.merge("earlier", scores.where(is_before_last_quarter))
    ranking.merge("last-quarter", scores.where(~is_before_last_quarter))
    ranking.publish(f"{output_dir}/published")
    return ranking.read()


SCORE_RANKING_MERGE_SQL = f"""
    SELECT label, best_k, rank() OVER (ORDER BY best_k DESC) AS place, old_place
    FROM (SELECT label, max(k) AS best_k FROM {views.SCORES} GROUP BY label)
    LEFT JOIN (SELECT label, rank() OVER (ORDER BY max(k) DESC) AS old_place FROM {views.SCORES}
               WHERE file_time < TIMESTAMPTZ '{LAST_QUARTER}' GROUP BY label) USING (label)"""


def load_record_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load records into a typed table, quarantine invalid lines, and return each line's status."""
    table = RecordTable(spark, get_output_path(spark, "load_record_table"))
    table.load(read_table(spark, sf_dir, "record_lines"))
    return table.outcomes()


LOAD_RECORD_TABLE_SQL = f"""
    WITH checked AS (
        SELECT DISTINCT line_id,
               CASE WHEN line IS NULL THEN 'null_line' WHEN key = '' THEN 'no_key'
                    WHEN subject = '' THEN 'no_subject' WHEN mark IS NULL THEN 'bad_mark'
                    WHEN date_text <> '' AND exam_date IS NULL THEN 'bad_date'
                    ELSE 'loaded' END AS status, key, subject, mark, exam_date
        FROM {views.RECORD_FIELDS})
    SELECT * FROM checked WHERE status = 'loaded'
    UNION ALL BY NAME SELECT line_id, status FROM checked WHERE status <> 'loaded'"""


def join_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally join records with names in quarterly batches and return the change feed."""
    joined = JoinedRecords(spark, get_output_path(spark, "join_change_feed"))
    inputs = read_tables(spark, sf_dir, "student_lines", "record_lines")
    joined.merge_all(utc_quarter("file_time"), *inputs)
    batch_start = F.col("batch").cast("date").alias("batch_start")
    return joined.changes().select(
        batch_start, "line_id", "key", "change", "old_name", "new_name"
    )


JOIN_CHANGE_FEED_SQL = f"""
    WITH lines AS (
        SELECT *, date_trunc('quarter', {views.UTC_DAY})::DATE AS since,
               {views.NON_EMPTY_FIELDS} AS f, f[1] AS key
        FROM (SELECT true AS is_student, * FROM student_lines
              UNION ALL SELECT false, * FROM record_lines)
    ), so_far AS (
        FROM (SELECT DISTINCT since AS batch_start FROM lines) JOIN lines ON since <= batch_start
    ), names AS (
        SELECT batch_start, key, last(f[2] ORDER BY file_time, line_id) AS new_name
        FROM so_far WHERE is_student AND len(f) >= 2 GROUP BY batch_start, key
        HAVING NOT regexp_full_match(new_name, {views.BLANK_PATTERN})
    ), records AS (
        SELECT DISTINCT batch_start, line_id, key FROM so_far WHERE NOT is_student AND len(f) >= 3
    )
    SELECT batch_start, line_id, key,
           CASE WHEN old_name IS NULL THEN 'insert' WHEN new_name IS NULL THEN 'delete'
                ELSE 'update' END AS change, old_name, new_name
    FROM (SELECT *, lag(new_name) OVER (PARTITION BY line_id ORDER BY batch_start) AS old_name
          FROM records LEFT JOIN names USING (batch_start, key))
    WHERE old_name IS DISTINCT FROM new_name"""
