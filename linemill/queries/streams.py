"""Queries that replay a table through a streaming job and return the job's final result."""

from pyspark.sql import DataFrame, SparkSession

from linemill.formats import get_latest_nonblank_names
from linemill.operators.joins import Lookup
from linemill.queries import sql_views as views
from linemill.sources.scratch import get_output_path
from linemill.sources.tables import read_table, get_table_path
from linemill.streaming import intake, joins, totals
from linemill.streaming.feeds import replay_table
from linemill.streaming.job import StreamJob


def stream_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running word counts over the text stream."""
    job = totals.RunningWordCounts(spark, get_output_path(spark, "stream_word_count"))
    return _replay_tables(job, sf_dir, "text_lines")


STREAM_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS cnt FROM {views.TOKENS} GROUP BY word"
)


def stream_word_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words in weekly event-time windows, accepting arbitrarily late data."""
    job = totals.WeeklyWordCounts(spark, get_output_path(spark, "stream_word_windows"))
    return _replay_tables(job, sf_dir, "text_lines")


STREAM_WORD_WINDOWS_SQL = f"""
    SELECT date_trunc('week', {views.UTC_DAY})::DATE AS week_start, word, count(*) AS cnt
    FROM {views.WORDS} GROUP BY ALL"""


def stream_lookup_last_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest name per key from an out-of-order roster stream."""
    job = totals.LatestNames(spark, get_output_path(spark, "stream_lookup_last_wins"))
    return _replay_tables(job, sf_dir, "student_lines")


STREAM_LOOKUP_LAST_WINS_SQL = f"""
    SELECT f[1] AS key, last(f[2] ORDER BY file_time, line_id) AS name,
           max(file_time) AS file_time, count(*) AS n_lines
    FROM (SELECT *, {views.NON_EMPTY_FIELDS} AS f FROM student_lines) WHERE len(f) >= 2 GROUP BY 1"""


def stream_daily_marks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain mark statistics per exam date and subject, counting late records separately."""
    job = totals.DailyMarks(spark, get_output_path(spark, "stream_daily_marks"))
    return _replay_tables(job, sf_dir, "record_lines")


STREAM_DAILY_MARKS_SQL = f"""
    SELECT exam_date, subject, count(*) FILTER (NOT is_late) AS n_marks,
           avg(mark) FILTER (NOT is_late) AS mean_mark, count(*) FILTER (is_late) AS n_late
    FROM (SELECT *, {views.UTC_DAY} - exam_date > 7 AS is_late FROM {views.MARKS})
    WHERE exam_date IS NOT NULL GROUP BY exam_date, subject"""


def stream_top_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a live leaderboard of the top 100 labels by best score."""
    job = totals.LiveLeaderboard(spark, get_output_path(spark, "stream_top_scores"))
    return _replay_tables(job, sf_dir, "score_lines")


STREAM_TOP_SCORES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY max(k) DESC, label))::INT AS pos, label, max(k) AS best_k
    FROM {views.SCORES} GROUP BY label QUALIFY pos <= 100"""


def stream_lookup_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich streaming records with names from the static lookup table."""
    lookup = Lookup(
        get_latest_nonblank_names(
            read_table(spark, sf_dir, "lookup_lines"), ["line_no"]
        ),
        "key",
    )
    job = joins.EnrichedRecords(
        spark, get_output_path(spark, "stream_lookup_join"), lookup
    )
    return _replay_tables(job, sf_dir, "record_lines")


STREAM_LOOKUP_JOIN_SQL = f"SELECT * FROM {views.ENRICHED_RECORDS}"


def stream_two_input_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the roster and record streams on key where event times are at most a week apart."""
    job = joins.PairedStreams(spark, get_output_path(spark, "stream_two_input_join"))
    return _replay_tables(job, sf_dir, "student_lines", "record_lines")


STREAM_TWO_INPUT_JOIN_SQL = f"""
    SELECT key, l.line_id AS left_id, r.line_id AS right_id,
           l.line AS left_line, r.line AS right_line
    FROM {views.KEYED_STUDENTS} l JOIN {views.KEYED_RECORDS} r USING (key)
    WHERE abs(epoch_us(l.file_time) - epoch_us(r.file_time)) <= 168 * 3600 * 1000000::BIGINT"""


def stream_range_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate streaming score lines and append each to its range bucket's directory."""
    job = intake.RoutedScores(spark, get_output_path(spark, "stream_range_routing"))
    return _replay_tables(job, sf_dir, "score_lines")


STREAM_RANGE_ROUTING_SQL = (
    f"SELECT line_id, line, k, bucket FROM {views.BUCKETED_SCORES}"
)


def stream_dedupe_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate an at-least-once record stream into a table."""
    job = intake.FirstDeliveries(spark, get_output_path(spark, "stream_dedupe_records"))
    return _replay_tables(job, sf_dir, "record_lines")


STREAM_DEDUPE_RECORDS_SQL = (
    "SELECT DISTINCT line_id, file_path, file_time, line FROM record_lines"
)


def _replay_tables(job: StreamJob, sf_dir: str, *table_names: str) -> DataFrame:
    """Replay the named tables through a streaming job and return its result."""
    feeds = [
        replay_table(
            job.spark, get_table_path(sf_dir, name), f"{job.folder}/feeds/{name}"
        )
        for name in table_names
    ]
    return job.catch_up(*feeds)
