"""Queries that use or maintain a key-to-name lookup."""

from pyspark.sql import DataFrame, SparkSession

from linemill.formats import get_latest_names, get_latest_nonblank_names
from linemill.functions.fields import is_blank, join_fields
from linemill.operators.joins import Lookup
from linemill.queries import sql_views as views
from linemill.reports import enrichment
from linemill.sources.scratch import checkpoint, get_output_path
from linemill.sources.tables import read_table, read_tables
from linemill.sources.text import write_lines


def lookup_last_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the roster by key, keeping the last name in file order, and flag blank names."""
    names = get_latest_names(
        read_table(spark, sf_dir, "student_lines"), ["file_path", "line_id"]
    )
    return names.withColumn("is_blank", is_blank("name"))


LOOKUP_LAST_WINS_SQL = f"""
    SELECT f[1] AS key, f[2] AS name, regexp_full_match(name, {views.BLANK_PATTERN}) AS is_blank
    FROM (SELECT *, {views.NON_EMPTY_FIELDS} AS f FROM student_lines) WHERE len(f) >= 2
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY file_path DESC, line_id DESC) = 1"""


def join_semi_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Semi-join the records against the lookup keys that have a non-blank name."""
    records, lookup = read_tables(spark, sf_dir, "record_lines", "lookup_lines")
    names = get_latest_nonblank_names(lookup, ["line_no"])
    return enrichment.filter_known_records(records.select("line_id", "line"), names)


JOIN_SEMI_FILTER_SQL = f"""
    SELECT line_id, line FROM record_lines
    WHERE {views.NON_EMPTY_FIELDS}[1] IN (SELECT key FROM {views.VALID_NAMES})"""


def lookup_miss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records by file and lookup outcome: joined, or the reason they were dropped."""
    records, lookup = read_tables(spark, sf_dir, "record_lines", "lookup_lines")
    names = Lookup(get_latest_names(lookup, ["line_no"]), "key")
    return enrichment.build_miss_report(records.select("file_path", "line"), names)


LOOKUP_MISS_REPORT_SQL = f"""
    SELECT file_path,
           CASE WHEN line IS NULL THEN 'null_line' WHEN len(f) = 0 THEN 'no_fields'
                WHEN name IS NULL THEN 'unknown_key'
                WHEN regexp_full_match(name, {views.BLANK_PATTERN}) THEN 'blank_name'
                WHEN len(f) < 3 THEN 'too_short' ELSE 'joined' END AS outcome, count(*) AS n_rows
    FROM (SELECT *, {views.NON_EMPTY_FIELDS} AS f FROM record_lines)
    LEFT JOIN {views.LOOKUP_NAMES} ON f[1] = key GROUP BY ALL"""


def lookup_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the lookup's names against the roster and write a corrected lookup."""
    lookup, students = read_tables(spark, sf_dir, "lookup_lines", "student_lines")
    refreshed = checkpoint(
        enrichment.refresh_names(get_latest_names(lookup, ["line_no"]), students)
    )
    write_lines(
        refreshed,
        get_output_path(spark, "lookup_refresh"),
        join_fields(["key", "new_name"]),
    )
    return refreshed


LOOKUP_REFRESH_SQL = f"""
    SELECT key, l.name AS old_name, coalesce(e.name, l.name) AS new_name,
           CASE WHEN e.name IS NULL THEN 'missing' WHEN e.name = l.name THEN 'same'
                ELSE 'changed' END AS status
    FROM {views.LOOKUP_NAMES} l LEFT JOIN {views.CURRENT_ROSTER_ENTRIES} e USING (key)"""
