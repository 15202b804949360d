"""Queries that parse, validate and clean delimited lines."""

from pyspark.sql import DataFrame, SparkSession

from linemill.formats import parse_roster_entries
from linemill.operators import lines
from linemill.queries import sql_views as views
from linemill.reports import quality
from linemill.reports.matching import union_keyed_inputs
from linemill.sources.scratch import checkpoint, get_output_path
from linemill.sources.tables import read_table
from linemill.sources.text import write_lines


def split_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each record line into positional fields, keeping leading and interior empty fields."""
    records = read_table(spark, sf_dir, "record_lines")
    return lines.with_fields(records).select("line_id", "fields", "n_fields")


SPLIT_FIELDS_SQL = f"""
    SELECT line_id, {views.FIELDS} AS fields, len(fields)::INT AS n_fields
    FROM record_lines WHERE line IS NOT NULL"""


def split_fields_collapsed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each roster line into its non-empty fields."""
    students = read_table(spark, sf_dir, "student_lines")
    return lines.with_fields(students, collapse=True).select(
        "line_id", "fields", "n_fields"
    )


SPLIT_FIELDS_COLLAPSED_SQL = f"""
    SELECT line_id, {views.NON_EMPTY_FIELDS} AS fields, len(fields)::INT AS n_fields
    FROM student_lines WHERE line IS NOT NULL"""


def key_by_first_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each record line's first field as its join key, leaving the line unchanged."""
    records = read_table(spark, sf_dir, "record_lines")
    return lines.with_key(records).select("line_id", "key", "line")


KEY_BY_FIRST_FIELD_SQL = f"SELECT line_id, key, line FROM {views.KEYED_RECORDS}"


def filter_field_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep score lines with exactly two fields, matching the filter used by the sort queries."""
    scores = lines.with_fields(read_table(spark, sf_dir, "score_lines"))
    return lines.filter_field_count(scores, exactly=2).select("line_id", "line")


FILTER_FIELD_COUNT_SQL = (
    f"SELECT line_id, line FROM score_lines WHERE len({views.FIELDS}) = 2"
)


def filter_not_blank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter out roster entries whose name is empty or whitespace-only."""
    entries = parse_roster_entries(read_table(spark, sf_dir, "student_lines"))
    return lines.filter_not_blank(entries, "name").select("line_id", "key", "name")


FILTER_NOT_BLANK_SQL = f"""
    SELECT line_id, key, name FROM {views.ROSTER_ENTRIES}
    WHERE NOT regexp_full_match(name, {views.BLANK_PATTERN})"""


def parse_long_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each score line's parse status and numeric sort key."""
    scores = read_table(spark, sf_dir, "score_lines")
    return lines.with_long_key(scores, strict=False).select("line_id", "status", "k")


PARSE_LONG_KEY_SQL = f"""
    SELECT line_id,
           CASE WHEN line IS NULL THEN 'null_line' WHEN len({views.FIELDS}) <> 2 THEN 'field_count'
                WHEN k IS NULL THEN 'bad_number' ELSE 'ok' END AS status, k
    FROM score_lines LEFT JOIN (SELECT line_id, k FROM {views.SCORES}) USING (line_id)"""


def union_tagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the keyed roster lines (tag 1) and record lines (tag 2)."""
    students = read_table(spark, sf_dir, "student_lines")
    records = read_table(spark, sf_dir, "record_lines")
    return union_keyed_inputs(students, records).select("tag", "key", "line")


UNION_TAGGED_SQL = f"""
    SELECT 1::TINYINT AS tag, key, line FROM {views.KEYED_STUDENTS}
    UNION ALL SELECT 2::TINYINT, key, line FROM {views.KEYED_RECORDS}"""


def input_shape_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each delimited input by field count to detect ragged rows."""
    tables = ("student_lines", "record_lines", "score_lines")
    return quality.profile_field_counts(
        {name: read_table(spark, sf_dir, name) for name in tables}
    )


INPUT_SHAPE_PROFILE_SQL = f"""
    SELECT source, coalesce(len({views.FIELDS}), -1)::INT AS n_fields,
           coalesce(len({views.NON_EMPTY_FIELDS}), -1)::INT AS n_filled, count(*) AS n_rows,
           count(DISTINCT file_path) AS n_files, max(strlen(line))::INT AS max_bytes
    FROM (SELECT 'student_lines' AS source, * FROM student_lines
          UNION ALL SELECT 'record_lines', * FROM record_lines
          UNION ALL SELECT 'score_lines', * FROM score_lines)
    GROUP BY ALL"""


def dedupe_record_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deduplicated record lines and return them with their entry and delivery counts."""
    deduped = checkpoint(
        quality.deduplicate_lines(read_table(spark, sf_dir, "record_lines"))
    )
    write_lines(deduped, get_output_path(spark, "dedupe_record_lines"))
    return deduped


DEDUPE_RECORD_LINES_SQL = """
    SELECT line, first(line_id ORDER BY file_time, line_id) AS line_id,
           first(file_path ORDER BY file_time, line_id) AS file_path,
           count(DISTINCT line_id) AS n_entries, count(*) AS n_rows
    FROM record_lines WHERE line IS NOT NULL GROUP BY line"""
