"""Queries that export tables as text files and run the text jobs on them."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.errors import LinemillError
from linemill.formats import parse_valid_scores
from linemill.functions.fields import split_all
from linemill.operators.lines import union_labelled
from linemill.operators.ordering import sort_rows
from linemill.plans import text_jobs
from linemill.plans.batch import BatchInputs, run_batch
from linemill.plans.comparison import compare_outputs
from linemill.plans.screening import prevalidate_join_inputs
from linemill.plans.sorted_output import read_in_order
from linemill.queries import sql_views as views
from linemill.sources.filesystem import mark_finished
from linemill.sources.scratch import get_output_path, new_scratch_path
from linemill.sources.tables import read_table
from linemill.sources.text import read_key_values, read_lines, write_lines
from linemill.sources.unpack import unpack_lines

# Avoid naming the roster directory "student", so only a file's original path sets its join side.
_FOLDERS = {
    "text_lines": "text",
    "student_lines": "roster",
    "record_lines": "record",
    "score_lines": "score",
    "lookup_lines": "lookup",
}


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in the essays, writing one `word<TAB>count` line per word."""
    root = _export_tables_as_text(spark, sf_dir, "text_lines")
    output_dir = get_output_path(spark, "word_count")
    text_jobs.word_count(spark, "text", output_dir, root=root)
    counts = read_key_values(spark, [output_dir])
    return counts.select(
        F.col("key").alias("word"), F.col("value").cast("bigint").alias("cnt")
    )


WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM {views.TOKENS} GROUP BY word"


def join_two_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join roster lines with record lines on their first field."""
    root = _export_tables_as_text(spark, sf_dir, "student_lines", "record_lines")
    options = dict(
        root=root, keep_pairs=True, **_get_output_paths(spark, "join_two_inputs")
    )
    return text_jobs.join_two_inputs(spark, "roster", "record", **options)


JOIN_TWO_INPUTS_SQL = f"""
    SELECT key, l.line AS left_line, r.line AS right_line
    FROM {views.KEYED_STUDENTS} l JOIN {views.KEYED_RECORDS} r USING (key)"""


def join_by_path_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join a mixed set of files, treating those with `stu` in their path as the roster."""
    root = _export_tables_as_text(
        spark, sf_dir, by_file=("student_lines", "record_lines")
    )
    options = dict(
        root=root, keep_pairs=True, **_get_output_paths(spark, "join_by_path_tag")
    )
    return text_jobs.join_by_path_tag(spark, "roster,record", recursive=True, **options)


JOIN_BY_PATH_TAG_SQL = f"""
    WITH mixed AS (FROM {views.KEYED_STUDENTS} UNION ALL FROM {views.KEYED_RECORDS})
    SELECT key, l.line AS left_line, r.line AS right_line
    FROM mixed l JOIN mixed r USING (key)
    WHERE contains(l.file_path, 'stu') AND NOT contains(r.file_path, 'stu')"""


def join_broadcast_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich records with lookup names, dropping those whose name is missing or blank."""
    root = _export_tables_as_text(spark, sf_dir, "lookup_lines", "record_lines")
    output_paths = _get_output_paths(spark, "join_broadcast_lookup")
    text_jobs.join_broadcast_lookup(
        spark, "lookup", "record", root=root, **output_paths
    )
    fields = split_all("line")
    columns = [
        fields[i].alias(name) for i, name in enumerate(text_jobs.ENRICHED_COLUMNS)
    ]
    return read_lines(spark, [output_paths["output"]]).select(columns)


JOIN_BROADCAST_LOOKUP_SQL = f"SELECT key, name, f1, f2 FROM {views.ENRICHED_RECORDS}"


def sort_global_desc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the score lines in descending order and return each with its output position."""
    root = _export_tables_as_text(spark, sf_dir, "score_lines")
    output_paths = _get_output_paths(spark, "sort_global_desc")
    text_jobs.sort_global_desc(spark, "score", root=root, **output_paths)
    return parse_valid_scores(read_in_order(spark, output_paths["output"])).select(
        "pos", "line", "k"
    )


SORT_GLOBAL_DESC_SQL = f"""
    SELECT row_number() OVER (ORDER BY k DESC, line) AS pos, line, k FROM {views.SCORES}"""


def sort_within_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the score lines into three fixed ranges and sort each in descending order."""
    root = _export_tables_as_text(spark, sf_dir, "score_lines")
    output_paths = _get_output_paths(spark, "sort_within_ranges")
    text_jobs.sort_within_ranges(spark, "score", root=root, **output_paths)
    sorted_scores = parse_valid_scores(
        read_in_order(spark, output_paths["output"], per_subfolder=True)
    )
    return sorted_scores.select(F.col("subfolder").alias("bucket"), "pos", "line", "k")


SORT_WITHIN_RANGES_SQL = f"""
    SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY k DESC, line) AS pos, line, k
    FROM {views.BUCKETED_SCORES}"""


def run_all_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the six text jobs as one batch and report each job's input and output line counts."""
    flat_tables = ("text_lines", "score_lines", "lookup_lines")
    root = _export_tables_as_text(
        spark, sf_dir, *flat_tables, by_file=("student_lines", "record_lines")
    )
    inputs = BatchInputs(root, students="roster")
    reports = run_batch(
        spark, inputs, get_output_path(spark, "run_all_jobs"), compress_pairs=True
    )
    if failures := [
        f"{report.job}: {report.error}" for report in reports if report.error
    ]:
        raise LinemillError("\n".join(failures))
    table = pa.Table.from_pylist([vars(report) for report in reports])
    return spark.createDataFrame(table.select(["job", "lines_in", "lines_out"]))


_BOTH_INPUTS = "(FROM student_lines UNION ALL FROM record_lines)"

RUN_ALL_JOBS_SQL = f"""
    SELECT 'word_count' AS job, (SELECT count(line) FROM text_lines) AS lines_in,
           (SELECT count(*) FROM ({WORD_COUNT_SQL})) AS lines_out
    UNION ALL SELECT 'join_two_inputs', (SELECT count(line) FROM {_BOTH_INPUTS}),
           (SELECT count(*) FROM ({JOIN_TWO_INPUTS_SQL}))
    UNION ALL SELECT 'join_by_path_tag', (SELECT count(line) FROM {_BOTH_INPUTS}),
           (SELECT count(*) FROM ({JOIN_BY_PATH_TAG_SQL}))
    UNION ALL SELECT 'join_broadcast_lookup', (SELECT count(line) FROM record_lines),
           (SELECT count(*) FROM ({JOIN_BROADCAST_LOOKUP_SQL}))
    UNION ALL SELECT 'sort_global_desc', (SELECT count(line) FROM score_lines),
           (SELECT count(*) FROM {views.SCORES})
    UNION ALL SELECT 'sort_within_ranges', (SELECT count(line) FROM score_lines),
           (SELECT count(*) FROM {views.BUCKETED_SCORES})"""


def compare_job_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both pair joins and return the lines whose counts differ between the outputs."""
    root = _export_tables_as_text(
        spark, sf_dir, by_file=("student_lines", "record_lines")
    )
    first_paths, second_paths = (
        _get_output_paths(spark, f"compare_job_outputs_{n}")
        for n in ("first", "second")
    )
    read_options = dict(root=root, recursive=True)
    sides = [read_lines(spark, side, **read_options) for side in ("roster", "record")]
    options = dict(
        screened=prevalidate_join_inputs(*sides), compress=True, **read_options
    )
    text_jobs.join_two_inputs(spark, "roster", "record", **options, **first_paths)
    text_jobs.join_by_path_tag(spark, "roster,record", **options, **second_paths)
    report_dir = get_output_path(spark, "compare_job_outputs")
    return compare_outputs(
        spark, first_paths["output"], second_paths["output"], report_dir
    ).differences


COMPARE_JOB_OUTPUTS_SQL = f"""
    SELECT left_line || chr(9) || right_line AS line,
           count(*) FILTER (is_first) AS n_first, count(*) FILTER (NOT is_first) AS n_second
    FROM (SELECT true AS is_first, * FROM ({JOIN_TWO_INPUTS_SQL})
          UNION ALL SELECT false, * FROM ({JOIN_BY_PATH_TAG_SQL}))
    GROUP BY line HAVING n_first <> n_second"""


def _get_output_paths(spark: SparkSession, job: str) -> dict[str, str]:
    """Return a job's `output` and `rejects` directories."""
    job_dir = get_output_path(spark, job)
    return {"output": f"{job_dir}/lines", "rejects": f"{job_dir}/rejects"}


def _export_tables_as_text(
    spark: SparkSession, sf_dir: str, *tables: str, by_file: tuple[str, ...] = ()
) -> str:
    """Export tables as text to a new directory, preserving file paths for those in `by_file`."""
    root = new_scratch_path(spark, "inputs")
    if by_file:
        combined = union_labelled(
            {_FOLDERS[n]: read_table(spark, sf_dir, n) for n in by_file}, "top"
        )
        unpack_lines(
            combined.withColumn("file_path", F.concat_ws("/", "top", "file_path")), root
        )
    for name in by_file:
        # This also creates the directory if the table is empty.
        mark_finished(spark, f"{root}/{_FOLDERS[name]}")
    for name in tables:
        lines = read_table(spark, sf_dir, name)
        output_df = sort_rows(lines, ["line_no"]) if name == "lookup_lines" else lines
        write_lines(output_df, f"{root}/{_FOLDERS[name]}")
    return root
