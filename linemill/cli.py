"""Count, join, sort and stream delimited text lines.

The exit code is 0 on success, 1 on a failed run and 2 on a usage error. `compare` ends with 3 if
the outputs differ.
"""

import argparse
import inspect
import json
import sys
import traceback
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linemill.errors import LinemillError
from linemill.plans import incremental, text_jobs
from linemill.plans.batch import JOB_NAMES, BatchInputs, run_batch
from linemill.plans.change_feed import JoinedRecords
from linemill.plans.compaction import DEFAULT_TARGET_BYTES, CompactedFiles
from linemill.plans.comparison import compare_outputs
from linemill.plans.record_table import RecordTable
from linemill.queries import all_queries
from linemill.session import build_session
from linemill.sources.filesystem import check_no_path_overlap
from linemill.sources.scratch import KEPT_FOLDER_SETTING
from linemill.sources.tables import LINE_SCHEMA, overwrite_table
from linemill.sources.text import ROSTER_MARKER
from linemill.streaming import intake, joins, totals
from linemill.streaming.feeds import read_feed

_EXIT_OUTPUTS_DIFFER = 3

_MERGED_TABLES = {
    "word-totals": incremental.WordTotals,
    "roster": incremental.CurrentRoster,
    "latest-marks": incremental.LatestMarks,
    "score-ranking": incremental.ScoreRanking,
}

_STREAMS = {
    "word-counts": totals.RunningWordCounts,
    "weekly-word-counts": totals.WeeklyWordCounts,
    "latest-names": totals.LatestNames,
    "daily-marks": totals.DailyMarks,
    "leaderboard": totals.LiveLeaderboard,
    "routed-scores": intake.RoutedScores,
    "first-deliveries": intake.FirstDeliveries,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Arguments are checked before Spark is started."""
    arguments = vars(_build_parser().parse_args(argv))
    run = arguments.pop("run")
    settings = dict(arguments.pop("conf"))
    try:
        if "spark" in inspect.signature(run).parameters:
            arguments["spark"] = build_session(settings)
        return run(**arguments) or 0
    except LinemillError as error:
        print(f"linemill: {error}", file=sys.stderr)
        return 1
    except Exception:
        traceback.print_exc()
        return 1


def _run_all(
    spark: SparkSession,
    output: str,
    job: list[str] | None,
    compress_pairs: bool,
    **paths: str,
) -> None:
    """Run any or all of the six text jobs, skipping those that an earlier run finished."""
    inputs = BatchInputs(**paths)
    reports = run_batch(
        spark, inputs, output, job or JOB_NAMES, compress_pairs=compress_pairs
    )
    for report in reports:
        print(json.dumps(vars(report)))
    if failed := [report.job for report in reports if report.status == "failed"]:
        raise LinemillError(f"failed jobs: {', '.join(failed)}")


def _compare(spark: SparkSession, first: str, second: str, report: str) -> int:
    """Check whether two folders hold the same lines, in any order, and store the differences."""
    comparison = compare_outputs(spark, first, second, report)
    print(f"{comparison.outcome}: {comparison.n_differences} lines differ")
    return _EXIT_OUTPUTS_DIFFER if comparison.n_differences else 0


def _compact(spark: SparkSession, root: str, folder: str, **options) -> None:
    """Add the new text files of a folder tree to a table of few large files."""
    table = CompactedFiles(spark, folder)
    print(f"{table.pack(root, **options)} files packed")
    _print_unused_paths(table.unused_paths())


def _queries() -> None:
    """List the ready-made queries."""
    print(
        "\n".join(
            f"{name:26}{_get_doc_summary(query)}"
            for name, query in all_queries().items()
        )
    )


def _query(
    spark: SparkSession, name: str, tables: str, output: str | None, keep: str | None
) -> None:
    """Run a ready-made query over a folder of Parquet tables; show its result or store it."""
    check_no_path_overlap(
        spark, [folder for folder in (output, keep) if folder], [tables]
    )
    if keep:
        spark = spark.newSession()
        spark.conf.set(KEPT_FOLDER_SETTING, keep)
    result = all_queries()[name](spark, tables)
    if output:
        overwrite_table(result, output)
    else:
        result.show(truncate=60)


def _merge(
    spark: SparkSession, table: str, batch: str, lines: str, folder: str
) -> None:
    """Merge a named batch of lines (Parquet) into a stored table."""
    check_no_path_overlap(spark, [folder], [lines])
    rows = spark.read.schema(LINE_SCHEMA).parquet(lines)
    stored = _MERGED_TABLES[table](spark, folder)
    print(f"{batch}: {'applied' if stored.merge(batch, rows) else 'applied before'}")
    _print_unused_paths(stored.unused_paths())


def _merge_join(
    spark: SparkSession, batch: str, students: str, records: str, folder: str
) -> None:
    """Apply a named batch of roster and record lines (Parquet) to a stored join and its feed."""
    check_no_path_overlap(spark, [folder], [students, records])
    inputs = (
        spark.read.schema(LINE_SCHEMA).parquet(path) for path in (students, records)
    )
    joined = JoinedRecords(spark, folder)
    print(f"{batch}: {'applied' if joined.merge(batch, *inputs) else 'applied before'}")
    _print_unused_paths(joined.unused_paths())


def _load_records(spark: SparkSession, lines: str, folder: str) -> None:
    """Load record lines (Parquet) into a typed table and a quarantine."""
    check_no_path_overlap(spark, [folder], [lines])
    table = RecordTable(spark, folder)
    table.load(spark.read.schema(LINE_SCHEMA).parquet(lines))
    _print_unused_paths(table.unused_paths())


def _stream(
    spark: SparkSession, job: str, feed: str, folder: str, every: str | None
) -> None:
    """Process the line files (Parquet) that have arrived in a feed folder since the last run."""
    check_no_path_overlap(spark, [folder], [feed])
    stream = _STREAMS[job](spark, folder)
    stream.start(read_feed(spark, feed), every=every).awaitTermination()
    _print_unused_paths(stream.unused_paths())


def _stream_enrich(
    spark: SparkSession, lookup: str, feed: str, folder: str, every: str | None
) -> None:
    """Add names to arriving records from a lookup file that may be replaced meanwhile."""
    check_no_path_overlap(spark, [folder], [lookup, feed])
    job = joins.ReloadingEnrichedRecords(spark, folder, lookup)
    job.start(read_feed(spark, feed), every=every).awaitTermination()


def _stream_pairs(
    spark: SparkSession, left: str, right: str, folder: str, every: str | None
) -> None:
    """Pair the lines of two feeds that share a key and were written within a week."""
    check_no_path_overlap(spark, [folder], [left, right])
    feeds = read_feed(spark, left), read_feed(spark, right)
    job = joins.PairedStreams(spark, folder)
    job.start(*feeds, every=every).awaitTermination()
    _print_unused_paths(job.unused_paths())


def _print_unused_paths(paths: list[str]) -> None:
    for path in paths:
        print(f"no longer needed: {path}")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linemill", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positional: str, **choices: Sequence[str]):
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=_get_doc_summary(run), description=_get_doc_summary(run)
        )
        added.set_defaults(run=run)
        for argument in positional:
            added.add_argument(argument, choices=choices.get(argument))
        return added

    def text_job(run: Callable, *inputs: str):
        added = command(run, *inputs, "output")
        added.add_argument(
            "--root", help="the folder that the input paths are relative to"
        )
        added.add_argument(
            "--recursive", action="store_true", help="read subfolders too"
        )
        options = inspect.signature(run).parameters
        if "rejects" in options:
            added.add_argument(
                "--rejects", help="write bad lines here instead of failing on them"
            )
        if "in_order" in options:
            added.add_argument(
                "--in-order", action="store_true", help="sort the output by key"
            )
        if "compress" in options:
            added.add_argument(
                "--compress", action="store_true", help="write gzip files"
            )
        return added

    text_job(text_jobs.word_count, "text")
    text_job(text_jobs.join_two_inputs, "left", "right")
    by_path = text_job(text_jobs.join_by_path_tag, "inputs")
    by_path.add_argument(
        "--marker", default=ROSTER_MARKER, help="text in every left file's path"
    )
    text_job(text_jobs.join_broadcast_lookup, "lookup", "records")
    text_job(text_jobs.sort_global_desc, "scores")
    ranges = text_job(text_jobs.sort_within_ranges, "scores")
    ranges.add_argument("--n-ranges", type=_positive, default=3)
    ranges.add_argument("--maximum", type=_positive, default=100)
    parts = text_job(text_jobs.sort_total_ranges, "scores")
    parts.add_argument("--n-parts", type=_positive, default=3)
    text_job(text_jobs.sort_between_cuts, "cuts", "scores")
    text_job(text_jobs.sort_by_text_key, "inputs")

    batch = command(_run_all, "root", "output")
    batch.add_argument(
        "--job", action="append", choices=JOB_NAMES, help="run only this job"
    )
    batch.add_argument(
        "--compress-pairs", action="store_true", help="gzip the pair joins' output"
    )
    for name in ("text", "students", "records", "scores", "lookup"):
        default = getattr(BatchInputs, name)
        batch.add_argument(
            f"--{name}", default=default, help=f"under root (default {default})"
        )

    command(_compare, "first", "second", "report")
    compact = command(_compact, "root", "folder")
    compact.add_argument("--target-bytes", type=_positive, default=DEFAULT_TARGET_BYTES)
    compact.add_argument(
        "--rejects", help="list bad files here instead of failing on them"
    )

    command(_queries)
    query = command(_query, "name", "tables", name=sorted(all_queries()))
    query.add_argument("--output", help="store the result here as Parquet")
    query.add_argument(
        "--keep", help="keep the files, tables and models that it writes here"
    )
    command(_merge, "table", "batch", "lines", "folder", table=list(_MERGED_TABLES))
    command(_merge_join, "batch", "students", "records", "folder")
    command(_load_records, "lines", "folder")
    for stream in (
        command(_stream, "job", "feed", "folder", job=list(_STREAMS)),
        command(_stream_enrich, "lookup", "feed", "folder"),
        command(_stream_pairs, "left", "right", "folder"),
    ):
        stream.add_argument(
            "--every", help='keep running and look this often, e.g. "30 seconds"'
        )
    return parser
