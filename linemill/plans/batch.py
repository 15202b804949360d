"""Run the six text jobs as a single restartable batch."""

import json
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from linemill.functions.numbers import ValueRanges
from linemill.operators.lines import observe_line_count
from linemill.plans import text_jobs
from linemill.plans.screening import prevalidate_scores, prevalidate_join_input
from linemill.sources import filesystem
from linemill.sources.text import LEFT_TAG, RIGHT_TAG, Paths, split_paths, read_lines

_LOG = logging.getLogger(__name__)

# Maps each job to the inputs counted in its `lines_in` metric.
_COUNTED_INPUTS = {
    "word_count": ("text",),
    "join_two_inputs": ("students", "records"),
    "join_by_path_tag": ("students", "records"),
    "join_broadcast_lookup": ("records",),
    "sort_global_desc": ("scores",),
    "sort_within_ranges": ("scores",),
}
JOB_NAMES = tuple(_COUNTED_INPUTS)
_PAIR_JOINS = ("join_two_inputs", "join_by_path_tag")
_RANGES = ValueRanges()


@dataclass(frozen=True)
class BatchInputs:
    """Input paths for a batch, relative to `root`. Directories are read recursively."""

    root: str
    text: Paths = "text"
    students: Paths = "student"
    records: Paths = "record"
    scores: Paths = "score"
    lookup: str = "lookup"


@dataclass(frozen=True)
class JobReport:
    """The outcome of a job: `succeeded`, `skipped` (completed by a previous run) or `failed`."""

    job: str
    status: str
    lines_in: int | None = None
    lines_out: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class _FirstPass:
    n_lines: int
    screened: DataFrame | None = None


def run_batch(
    spark: SparkSession,
    inputs: BatchInputs,
    output: str,
    jobs: Sequence[str] = JOB_NAMES,
    *,
    compress_pairs: bool = False,
) -> list[JobReport]:
    """Run the jobs concurrently and return a report for each; one failure does not stop the others.

    Each job writes to `<output>/<job>` and `<output>/rejects/<job>`. Rerunning the batch with the
    same output skips completed jobs and overwrites any partial output from the others.

    The two pair joins produce most of a batch's output. Set `compress_pairs` to gzip their files.
    """
    if unknown_jobs := set(jobs) - set(JOB_NAMES):
        raise ValueError(f"unknown jobs: {', '.join(sorted(unknown_jobs))}")
    batch = _Batch(spark, inputs, output, jobs, compress_pairs)
    with ThreadPoolExecutor(len(JOB_NAMES)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(batch.run), job)
            for job in dict.fromkeys(jobs)
        ]
        return [future.result() for future in futures]


class _Batch:
    """A single batch run. Each input is counted and prevalidated once for all jobs that use it."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: BatchInputs,
        output: str,
        jobs: Sequence[str],
        compress_pairs: bool,
    ) -> None:
        self._spark = spark
        self._inputs = inputs
        self._output = output
        self._has_lookup_join = "join_broadcast_lookup" in jobs
        self._compress_pairs = compress_pairs
        self._reading = {"root": inputs.root, "recursive": True}
        self._first_passes: dict[str, _FirstPass] = {}
        self._locks = {
            name: Lock() for names in _COUNTED_INPUTS.values() for name in names
        }

    def run(self, job: str) -> JobReport:
        spark = self._spark
        output_dir = f"{self._output}/{job}"
        counts_path = f"{output_dir}/_counts.json"
        if filesystem.is_finished(spark, output_dir):
            return JobReport(
                job,
                "skipped",
                **json.loads(filesystem.read_small_file(spark, counts_path)),
            )
        try:
            first_passes = [self._first_pass(name) for name in _COUNTED_INPUTS[job]]
            n_written = self._write(
                job, output_dir, [result.screened for result in first_passes]
            )
            counts = {
                "lines_in": sum(result.n_lines for result in first_passes),
                "lines_out": n_written,
            }
            filesystem.write_small_file(spark, counts_path, json.dumps(counts))
            filesystem.mark_finished(spark, output_dir)
        except Exception as error:
            _LOG.exception("%s failed", job)
            return JobReport(job, "failed", error=f"{type(error).__name__}: {error}")
        return JobReport(job, "succeeded", **counts)

    def _write(
        self, job: str, output_dir: str, screened: list[DataFrame | None]
    ) -> int:
        """Run a job and return the number of lines written."""
        paths = [getattr(self._inputs, name) for name in _COUNTED_INPUTS[job]]
        if job == "join_by_path_tag":
            paths = [[path for side_paths in paths for path in split_paths(side_paths)]]
        elif job == "join_broadcast_lookup":
            paths.insert(0, self._inputs.lookup)
        observation = Observation()
        options = {"written": observation}
        # Word count accepts any line, so it has no rejects.
        if job != "word_count":
            options["rejects"] = f"{self._output}/rejects/{job}"
            options["screened"] = screened if job in _PAIR_JOINS else screened[0]
        if job in _PAIR_JOINS:
            options["compress"] = self._compress_pairs
        elif job == "sort_within_ranges":
            options.update(n_ranges=_RANGES.count, maximum=_RANGES.maximum)
        getattr(text_jobs, job)(
            self._spark, *paths, output_dir, **options, **self._reading
        )
        return observation.get["n_lines"]

    def _first_pass(self, name: str) -> _FirstPass:
        with self._locks[name]:
            if name not in self._first_passes:
                self._first_passes[name] = self._count_input(name)
            return self._first_passes[name]

    def _count_input(self, name: str) -> _FirstPass:
        """Count an input's lines, prevalidating them in the same pass if a job can reject any."""
        lines = read_lines(self._spark, getattr(self._inputs, name), **self._reading)
        if name == "text":
            return _FirstPass(lines.count())
        observation = Observation()
        lines = observe_line_count(lines, observation)
        if name == "students":
            screened = prevalidate_join_input(lines, LEFT_TAG)
        elif name == "records":
            screened = prevalidate_join_input(
                lines, RIGHT_TAG, for_lookup=self._has_lookup_join
            )
        else:
            screened = prevalidate_scores(lines, _RANGES)
        return _FirstPass(observation.get["n_lines"], screened)
