"""Tests for the file-to-file jobs on small example inputs. All names and marks are synthetic."""

import gzip
from itertools import pairwise

import pytest

from linemill.errors import MissingInputError, OutputOverlapError, RejectedLineError
from linemill.functions.numbers import ValueRanges
from linemill.plans import text_jobs
from linemill.plans.batch import JOB_NAMES, BatchInputs, run_batch
from linemill.plans.frequency_list import publish_frequency_list
from linemill.plans.sorted_output import (
    read_in_order,
    write_between_cuts,
    write_equal_parts,
    write_ranges,
)
from linemill.queries import estimates, jobs
from linemill.session import settings
from linemill.sources.scratch import KEPT_FOLDER_SETTING
from linemill.sources.text import read_lines
from tests.examples import (
    EXPECTED_COUNTS,
    EXPECTED_DESCENDING,
    EXPECTED_ENRICHED,
    INPUTS,
    EXPECTED_PAIRS,
    write_inputs,
)
from tests.support import (
    LARGE_INPUT_CONF,
    counting_reads,
    make_lines_df,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
    read_output_lines,
    write_text,
)

JOB_INPUTS = {
    "word_count": ["text"],
    "join_two_inputs": ["student", "record"],
    "join_by_path_tag": ["student,record"],
    "join_broadcast_lookup": ["lookup", "remote"],
    "sort_global_desc": ["score"],
    "sort_within_ranges": ["score"],
    "sort_total_ranges": ["score"],
    "sort_by_text_key": ["record"],
}


@pytest.fixture
def root(tmp_path):
    # "study" contains the roster's path marker, which must only be matched below the root.
    return write_inputs(tmp_path / "study")


@pytest.fixture
def run(spark, root):
    """Return a function that runs a job on the examples and reads its output in file order."""

    def run_job(job: str, output: str = "out", **options) -> list[str]:
        with settings(spark, LARGE_INPUT_CONF):
            paths = [*JOB_INPUTS[job], str(root / output)]
            getattr(text_jobs, job)(spark, *paths, root=str(root), **options)
        return read_output_lines(root / output)

    return run_job


@pytest.mark.parametrize(
    "job, expected",
    [
        ("word_count", EXPECTED_COUNTS),
        ("join_two_inputs", EXPECTED_PAIRS),
        ("join_by_path_tag", EXPECTED_PAIRS),
        ("join_broadcast_lookup", EXPECTED_ENRICHED),
    ],
)
def test_keyed_jobs_write_expected_output(run, job, expected):
    assert run(job, in_order=True) == expected
    assert sorted(run(job)) == sorted(expected)


def test_marker_in_parent_directory_tags_all_lines_as_left(spark, root):
    text_jobs.join_by_path_tag(spark, f"{root}/student,{root}/record", f"{root}/out")
    assert read_output_lines(root / "out") == []


def test_lookup_keeps_last_line_per_key_across_splits(spark, root, run):
    write_text(root / "lookup" / "lines", [f"{n % 3},name{n}" for n in range(3000)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert run("join_broadcast_lookup", in_order=True)[:2] == [
            "1,name2998,math,90",
            "2,name2999,art,75",
        ]


def test_global_sort(run):
    assert run("sort_global_desc") == EXPECTED_DESCENDING


def test_range_buckets_are_ascending_with_lines_sorted_descending(root, run):
    top = EXPECTED_DESCENDING[:4]
    middle = EXPECTED_DESCENDING[4:8]
    bottom = EXPECTED_DESCENDING[8:]
    assert run("sort_within_ranges") == bottom + middle + top
    assert [read_output_lines(root / "out" / f"bucket={n}") for n in range(3)] == [
        bottom,
        middle,
        top,
    ]
    assert run("sort_within_ranges", n_ranges=1) == EXPECTED_DESCENDING


@pytest.mark.parametrize("n_parts", [1, 3, 12])
def test_partitions_are_balanced_and_globally_sorted(root, run, n_parts):
    assert run("sort_total_ranges", n_parts=n_parts) == EXPECTED_DESCENDING
    sizes = [
        len(read_output_lines(partition_dir))
        for partition_dir in (root / "out").glob("part_no=*")
    ]
    assert len(sizes) == n_parts and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    "write, layout",
    [
        (write_ranges, ValueRanges(1)),
        (write_ranges, ValueRanges(2, maximum=10**6)),
        (write_equal_parts, 1),
        (write_equal_parts, 3),
        (write_between_cuts, []),
        (write_between_cuts, [40_000]),
    ],
)
def test_partitions_stay_sorted_when_sort_spills(spark, tmp_path, write, layout):
    scores_df = spark.range(100_000).selectExpr("string(id) AS line", "id AS k")
    write(scores_df, str(tmp_path), layout)
    written_scores = [int(line) for line in read_output_lines(tmp_path)]
    assert len(written_scores) == 100_000
    assert sum(a <= b for a, b in pairwise(written_scores)) == 0


def test_text_keys_sort_in_byte_order(root, run):
    expected = ["", ",x", "1,b", "1 ,a", "10", "9", "Z", "a", "\uffee", "\U0001f600"]
    write_text(root / "record" / "lines", reversed(expected))
    assert run("sort_by_text_key") == expected


def test_line_positions_follow_file_order_across_splits(spark, tmp_path):
    lines = [f"line {n}" for n in range(1, 901)]
    for name, (start, end) in {"a": (0, 700), "b": (700, 700), "c": (700, 900)}.items():
        write_text(tmp_path / name, lines[start:end])
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        numbered_df = read_in_order(spark, str(tmp_path)).select("pos", "line")
        assert collect_sorted_rows(numbered_df) == list(enumerate(lines, start=1))


@pytest.mark.parametrize(
    "job, folder, line, reason",
    [
        ("join_two_inputs", "student", ",,", "no_fields"),
        ("join_by_path_tag", "record", ",", "no_fields"),
        ("sort_by_text_key", "record", ",", "no_fields"),
        ("join_broadcast_lookup", "remote", "", "no_fields"),
        ("join_broadcast_lookup", "remote", "1,math", "too_short"),
        ("sort_global_desc", "score", "name,score", "bad_number"),
        ("sort_global_desc", "score", "a,9223372036854775808", "bad_number"),
        ("sort_total_ranges", "score", "a, 7", "bad_number"),
        ("sort_within_ranges", "score", "a,7.0", "bad_number"),
        ("sort_within_ranges", "score", "a,-34", "illegal_range"),
    ],
)
def test_invalid_line_is_quarantined_or_fails_job(
    spark, root, run, job, folder, line, reason
):
    expected = sorted(run(job))
    write_text(root / folder / "bad", [line])

    with pytest.raises(RejectedLineError, match=f"{reason}: '{line}' in {folder}/bad"):
        run(job)
    assert sorted(read_output_lines(root / "out")) == expected

    assert sorted(run(job, rejects=f"{root}/rejects")) == expected
    assert collect_sorted_rows(spark.read.parquet(f"{root}/rejects")) == [
        (f"{folder}/bad", line, reason)
    ]


@pytest.mark.parametrize("job", JOB_INPUTS)
def test_output_path_overlapping_input_raises(root, run, job):
    for name in ",".join(JOB_INPUTS[job]).split(","):
        for output in (name, f"{name}/out", "."):
            with pytest.raises(OutputOverlapError):
                run(job, output)
        assert (root / name / "lines").read_text().split("\n")[:-1] == INPUTS[name]


@pytest.mark.parametrize("rejects", ["out", "out/rejects", "score"])
def test_rejects_path_overlapping_output_or_input_raises(root, run, rejects):
    with pytest.raises(OutputOverlapError):
        run("sort_global_desc", rejects=f"{root}/{rejects}")


def test_missing_lookup_raises_and_preserves_existing_output(spark, root):
    write_text(root / "out" / "part-0", ["kept"])
    with pytest.raises(MissingInputError):
        text_jobs.join_broadcast_lookup(
            spark, "gone", "remote", f"{root}/out", root=str(root)
        )
    assert read_output_lines(root / "out") == ["kept"]


def test_restarted_batch_skips_completed_jobs_and_retries_failed_jobs(spark, root):
    inputs = BatchInputs(str(root), scores="contest")
    output = f"{root}/out"
    initial_reports = run_batch(spark, inputs, output)
    assert [report.job for report in initial_reports] == list(JOB_NAMES)
    assert [report.status for report in initial_reports] == ["succeeded"] * 4 + [
        "failed"
    ] * 2
    assert "contest" in initial_reports[-1].error

    write_text(root / "contest" / "lines", INPUTS["score"])
    write_text(root / "out" / "sort_global_desc" / "part-99999", ["partial,1"])
    rerun_reports = run_batch(spark, inputs, output)
    assert [report.status for report in rerun_reports] == ["skipped"] * 4 + [
        "succeeded"
    ] * 2
    assert [report.lines_in for report in rerun_reports] == [7, 12, 12, 7, 19, 19]
    assert [report.lines_out for report in rerun_reports] == [7, 7, 7, 4, 14, 14]
    assert read_output_lines(root / "out" / "sort_global_desc") == EXPECTED_DESCENDING


def test_batch_compresses_and_counts_all_joined_rows(spark, supplied, tmp_path):
    with settings(spark, {KEPT_FOLDER_SETTING: str(tmp_path)}):
        output_counts = {
            job: n
            for job, _, n in collect_sorted_rows(jobs.run_all_jobs(spark, supplied))
        }
    for job, sql in (
        ("join_two_inputs", jobs.JOIN_TWO_INPUTS_SQL),
        ("join_by_path_tag", jobs.JOIN_BY_PATH_TAG_SQL),
    ):
        compressed = b"".join(
            file.read_bytes() for file in tmp_path.glob(f"*/{job}/part-*")
        )
        expected_lines = sorted(
            f"{left}\t{right}" for _, left, right in fetch_sql_rows(supplied, sql)
        )
        assert len(compressed) < sum(map(len, expected_lines)) / 3
        assert (
            sorted(gzip.decompress(compressed).decode().split("\n")[:-1])
            == expected_lines
        )
        assert output_counts[job] == len(expected_lines)


def test_batch_rejects_unknown_jobs(spark, root):
    with pytest.raises(ValueError, match="unknown jobs: nope"):
        run_batch(spark, BatchInputs(str(root)), f"{root}/out", ["word_count", "nope"])


def test_restarted_frequency_list_reuses_stored_counts(spark, tmp_path):
    expected = ["1\t2\t2\tb", "2\t1\t3\ta\tb", "3\t1\t4\ta,b"]
    for lines in (["b a,b  b", "a\tb"], ["never counted"]):
        publish_frequency_list(make_lines_df(spark, lines), str(tmp_path))
        assert read_output_lines(tmp_path / "ranking") == expected


def test_join_reads_each_input_only_twice_with_keep_pairs(spark, root, monkeypatch):
    read_counters = []

    def spy_read_lines(*args, **kwargs):
        lines_df, read_counter = counting_reads(read_lines(*args, **kwargs))
        read_counters.append(read_counter)
        return lines_df

    monkeypatch.setattr(text_jobs, "read_lines", spy_read_lines)
    with settings(spark, LARGE_INPUT_CONF):
        paths = (f"{root}/{name}" for name in ("student", "record", "out"))
        joined_df = text_jobs.join_two_inputs(spark, *paths, keep_pairs=True)
        assert sorted(
            f"{left}\t{right}" for _, left, right in joined_df.collect()
        ) == sorted(EXPECTED_PAIRS)
    assert [counter.value for counter in read_counters] == [
        2 * len(INPUTS[name]) for name in ("student", "record")
    ]
    assert "Exchange" not in get_physical_plan(joined_df)


def test_sorted_write_and_ordered_read_do_not_checkpoint_lines(
    spark, tmp_path, monkeypatch
):
    scores_df = spark.range(1000).selectExpr("string(id) AS line", "id AS k")
    original_checkpoint = type(scores_df).checkpoint

    def spy_checkpoint(df):
        assert "line" not in df.columns
        return original_checkpoint(df)

    monkeypatch.setattr(type(scores_df), "checkpoint", spy_checkpoint)
    with settings(spark, LARGE_INPUT_CONF):
        write_equal_parts(scores_df, str(tmp_path))
    numbered_df = read_in_order(spark, str(tmp_path)).select("pos", "line")
    # Use a different input split size from the one in effect when the lines were counted.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert collect_sorted_rows(numbered_df) == [
            (n, str(1000 - n)) for n in range(1, 1001)
        ]


def test_sort_reuses_range_bounds_from_previous_run(spark, supplied, awkward, root):
    bounds_dir = root / "approx_range_bounds"
    with settings(spark, {KEPT_FOLDER_SETTING: str(root)}):
        bounds = [
            row.cut_k
            for row in estimates.approx_range_bounds(spark, supplied).collect()
        ]
        original_contents = {file: file.read_bytes() for file in bounds_dir.iterdir()}
        rows = estimates.sort_by_stored_bounds(spark, awkward).collect()
    assert all(row.part_no == sum(row.k <= bound for bound in bounds) for row in rows)

    text_jobs.sort_between_cuts(spark, str(bounds_dir), f"{root}/score", f"{root}/out")
    assert read_output_lines(root / "out") == EXPECTED_DESCENDING
    assert {
        file: file.read_bytes() for file in bounds_dir.iterdir()
    } == original_contents
    with pytest.raises(MissingInputError):
        text_jobs.sort_between_cuts(
            spark, f"{root}/gone", f"{root}/score", f"{root}/out"
        )
