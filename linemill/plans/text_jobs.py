"""Jobs that read and write text files.

All jobs follow the same conventions:

* An input is a file, a directory, a glob pattern or a comma-separated list of those. `reading`
  accepts the `root` and `recursive` options of `read_lines`.
* The output directory is overwritten only after checking that the inputs exist and do not overlap
  it.
* Lines that a job cannot process are quarantined as Parquet in the `rejects` directory, with their
  source file and rejection reason. Without `rejects`, the job runs in strict mode and fails on any
  rejected line before modifying the output.
* Word count and join output is unordered. `in_order` sorts it bytewise by word, join key or
  enriched line, at the cost of an extra shuffle.
* The pair joins repeat a line for each match, so their output is several times larger than their
  input. `compress` writes gzip files, which every job reads transparently.
* Jobs on the same input can share a prevalidation scan: `screened` accepts the results that
  `plans.screening` stored for that input.
* An observation passed as `written` records the output line count as `n_lines`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.errors import RejectedLineError
from linemill.formats import routed_scores
from linemill.functions.fields import join_fields
from linemill.functions.numbers import ValueRanges
from linemill.operators.lines import (
    observe_line_count,
    get_keyless_lines,
    union_labelled,
    with_key,
)
from linemill.operators.ordering import sort_rows
from linemill.plans import sorted_output
from linemill.plans.screening import prevalidate_join_inputs
from linemill.reports.enrichment import enrich, get_enrichment_rejects, read_lookup
from linemill.reports.matching import join_lines_by_key
from linemill.reports.words import word_counts
from linemill.sources.filesystem import check_no_path_overlap
from linemill.sources.scratch import checkpoint
from linemill.sources.text import (
    LEFT_TAG,
    RIGHT_TAG,
    ROSTER_MARKER,
    Paths,
    split_paths,
    read_lines,
    read_tagged_lines,
    write_key_values,
    write_lines,
)

ENRICHED_COLUMNS = ("key", "name", "f1", "f2")

_ANY_VALUE = ValueRanges(count=1)


def word_count(
    spark: SparkSession,
    text: Paths,
    output: str,
    *,
    in_order: bool = False,
    written: Observation | None = None,
    **reading,
) -> None:
    """Write `word<TAB>count` for every space-delimited token, including the empty token."""
    _check_paths(spark, [text], output, None, reading)
    counts = word_counts(read_lines(spark, text, **reading), keep_empty=True)
    output_df = sort_rows(counts, ["word"]) if in_order else counts
    write_key_values(observe_line_count(output_df, written), output, "word", "cnt")


def join_two_inputs(
    spark: SparkSession,
    left: Paths,
    right: Paths,
    output: str,
    *,
    in_order: bool = False,
    rejects: str | None = None,
    keep_pairs: bool = False,
    compress: bool = False,
    screened: Sequence[DataFrame] = (),
    written: Observation | None = None,
    **reading,
) -> DataFrame | None:
    """Inner join two inputs on their first field and write `left line<TAB>right line` pairs.

    The text output is ambiguous when lines contain tabs. With `keep_pairs`, the pairs are
    checkpointed and returned as (key, left_line, right_line); the join still runs only once.
    `screened` holds the prevalidation results for the left and right inputs, in that order.
    """
    _check_paths(spark, [left, right], output, rejects, reading)
    sides = [read_lines(spark, side, **reading) for side in (left, right)]
    return _write_pairs(
        *sides, screened, output, rejects, in_order, keep_pairs, compress, written
    )


def join_by_path_tag(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    marker: str = ROSTER_MARKER,
    in_order: bool = False,
    rejects: str | None = None,
    keep_pairs: bool = False,
    compress: bool = False,
    screened: Sequence[DataFrame] = (),
    written: Observation | None = None,
    **reading,
) -> DataFrame | None:
    """Join a mixed input, using the files whose path contains `marker` as the left side.

    `screened` may be split in any way; its DataFrames need not correspond to the join sides.
    """
    _check_paths(spark, [inputs], output, rejects, reading)
    lines = read_tagged_lines(spark, inputs, marker, **reading)
    sides = [lines.where(F.col("tag") == tag) for tag in (LEFT_TAG, RIGHT_TAG)]
    if screened:
        combined = reduce(DataFrame.union, screened)
        is_left = F.col("file_path").contains(marker)
        screened = [combined.where(is_left), combined.where(~is_left)]
    return _write_pairs(
        *sides, screened, output, rejects, in_order, keep_pairs, compress, written
    )


def join_broadcast_lookup(
    spark: SparkSession,
    lookup: str,
    records: Paths,
    output: str,
    *,
    in_order: bool = False,
    rejects: str | None = None,
    screened: DataFrame | None = None,
    written: Observation | None = None,
    **reading,
) -> None:
    """Write `key,name,f1,f2` for each record whose key has a non-blank name in the lookup file.

    `screened` must be the result of prevalidating the records with `for_lookup`.
    """
    _check_paths(spark, [[lookup], records], output, rejects, reading)
    names = read_lookup(spark, lookup, **reading)
    lines = read_lines(spark, records, **reading)
    _quarantine_or_raise(
        get_enrichment_rejects(lines if screened is None else screened, names), rejects
    )
    enriched = enrich(lines, names).select(join_fields(ENRICHED_COLUMNS).alias("line"))
    write_lines(
        observe_line_count(
            sort_rows(enriched, ["line"]) if in_order else enriched, written
        ),
        output,
    )


def sort_global_desc(
    spark: SparkSession,
    scores: Paths,
    output: str,
    *,
    rejects: str | None = None,
    screened: DataFrame | None = None,
    written: Observation | None = None,
    **reading,
) -> None:
    """Write `label,integer` lines globally sorted by descending score."""
    lines = _read_scores(spark, scores, output, rejects, reading, _ANY_VALUE, screened)
    sorted_output.write_descending(lines, output, written=written)


def sort_within_ranges(
    spark: SparkSession,
    scores: Paths,
    output: str,
    *,
    n_ranges: int = 3,
    maximum: int = 100,
    rejects: str | None = None,
    screened: DataFrame | None = None,
    written: Observation | None = None,
    **reading,
) -> None:
    """Write `label,integer` lines to one subdirectory per fixed range, each sorted descending.

    `screened` must have been computed with the same ranges.
    """
    ranges = ValueRanges(n_ranges, maximum)
    lines = _read_scores(spark, scores, output, rejects, reading, ranges, screened)
    sorted_output.write_ranges(lines, output, ranges, written=written)


def sort_total_ranges(
    spark: SparkSession,
    scores: Paths,
    output: str,
    *,
    n_parts: int = 3,
    rejects: str | None = None,
    **reading,
) -> None:
    """Write `label,integer` lines in global descending order, split into equal-sized partitions."""
    lines = _read_scores(spark, scores, output, rejects, reading, _ANY_VALUE)
    sorted_output.write_equal_parts(lines, output, n_parts)


def sort_between_cuts(
    spark: SparkSession,
    cuts: str,
    scores: Paths,
    output: str,
    *,
    rejects: str | None = None,
    **reading,
) -> None:
    """Write `label,integer` lines in global descending order, partitioned at stored cut points."""
    _check_paths(spark, [[cuts]], output, rejects, {})
    cut_points = sorted_output.read_cut_points(spark, cuts)
    lines = _read_scores(spark, scores, output, rejects, reading, _ANY_VALUE)
    sorted_output.write_between_cuts(lines, output, cut_points)


def sort_by_text_key(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    rejects: str | None = None,
    **reading,
) -> None:
    """Write lines globally sorted in byte order by their first field, then by the whole line."""
    _check_paths(spark, [inputs], output, rejects, reading)
    lines = read_lines(spark, inputs, **reading)
    _quarantine_or_raise(_get_keyless_rejects(lines), rejects)
    sorted_output.write_sorted_by_key(with_key(lines), output)


def _check_paths(
    spark: SparkSession,
    inputs: list[Paths],
    output: str,
    rejects: str | None,
    reading: dict,
) -> None:
    input_paths = [
        path for paths in inputs for path in split_paths(paths, reading.get("root"))
    ]
    check_no_path_overlap(
        spark, [output] if rejects is None else [output, rejects], input_paths
    )


def _quarantine_or_raise(rejected: DataFrame, rejects_dir: str | None) -> None:
    rejected = rejected.select("file_path", "line", "reason")
    if rejects_dir is not None:
        rejected.hint("rebalance").write.mode("overwrite").parquet(rejects_dir)
    elif row := rejected.first():
        raise RejectedLineError(f"{row.reason}: {row.line!r} in {row.file_path}")


def _get_keyless_rejects(lines: DataFrame) -> DataFrame:
    return get_keyless_lines(lines).withColumn("reason", F.lit("no_fields"))


def _write_pairs(
    left: DataFrame,
    right: DataFrame,
    screened: Sequence[DataFrame],
    output: str,
    rejects: str | None,
    in_order: bool,
    keep: bool,
    compress: bool,
    written: Observation | None,
) -> DataFrame | None:
    """Join the inputs and write the pairs; without `screened`, validation adds a scan of each."""
    screened = screened or prevalidate_join_inputs(left, right)
    combined = union_labelled(
        dict(zip((LEFT_TAG, RIGHT_TAG), screened, strict=True)), "side"
    )
    _quarantine_or_raise(_get_keyless_rejects(combined), rejects)

    samples = [side.where("is_sampled") for side in screened]
    pairs = join_lines_by_key(left, right, samples=samples)
    pairs = checkpoint(pairs) if keep else pairs
    output_df = observe_line_count(
        sort_rows(pairs, pairs.columns) if in_order else pairs, written
    )
    write_key_values(output_df, output, "left_line", "right_line", compress=compress)
    return pairs if keep else None


def _read_scores(
    spark: SparkSession,
    scores: Paths,
    output: str,
    rejects: str | None,
    reading: dict,
    ranges: ValueRanges,
    screened: DataFrame | None = None,
) -> DataFrame:
    _check_paths(spark, [scores], output, rejects, reading)
    routed = routed_scores(read_lines(spark, scores, **reading), ranges)
    reject_candidates = routed if screened is None else routed_scores(screened, ranges)
    _quarantine_or_raise(reject_candidates.where(F.col("reason").isNotNull()), rejects)
    return routed.where(F.col("reason").isNull())
