"""Narrow (shuffle-free) transformations for DataFrames with a `line` column."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linemill.functions.columns import evaluate_once
from linemill.functions.fields import (
    first_field,
    is_blank,
    is_only_separators,
    split_collapsed,
    split_fields,
)
from linemill.functions.numbers import ValueRanges, parse_long


def with_fields(
    lines: DataFrame, sep: str = ",", *, collapse: bool = False
) -> DataFrame:
    """Drop null lines and split the rest, adding `fields` and `n_fields`.

    Trailing empty fields are dropped. With `collapse`, all empty fields are dropped.
    """
    split_fn = split_collapsed if collapse else split_fields
    return (
        lines.where(F.col("line").isNotNull())
        .withColumn("fields", split_fn("line", sep))
        .withColumn("n_fields", F.size("fields"))
    )


def filter_field_count(
    lines: DataFrame, *, exactly: int | None = None, at_least: int | None = None
) -> DataFrame:
    """Filter the output of `with_fields` by an exact or minimum field count."""
    if (exactly is None) == (at_least is None):
        raise ValueError("give either exactly or at_least")
    n_fields = F.col("n_fields")
    return lines.where(n_fields >= at_least if exactly is None else n_fields == exactly)


def filter_not_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where `column` is null, empty or only whitespace."""
    return df.where(~is_blank(column))


def with_key(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Add the first field, which may be empty, as `key`. Drop null and separator-only lines."""
    return lines.where(~is_only_separators("line", sep)).withColumn(
        "key", first_field("line", sep)
    )


def get_keyless_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Return the lines that contain only separators and therefore have no fields."""
    return lines.where(is_only_separators("line", sep))


def observe_line_count(lines: DataFrame, observation: Observation | None) -> DataFrame:
    """Record the row count as `n_lines` in `observation`, if given, when an action runs.

    The count is exact only if no shuffle follows, since Spark may run upstream stages twice.
    """
    return (
        lines
        if observation is None
        else lines.observe(observation, F.count("*").alias("n_lines"))
    )


def union_labelled(inputs: Mapping[str | int, DataFrame], name: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending each input's label as column `name`."""
    labelled_dfs = [
        df.select(F.lit(label).alias(name), "*") for label, df in inputs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def union_tagged(inputs: Mapping[int, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending each input's tinyint `tag`."""
    return union_labelled(inputs, "tag").withColumn("tag", F.col("tag").cast("tinyint"))


def with_long_key(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Parse and validate `label,integer` lines, adding `status` and the integer `k`.

    The status is `null_line`, `field_count`, `bad_number` or `ok`; `k` is null unless it is `ok`.
    If `strict`, an invalid number fails the job with an error that includes the value.
    """
    has_two_fields = F.size("_fields") == 2
    raw_value = F.get("_fields", 1)
    parsed_value = parse_long(raw_value)
    if strict:
        message = F.format_string("'%s' is not a 64-bit integer", raw_value)
        parsed_value = F.coalesce(parsed_value, F.raise_error(message))
    status = (
        F.when(F.col("line").isNull(), "null_line")
        .when(~has_two_fields, "field_count")
        .when(F.col("k").isNull(), "bad_number")
        .otherwise("ok")
    )
    return (
        lines.withColumn("_fields", evaluate_once(split_fields("line")))
        .withColumn("k", evaluate_once(F.when(has_two_fields, parsed_value)))
        .withColumn("status", status)
        .drop("_fields")
    )


def with_bucket(
    df: DataFrame,
    value_col: str,
    ranges: ValueRanges = ValueRanges(),
    *,
    name: str = "bucket",
    strict: bool = True,
) -> DataFrame:
    """Add a bucket column with the index of the range that contains each value.

    A value below the lowest range fails the job if `strict`, and otherwise gets a null bucket.
    """
    bucket = ranges.bucket_of(value_col)
    if strict:
        bucket = F.coalesce(
            bucket, F.raise_error(F.format_string("%s is in no range", value_col))
        )
    return df.withColumn(name, bucket)
