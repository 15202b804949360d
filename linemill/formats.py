"""Parsers for the input line formats.

    roster    key,name[,class[,former key[,remark]]]
    record    key,subject,mark[,exam date[,remark]]
    score     label,integer
    lookup    key,name[,...]

Any line may be malformed, so each parser documents which lines it drops. The parsers add
columns and preserve the input columns, such as `line_id` and `file_time`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.columns import evaluate_once
from linemill.functions.fields import (
    field_or_empty,
    first_field,
    split_all,
    split_collapsed,
)
from linemill.functions.numbers import ValueRanges, is_digits
from linemill.functions.times import parse_date
from linemill.operators.aggregates import get_latest_per_key
from linemill.operators.lines import filter_not_blank, with_long_key

ENTRY_ORDER = ("file_time", "line_id")
RECORD_COLUMNS = ("key", "subject", "mark", "exam_date")

_MAX_MARK_DIGITS = 3


def parse_roster_entries(lines: DataFrame) -> DataFrame:
    """Parse `key`, `name` and `class_code`, dropping roster lines with an empty key or name."""
    entries = _with_named_fields(lines, ("key", "name", "class_code"))
    return entries.where((F.col("key") != "") & (F.col("name") != ""))


def get_latest_roster_entries(lines: DataFrame, *columns: str) -> DataFrame:
    """Return `key` and the given columns from the latest roster entry for each key."""
    entries = parse_roster_entries(lines).select("key", *ENTRY_ORDER, *columns)
    return get_latest_per_key(entries, "key", ENTRY_ORDER).select("key", *columns)


def parse_numeric_key_links(lines: DataFrame) -> DataFrame:
    """Return (key, former) for roster lines with a numeric key; a non-numeric `former` is null."""
    parsed_df = _with_named_fields(lines, ("key", "name", "class_code", "former"))
    former_key = F.when(is_digits("former"), F.col("former"))
    return parsed_df.where(is_digits("key")).select("key", former_key.alias("former"))


def parse_mark_records(lines: DataFrame) -> DataFrame:
    """Parse the typed `RECORD_COLUMNS`, dropping lines that lack a key, subject or valid mark.

    A missing or invalid exam date is parsed as null.
    """
    is_valid = (F.col("key") != "") & (F.col("subject") != "") & _is_mark("mark")
    typed_cols = {
        "mark": F.col("mark").try_cast("int"),
        "exam_date": parse_date("exam_date"),
    }
    return (
        _with_named_fields(lines, RECORD_COLUMNS)
        .where(is_valid)
        .withColumns(typed_cols)
    )


def parse_dated_records(lines: DataFrame) -> DataFrame:
    """Return the rows from `parse_mark_records` that have a valid exam date."""
    records = parse_mark_records(lines).withColumn(
        "exam_date", evaluate_once("exam_date")
    )
    return records.where(F.col("exam_date").isNotNull())


def validate_records(lines: DataFrame) -> DataFrame:
    """Add a `status` to every record line: its first validation error, or `loaded` if valid.

    The typed `RECORD_COLUMNS` are populated only for `loaded` lines. The exam date is optional.
    """
    status = (
        F.when(F.col("line").isNull(), "null_line")
        .when(F.col("key") == "", "no_key")
        .when(F.col("subject") == "", "no_subject")
        .when(~_is_mark("mark"), "bad_mark")
        .when((F.col("date_text") != "") & F.col("exam_date").isNull(), "bad_date")
        .otherwise("loaded")
    )
    is_loaded = F.col("status") == "loaded"
    return (
        _with_named_fields(lines, ("key", "subject", "mark", "date_text"))
        .withColumn("exam_date", evaluate_once(parse_date("date_text")))
        .withColumn("status", evaluate_once(status))
        .withColumns({name: F.when(is_loaded, F.col(name)) for name in RECORD_COLUMNS})
        .withColumn("mark", F.col("mark").try_cast("int"))
        .drop("date_text")
    )


def parse_valid_scores(lines: DataFrame) -> DataFrame:
    """Parse `label` and `k`, keeping two-field lines whose second field is a 64-bit integer."""
    parsed_df = with_long_key(lines, strict=False).drop("status")
    return parsed_df.where(F.col("k").isNotNull()).withColumn(
        "label", first_field("line")
    )


def routed_scores(lines: DataFrame, ranges: ValueRanges) -> DataFrame:
    """Add `k`, `bucket` and `reason` to the two-field score lines.

    `reason` is null if the score falls in a range, otherwise `bad_number` or `illegal_range`.
    """
    status = F.col("status")
    reason = F.when(status == "bad_number", status).when(
        F.col("bucket").isNull(), "illegal_range"
    )
    return (
        with_long_key(lines, strict=False)
        .where(status.isin("ok", "bad_number"))
        .withColumn("bucket", ranges.bucket_of("k"))
        .withColumn("reason", reason)
        .drop("status")
    )


def parse_lookup_entries(lines: DataFrame) -> DataFrame:
    """Parse the first two non-empty fields as `key` and `name`, dropping lines with fewer."""
    entries = _with_named_fields(lines, ("key", "name"), collapse=True)
    return entries.where(F.col("name") != "")


def parse_complete_records(lines: DataFrame) -> DataFrame:
    """Parse the first three non-empty fields as `key`, `f1` and `f2`, dropping lines with fewer."""
    return _with_named_fields(lines, ("key", "f1", "f2"), collapse=True).where(
        F.col("f2") != ""
    )


def get_latest_names(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each key's latest (key, name) lookup entry by `order_by`, including blank names."""
    entries = parse_lookup_entries(lines).select("key", "name", *order_by)
    return get_latest_per_key(entries, "key", order_by).select("key", "name")


def get_latest_nonblank_names(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return `get_latest_names` without blank names, so a later blank acts as a tombstone."""
    return filter_not_blank(get_latest_names(lines, order_by), "name")


def _with_named_fields(
    lines: DataFrame, names: Sequence[str], *, collapse: bool = False
) -> DataFrame:
    """Add leading fields as string columns, empty if missing. `collapse` skips empty fields."""
    fields = (
        split_collapsed("line") if collapse else split_all("line", n_needed=len(names))
    )
    return (
        lines.withColumn("_fields", evaluate_once(fields))
        .withColumns(
            {name: field_or_empty("_fields", i) for i, name in enumerate(names)}
        )
        .drop("_fields")
    )


def _is_mark(col_name: str) -> Column:
    return (F.octet_length(col_name) <= _MAX_MARK_DIGITS) & is_digits(col_name)
