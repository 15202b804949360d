"""Split and build delimited lines.

Lines have no quoting or escaping and nothing is trimmed, which is why Spark's CSV reader is not
used. The three split functions differ only in which empty fields they keep:

    line       split_all          split_fields    split_collapsed
    "a,,b"     a, "", b           a, "", b        a, b
    ",a"       "", a              "", a           a
    "a,b,,"    a, b, "", ""       a, b            a, b
    ""         ""                 ""              (none)
    ",,"       "", "", ""         (none)          (none)
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import as_column

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def split_all(
    line: Column | str, sep: str = ",", n_needed: int | None = None
) -> Column:
    """Split a line, keeping empty fields. The remainder after `n_needed` fields is not split."""
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")
    return F.split(line, re.escape(sep), -1 if n_needed is None else n_needed + 1)


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line, dropping trailing empty fields."""
    line = as_column(line)
    empty_array = F.array().cast("array<string>")
    # Trimming scans the whole line, so only trim lines that end with a separator.
    trimmed = F.when(line.endswith(sep), F.rtrim(line, F.lit(sep))).otherwise(line)
    return F.when(is_only_separators(line, sep), empty_array).otherwise(
        split_all(trimmed, sep)
    )


def split_collapsed(line: Column | str, sep: str = ",") -> Column:
    """Split a line into non-empty fields, treating consecutive separators as one."""
    return F.array_remove(split_all(line, sep), "")


def first_field(line: Column | str, sep: str = ",") -> Column:
    """Return the text before the first separator, or the whole line if there is none."""
    return F.substring_index(line, sep, 1)


def field_or_empty(fields: Column | str, index: int) -> Column:
    """Return the field at a zero-based index, or an empty string if it is missing."""
    return F.coalesce(F.get(fields, index), F.lit(""))


def is_only_separators(line: Column | str, sep: str = ",") -> Column:
    """Check whether a line is non-empty and contains only separators."""
    return as_column(line).startswith(sep) & (F.rtrim(line, F.lit(sep)) == "")


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or all whitespace. Non-breaking spaces do not count."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(r"\P{javaWhitespace}")


def join_fields(columns: Sequence[Column | str], sep: str = ",") -> Column:
    """Concatenate columns into a line. Nulls become empty fields to preserve field positions."""
    return F.concat_ws(
        sep, *(F.coalesce(as_column(c).cast("string"), F.lit("")) for c in columns)
    )


def loose_key(key: Column | str) -> Column:
    """Normalize a hand-entered or spreadsheet key: padding, full-width digits, leading zeros."""
    return F.ltrim(
        F.translate(F.trim(key), _FULL_WIDTH_DIGITS, string.digits), F.lit("0")
    )


def substring_before_last(text: Column | str, sep: str) -> Column:
    """Return the text before the last separator, or an empty string if there is none."""
    suffix = F.substring_index(text, sep, -1)
    return F.substring(text, 1, F.length(text) - F.length(suffix) - len(sep))


def folder_of(path: Column | str) -> Column:
    """Return the parent directory of a file path."""
    return substring_before_last(path, "/")
