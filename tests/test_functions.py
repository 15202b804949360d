"""Tests for column expressions against plain Python. The malformed values are synthetic."""

import re
import sys
import unicodedata
from datetime import date, datetime
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linemill.functions import fields, numbers, times, words
from linemill.functions.columns import evaluate_once
from linemill.functions.numbers import ValueRanges
from tests.support import day, get_physical_plan


def evaluate_column_function(spark, function, values) -> list:
    """Apply a column function to each value and return the results in input order."""
    result_df = spark.createDataFrame(pa.table({"value": values})).select(
        function("value")
    )
    return result_df.toArrow().column(0).to_pylist()


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


@pytest.mark.parametrize("sep", [",", " ", "\t", "|", ".", "\\"])
def test_splitters_differ_only_in_empty_field_handling(spark, sep):
    lines = generate_all_strings(f'a"\u2028{sep}', 4)

    def split(splitter):
        return evaluate_column_function(spark, lambda line: splitter(line, sep), lines)

    assert split(fields.split_all) == [line.split(sep) for line in lines]
    assert split(fields.split_collapsed) == [
        [f for f in line.split(sep) if f] for line in lines
    ]
    assert split(fields.split_fields) == [
        [] if line and not line.strip(sep) else line.rstrip(sep).split(sep)
        for line in lines
    ]


def test_rejects_multi_character_separator(spark):
    with pytest.raises(ValueError, match="one character"):
        fields.split_all("line", "::")


def test_is_blank_matches_whitespace_except_non_breaking_spaces(spark):
    codes = [code for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF]
    chars_df = spark.createDataFrame(pa.table({"c": [chr(code) for code in codes]}))
    actual = {ord(row.c) for row in chars_df.where(fields.is_blank("c")).collect()}
    separators = {
        code for code in codes if unicodedata.category(chr(code)).startswith("Z")
    }
    assert actual == {*range(0x09, 0x0E), *range(0x1C, 0x20), *separators} - {
        0xA0,
        0x2007,
        0x202F,
    }
    assert evaluate_column_function(
        spark, fields.is_blank, [None, "", " \t", " a"]
    ) == [True, True, True, False]


def test_join_fields_renders_null_as_empty_field(spark):
    joined = evaluate_column_function(
        spark, lambda v: fields.join_fields([v, F.lit(7), v]), [None, "a,b"]
    )
    assert joined == [",7,", "a,b,7,a,b"]


def test_loose_key_normalizes_padding_fullwidth_digits_and_leading_zeros(spark):
    keys = [" 007 ", "００70", "0 7", "\t7", "000"]
    assert evaluate_column_function(spark, fields.loose_key, keys) == [
        "7",
        "70",
        " 7",
        "\t7",
        "",
    ]


def test_folder_of_returns_parent_directory(spark):
    assert evaluate_column_function(
        spark, fields.folder_of, ["a/é/c.txt", "c.txt"]
    ) == ["a/é", ""]


def parse_strict_long(text: str) -> int | None:
    is_valid = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_valid else None


def test_parse_long_accepts_only_optional_sign_and_ascii_digits(spark):
    boundaries = [
        str(sign * 2**63 + offset) for sign in (-1, 1) for offset in (-1, 0, 1)
    ]
    texts = generate_all_strings("+-07. eL７\n", 3) + boundaries + ["0" * 40 + "8"]
    assert evaluate_column_function(spark, numbers.parse_long, texts) == [
        parse_strict_long(text) for text in texts
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(count=st.integers(2, 40), maximum=st.integers(0, 200))
def test_bucketing_truncates_toward_zero_and_last_bucket_is_unbounded(
    spark, count, maximum
):
    width = maximum // count + 1
    values = [-(2**63), *range(-210, 210), 2**63 - 1]
    buckets = [
        count - 1 if value >= maximum else int(value / width) for value in values
    ]
    expected = [bucket if bucket >= 0 else None for bucket in buckets]
    assert (
        evaluate_column_function(spark, ValueRanges(count, maximum).bucket_of, values)
        == expected
    )


def test_single_range_maps_all_values_to_bucket_zero(spark):
    assert evaluate_column_function(
        spark, ValueRanges(1).bucket_of, [-(2**63), 0, 2**63 - 1]
    ) == [0, 0, 0]


@pytest.mark.parametrize("count, maximum", [(0, 100), (3, -1)])
def test_rejects_invalid_ranges(count, maximum):
    with pytest.raises(ValueError):
        ValueRanges(count, maximum)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-1",
        "2024",
        "2024-01-01 ",
        "0000-01-01",
        "",
        None,
    ]
    actual = evaluate_column_function(spark, times.parse_date, ["2024-02-29", *invalid])
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid)


def test_calendar_periods_start_at_midnight_utc(spark):
    timestamps = [day(91 - 1e-6), day(91)]
    april = date(2024, 4, 1)
    assert evaluate_column_function(spark, times.utc_date, timestamps) == [
        date(2024, 3, 31),
        april,
    ]
    assert evaluate_column_function(spark, times.utc_week, timestamps) == [
        date(2024, 3, 25),
        april,
    ]
    assert evaluate_column_function(spark, times.utc_month, timestamps) == [
        date(2024, 3, 1),
        april,
    ]
    assert evaluate_column_function(spark, times.utc_quarter, timestamps) == [
        date(2024, 1, 1),
        april,
    ]


def test_is_before_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        times.is_before("file_time", datetime(2024, 1, 1))


def test_word_bigrams_pairs_adjacent_words(spark):
    bigrams = evaluate_column_function(
        spark, lambda line: words.word_bigrams(words.words(line)), ["", "a", " a  a b"]
    )
    assert [[tuple(bigram.values()) for bigram in line] for line in bigrams] == [
        [],
        [],
        [("a", "a"), ("a", "b")],
    ]


def test_evaluate_once_prevents_expression_inlining_in_filters(spark):
    hashed_df = spark.range(3).withColumn(
        "digest", evaluate_once(F.md5(F.col("id").cast("string")))
    )
    filtered_df = hashed_df.where(F.col("digest") > "0").where(F.col("digest") < "g")
    assert get_physical_plan(filtered_df).count("md5(") == 1
    assert filtered_df.count() == 3
