"""Data quality checks to run on raw lines before processing them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.fields import split_collapsed, split_fields
from linemill.operators.lines import union_labelled

_NULL_LINE_FIELD_COUNT = -1


def profile_field_counts(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return (source, n_fields, n_filled, n_rows, n_files, max_bytes) by source and field counts.

    `n_fields` includes interior empty fields and `n_filled` does not. Where they differ, the sorts
    and the lookup join parse the line differently. Both are -1 for a null line.
    """
    field_counts = {
        "n_fields": F.array_size(split_fields("line")),
        "n_filled": F.array_size(split_collapsed("line")),
    }
    return (
        union_labelled(inputs, "source")
        .withColumns(field_counts)
        .fillna(_NULL_LINE_FIELD_COUNT, list(field_counts))
        .groupBy("source", *field_counts)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_path").alias("n_files"),
            F.max(F.octet_length("line")).alias("max_bytes"),
        )
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the earliest row per distinct line as (line, line_id, file_path, n_entries, n_rows).

    `n_entries > 1` indicates duplicate entries at the source; `n_rows > n_entries` indicates
    duplicate delivery of the same entry.
    """
    earliest = F.min(F.struct("file_time", "line_id", "file_path"))
    return (
        lines.where(F.col("line").isNotNull())
        .groupBy("line", "line_id", "file_time", "file_path")
        .count()
        .groupBy("line")
        .agg(
            earliest["line_id"].alias("line_id"),
            earliest["file_path"].alias("file_path"),
            F.count("*").alias("n_entries"),
            F.sum("count").alias("n_rows"),
        )
    )
