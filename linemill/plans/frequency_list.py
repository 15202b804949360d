"""Chain the word count and sort stages to build a frequency list of the full vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.fields import join_fields
from linemill.reports.words import rank_by_frequency, word_counts
from linemill.sources import filesystem
from linemill.sources.text import (
    read_key_values,
    read_lines,
    write_key_values,
    write_lines,
)

_NUMERIC_COLUMNS = ("pos", "cnt", "running_cnt")


def publish_frequency_list(lines: DataFrame, folder: str) -> DataFrame:
    """Write `<folder>/counts`, derive `<folder>/ranking` from it, and return the saved ranking.

    Each ranking line has the tab-separated fields pos, cnt, running_cnt and word. The word comes
    last because it may itself contain tabs. A rerun with the same folder reuses completed counts.
    """
    spark = lines.sparkSession
    counts_folder = f"{folder}/counts"
    ranking_folder = f"{folder}/ranking"
    if not filesystem.is_finished(spark, counts_folder):
        write_key_values(word_counts(lines), counts_folder, "word", "cnt")
        filesystem.mark_finished(spark, counts_folder)

    counts = read_key_values(spark, [counts_folder]).select(
        F.col("key").alias("word"), F.col("value").cast("bigint").alias("cnt")
    )
    write_lines(
        rank_by_frequency(counts),
        ranking_folder,
        join_fields([*_NUMERIC_COLUMNS, "word"], "\t"),
    )

    fields = F.split("line", "\t", len(_NUMERIC_COLUMNS) + 1)
    numeric_fields = [
        fields[i].cast("bigint").alias(name) for i, name in enumerate(_NUMERIC_COLUMNS)
    ]
    ranking = read_lines(spark, [ranking_folder])
    return ranking.select(*numeric_fields, fields[len(_NUMERIC_COLUMNS)].alias("word"))
