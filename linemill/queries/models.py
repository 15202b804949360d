"""Model training queries. Predictive models hold out the last quarter of the year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.formats import parse_mark_records
from linemill.functions.fields import folder_of
from linemill.functions.times import is_before
from linemill.learning.bands import fit_bands
from linemill.learning.classifier import (
    classify,
    line_shape,
    shape_tokens,
    train_classifier,
    word_tokens,
)
from linemill.learning.forecast import forecast, train_forecast
from linemill.learning.topics import discover_topics
from linemill.operators.lines import union_labelled
from linemill.queries import sql_views as views
from linemill.queries.periods import LAST_QUARTER
from linemill.sources.scratch import checkpoint, get_output_path
from linemill.sources.tables import read_table


def mark_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster students' mean marks into three bands with k-means, seeded at the range midpoints."""
    marks = parse_mark_records(read_table(spark, sf_dir, "record_lines"))
    mean_marks = marks.groupBy("key").agg(F.avg("mark").alias("mean_mark"))
    return fit_bands(mean_marks, "mean_mark", centres=(17, 51, 85), steps=20)


_NEAREST_BAND = """
    CASE least(abs(mean_mark - c0), abs(mean_mark - c1), abs(mean_mark - c2))
         WHEN abs(mean_mark - c0) THEN 0 WHEN abs(mean_mark - c1) THEN 1 ELSE 2 END"""

MARK_BANDS_SQL = f"""
    WITH RECURSIVE steps(step, key, mean_mark, band, c0, c1, c2) AS (
        SELECT 0, key, avg(mark), 0, 17::DOUBLE, 51::DOUBLE, 85::DOUBLE
        FROM {views.MARKS} GROUP BY key
        UNION ALL
        SELECT step + 1, key, mean_mark, nearest,
               coalesce(avg(mean_mark) FILTER (nearest = 0) OVER (), c0),
               coalesce(avg(mean_mark) FILTER (nearest = 1) OVER (), c1),
               coalesce(avg(mean_mark) FILTER (nearest = 2) OVER (), c2)
        FROM (SELECT *, {_NEAREST_BAND} AS nearest FROM steps WHERE step < 20))
    SELECT key, mean_mark, band, [c0, c1, c2][band + 1] AS centre FROM steps WHERE step = 20"""


def learn_text_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on word tokens and predict each text line's subject folder."""
    lines = read_table(spark, sf_dir, "text_lines").where(F.trim("line") != "")
    train_df, test_df = _split_by_time(lines.withColumn("tokens", word_tokens("line")))
    model_path = get_output_path(spark, "learn_text_folder")
    train_classifier(
        train_df.select("tokens", folder_of("file_path").alias("label")), model_path
    )
    return classify(test_df.select("line_id", "tokens"), model_path, "predicted_folder")


def learn_line_kind(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each line's source table from its shape, to validate path-based file routing."""
    table_names = ("text_lines", "student_lines", "record_lines", "score_lines")
    shapes = {
        name: read_table(spark, sf_dir, name)
        .where(F.col("line") != "")
        .select("line_id", "file_time", line_shape("line").alias("shape"))
        for name in table_names
    }
    # Only record_lines can contain duplicate deliveries.
    shapes["record_lines"] = shapes["record_lines"].distinct()
    train_df, test_df = _split_by_time(union_labelled(shapes, "source"))
    tokens = shape_tokens("shape").alias("tokens")
    counts = checkpoint(
        train_df.groupBy(F.col("source").alias("label"), "shape").count()
    )
    model_path = get_output_path(spark, "learn_line_kind")
    examples = counts.select(tokens, "label", "count")
    train_classifier(examples, model_path, weight="count", smoothing=0.01)
    return classify(
        test_df.select("source", "line_id", tokens), model_path, "predicted_source"
    )


def learn_mark_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each student's last-quarter marks from earlier records."""
    train_df, test_df = _split_by_time(
        parse_mark_records(read_table(spark, sf_dir, "record_lines"))
    )
    model_path = get_output_path(spark, "learn_mark_forecast")
    train_forecast(train_df, model_path)
    return forecast(test_df, model_path)


def learn_word_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an eight-topic model and return per-file topic distributions and per-topic top words."""
    lines = read_table(spark, sf_dir, "text_lines")
    return discover_topics(
        lines, get_output_path(spark, "learn_word_topics")
    ).overview()


def _split_by_time(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_train = is_before("file_time", LAST_QUARTER)
    return df.where(is_train), df.where(~is_train)
