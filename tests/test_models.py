"""Tests for models against plain Python and holdout data. Marks defined here are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from linemill.learning.bands import fit_bands
from linemill.learning.classifier import classify, train_classifier
from linemill.learning.forecast import forecast, train_forecast
from linemill.learning.topics import discover_topics
from linemill.queries import models
from linemill.queries import sql_views as views
from linemill.queries.periods import LAST_QUARTER
from linemill.session import BROADCAST_LIMIT_SETTING, settings
from tests.support import (
    NEW_YEAR,
    get_data_folder,
    make_line_table,
    collect_sorted_rows,
    fetch_sql_rows,
)

HOLDOUT_CONDITION = f"file_time >= TIMESTAMPTZ '{LAST_QUARTER}'"
SOURCE_TABLES = ("text_lines", "student_lines", "record_lines", "score_lines")
NON_EMPTY_LINES_SQL = " UNION ".join(
    f"SELECT '{s}' AS source, * FROM {s} WHERE line <> ''" for s in SOURCE_TABLES
)


@pytest.fixture
def larger():
    """Return the folder of supplied tables with enough rows for training."""
    return get_data_folder("sf0.01")


def get_folders_by_line_id(tables: str, condition: str) -> dict[int, str]:
    statement = f"SELECT DISTINCT line_id, folder FROM {views.WORDS} WHERE {condition}"
    return dict(fetch_sql_rows(tables, statement))


def test_bands_match_reference_kmeans_after_twenty_iterations(spark, tables):
    means = dict(
        fetch_sql_rows(tables, f"SELECT key, avg(mark) FROM {views.MARKS} GROUP BY key")
    )
    centroids = [17, 51, 85]
    for _ in range(20):
        bands = {
            key: min(range(3), key=lambda b: abs(m - centroids[b]))
            for key, m in means.items()
        }
        clusters = [
            [means[key] for key in means if bands[key] == band] for band in range(3)
        ]
        centroids = [
            fmean(cluster) if cluster else centroid
            for cluster, centroid in zip(clusters, centroids)
        ]
    expected = [
        (key, mean, bands[key], centroids[bands[key]]) for key, mean in means.items()
    ]
    assert collect_sorted_rows(models.mark_bands(spark, tables)) == [
        pytest.approx(row) for row in expected
    ]


def test_ties_resolve_to_lower_band_and_empty_band_is_retained(spark):
    values_df = spark.createDataFrame([(34.0,), (100.0,)], ["value"])
    banded_df = fit_bands(values_df, "value", [17, 51, 85], steps=1)
    assert collect_sorted_rows(banded_df) == [(34.0, 0, 34.0), (100.0, 2, 100.0)]


def test_folder_classifier_beats_majority_class_baseline(spark, larger):
    labels = get_folders_by_line_id(larger, HOLDOUT_CONDITION)
    majority_class = Counter(
        get_folders_by_line_id(larger, f"NOT {HOLDOUT_CONDITION}").values()
    ).most_common()[0][0]
    predictions = dict(collect_sorted_rows(models.learn_text_folder(spark, larger)))
    baseline = fmean(folder == majority_class for folder in labels.values())
    assert (
        fmean(predictions[line_id] == folder for line_id, folder in labels.items())
        >= baseline + 0.15
    )


def test_line_kind_classifier_has_high_recall_for_every_class(spark, larger):
    rows = collect_sorted_rows(models.learn_line_kind(spark, larger))
    for source in SOURCE_TABLES:
        assert (
            fmean(
                prediction == label for label, _, prediction in rows if label == source
            )
            >= 0.9
        )


def test_forecast_rmse_beats_mean_baseline(spark, larger):
    holdout_rows = fetch_sql_rows(
        larger,
        f"SELECT key, subject, mark FROM {views.MARKS} WHERE {HOLDOUT_CONDITION}",
    )
    [(mean,)] = fetch_sql_rows(
        larger, f"SELECT avg(mark) FROM {views.MARKS} WHERE NOT {HOLDOUT_CONDITION}"
    )
    predictions = {
        row[:2]: row[2]
        for row in collect_sorted_rows(models.learn_mark_forecast(spark, larger))
    }
    rmse = math.sqrt(
        fmean((predictions[row[:2]] - row[2]) ** 2 for row in holdout_rows)
    )
    assert rmse <= 0.85 * math.sqrt(fmean((mean - row[2]) ** 2 for row in holdout_rows))


@pytest.mark.parametrize("tables", ["awkward", "empty", "untrained"], indirect=True)
class TestEveryHeldOutRowGetsAPrediction:
    def test_folder(self, spark, tables):
        labels = set(
            get_folders_by_line_id(tables, f"NOT {HOLDOUT_CONDITION}").values()
        ) or {None}
        rows = collect_sorted_rows(models.learn_text_folder(spark, tables))
        assert [line_id for line_id, _ in rows] == list(
            get_folders_by_line_id(tables, HOLDOUT_CONDITION)
        )
        assert {folder for _, folder in rows} <= labels

    def test_kind(self, spark, tables):
        input_rows = fetch_sql_rows(
            tables,
            f"SELECT {HOLDOUT_CONDITION}, source, line_id, line FROM ({NON_EMPTY_LINES_SQL})",
        )
        labels = {row[1] for row in input_rows if not row[0]} or {None}
        holdout_rows = [row[1:] for row in input_rows if row[0]]
        rows = collect_sorted_rows(models.learn_line_kind(spark, tables))
        assert [row[:2] for row in rows] == [row[:2] for row in holdout_rows]
        predictions = {
            (line, prediction)
            for (*_, line), (*_, prediction) in zip(holdout_rows, rows)
        }
        assert (
            len(predictions) == len(dict(predictions))
            and set(dict(predictions).values()) <= labels
        )

    def test_mark(self, spark, tables):
        holdout_sql = (
            f"SELECT DISTINCT key, subject FROM {views.MARKS} WHERE {HOLDOUT_CONDITION}"
        )
        rows = collect_sorted_rows(models.learn_mark_forecast(spark, tables))
        assert [row[:2] for row in rows] == fetch_sql_rows(tables, holdout_sql)
        assert all(0 <= mark <= 100 for *_, mark in rows)


def test_unseen_students_and_subjects_have_no_effect(spark, tmp_path):
    marks = [("1", "art", 90), ("1", "law", 50), ("2", "art", 70), ("2", "law", 30)]
    train_forecast(
        spark.createDataFrame(marks, ["key", "subject", "mark"]), str(tmp_path)
    )
    unseen_pairs = [("1", "new"), ("new", "law"), ("new", "new")]
    predictions_df = forecast(
        spark.createDataFrame(unseen_pairs, ["key", "subject"]), str(tmp_path)
    )
    good_student, hard_subject, both_unseen = (
        mark for *_, mark in collect_sorted_rows(predictions_df)
    )
    assert hard_subject < both_unseen == 60 < good_student


def test_topic_model_recovers_synthetic_vocabularies(spark, tmp_path):
    rng = random.Random(6)
    vocabularies = {
        topic: [f"{topic}{n}" for n in range(15)] for topic in ("sea", "sky", "soil")
    }
    rows = [
        (
            0,
            f"{topic}/{n}",
            NEW_YEAR,
            " ".join(rng.choices([*words, "the", "of"], k=40)),
        )
        for topic, words in vocabularies.items()
        for n in range(30)
    ]
    topics = discover_topics(
        spark.createDataFrame(make_line_table(rows)), str(tmp_path), n_topics=3
    )
    dominant_topics = [row for row in topics.overview().collect() if row.share > 0.8]
    assert len(dominant_topics) == len(rows)
    for row in dominant_topics:
        assert set(row.top_words) <= {
            *vocabularies[row.file_path.split("/")[0]],
            "the",
            "of",
        }


@pytest.mark.parametrize("tables", ["awkward", "empty"], indirect=True)
def test_topic_distribution_sums_to_one_for_every_file(spark, tables):
    totals = defaultdict(float)
    for row in models.learn_word_topics(spark, tables).collect():
        totals[row.file_path] += row.share
    files = fetch_sql_rows(tables, f"SELECT DISTINCT file_path FROM {views.WORDS}")
    assert totals == pytest.approx({path: 1 for (path,) in files})


def test_topic_model_includes_every_word_of_large_vocabulary(spark, tmp_path):
    lines_df = spark.range(6000).selectExpr(
        "'in/' || id % 40 AS file_path", "'w' || id AS line"
    )
    topics = discover_topics(
        lines_df, str(tmp_path), n_topics=2, n_words=10_000, steps=2
    )
    assert topics.words.where("weight > 0").count() == 2 * 6000
    assert topics.files.where("share != 0.5").count() == 2 * 40


def test_classifier_retains_all_tokens_with_many_labels(spark, tmp_path):
    train_df = spark.range(20_000).selectExpr(
        "array('t' || id) tokens", "string(id % 1000) label"
    )
    train_classifier(train_df, str(tmp_path))
    assert (
        classify(train_df, str(tmp_path)).where("predicted = label").count() == 20_000
    )


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and return the total number of shuffle records written by its jobs."""
    context = spark.sparkContext._jsc.sc()
    tag = f"counted-{id(action)}"
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return sum(
        context.statusStore().lastStageAttempt(s).shuffleWriteRecords()
        for s in stage_ids
    )


def test_frequent_tokens_are_not_shuffled_when_model_exceeds_broadcast_limit(
    spark, tmp_path
):
    n_rows, n_common = 2000, 30
    tokens_expr = f"array_append(transform(sequence(1, {n_common}), n -> 'w' || n), 'rare' || id) tokens"
    train_df = spark.range(n_rows).selectExpr(tokens_expr, "string(id % 4) label")
    train_classifier(train_df, str(tmp_path))

    def predict() -> None:
        prediction_counts = Counter(
            collect_sorted_rows(classify(train_df, str(tmp_path)))
        )
        assert prediction_counts == {(label, label): n_rows // 4 for label in "0123"}

    with settings(spark, {BROADCAST_LIMIT_SETTING: "50000"}):
        assert count_shuffled_rows(spark, predict) < n_rows * n_common
