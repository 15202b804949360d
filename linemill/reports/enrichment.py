"""Enrich record lines with names from a lookup. Consecutive commas count as one delimiter."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.formats import get_latest_roster_entries, get_latest_nonblank_names
from linemill.functions.columns import evaluate_once
from linemill.functions.fields import first_field, is_blank, split_collapsed
from linemill.operators.joins import Lookup, semi_join
from linemill.sources.text import read_lines

_MIN_FIELDS = 3


def read_lookup(spark: SparkSession, path: str, **read_options) -> Lookup:
    """Read the valid (key, name) entries of a lookup file. Later lines override earlier ones.

    `read_options` are passed to `read_lines`.
    """
    lines = read_lines(spark, [path], with_place=True, **read_options)
    return Lookup(
        get_latest_nonblank_names(lines, ["file_path", "split_start", "row_id"]), "key"
    )


def enrich(records: DataFrame, lookup: Lookup) -> DataFrame:
    """Add `key`, `name` and the next two fields (`f1`, `f2`), dropping records missing any of them.

    `lookup` must contain only valid names. Splitting happens after the join to skip unmatched lines.
    """
    return (
        lookup.join(_with_key(records))
        .withColumn("_fields", evaluate_once(split_collapsed("line")))
        .where(F.size("_fields") >= _MIN_FIELDS)
        .withColumns({"f1": F.get("_fields", 1), "f2": F.get("_fields", 2)})
        .drop("_fields")
    )


def get_enrichment_rejects(records: DataFrame, lookup: Lookup) -> DataFrame:
    """Return malformed records with a rejection `reason`, excluding lookup misses."""
    outcomes = with_outcome(records.where(_has_too_few_fields()), lookup)
    malformed = outcomes.where(F.col("outcome").isin("no_fields", "too_short"))
    return malformed.select(*records.columns, F.col("outcome").alias("reason"))


def is_reject_candidate() -> Column:
    """Return a predicate for lines that `get_enrichment_rejects` could return for some lookup."""
    return _has_too_few_fields()


def filter_known_records(records: DataFrame, names: DataFrame) -> DataFrame:
    """Return records whose key is in `names`, unchanged and regardless of field count."""
    return semi_join(_with_key(records), names, "key").drop("key")


def with_outcome(records: DataFrame, lookup: Lookup) -> DataFrame:
    """Add an `outcome` column containing `joined` or the first applicable failure reason."""
    outcome = (
        F.when(F.col("line").isNull(), "null_line")
        .when(F.col("key") == "", "no_fields")
        .when(F.col("name").isNull(), "unknown_key")
        .when(is_blank("name"), "blank_name")
        .when(_has_too_few_fields(), "too_short")
        .otherwise("joined")
    )
    return lookup.join(_with_key(records), "left").withColumn("outcome", outcome)


def build_miss_report(records: DataFrame, lookup: Lookup) -> DataFrame:
    """Count all records by file and join outcome, returning (file_path, outcome, n_rows)."""
    outcomes = with_outcome(records, lookup)
    return outcomes.groupBy("file_path", "outcome").agg(F.count("*").alias("n_rows"))


def refresh_names(names: DataFrame, students: DataFrame) -> DataFrame:
    """Compare (key, name) rows with the roster and return (key, old_name, new_name, status).

    The status is `same`, `changed`, or `missing` if the key is not in the roster. The roster is
    filtered to the lookup's keys before deduplication.
    """
    old_lookup = Lookup(names.toDF("key", "old_name"), "key")
    matched = old_lookup.join(students.withColumn("key", first_field("line")))
    old_name, name = F.col("old_name"), F.col("name")
    status = (
        F.when(name.isNull(), "missing")
        .when(name == old_name, "same")
        .otherwise("changed")
    )
    return old_lookup.rows.join(
        get_latest_roster_entries(matched, "name"), "key", "left"
    ).select(
        "key",
        old_name,
        F.coalesce(name, old_name).alias("new_name"),
        status.alias("status"),
    )


def _has_too_few_fields() -> Column:
    return F.array_size(split_collapsed("line")) < _MIN_FIELDS


def _with_key(records: DataFrame) -> DataFrame:
    """Add `key`: the first non-empty field, or the empty string if there is none."""
    return records.withColumn("key", first_field(F.ltrim("line", F.lit(","))))
