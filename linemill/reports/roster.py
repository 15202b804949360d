"""Roster reports: version history, point-in-time name lookups and renumbered students."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.formats import (
    ENTRY_ORDER,
    parse_mark_records,
    parse_numeric_key_links,
    parse_roster_entries,
)
from linemill.operators.aggregates import with_group_total
from linemill.operators.as_of import as_of_join
from linemill.operators.graphs import component_roots
from linemill.operators.scans import ScanSpec, scan_in_order


def build_roster_history(students: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history as (key, version_no, name, class_code, valid_from, valid_to).

    An entry with the same name and class as the student's previous one creates no new version.
    """
    entries = parse_roster_entries(students).select(
        "key", *ENTRY_ORDER, "name", "class_code"
    )
    attributes = F.struct("name", "class_code")
    versions = scan_in_order(
        entries,
        ENTRY_ORDER,
        ScanSpec(
            previous={"before": attributes},
            keep=~attributes.eqNullSafe(F.col("before")),
        ),
        ScanSpec(
            running_sums={"version_no": F.lit(1)},
            following={"valid_to": F.col("file_time")},
        ),
        keys=["key"],
    )
    return versions.select(
        "key",
        F.col("version_no").cast("int"),
        "name",
        "class_code",
        F.col("file_time").alias("valid_from"),
        "valid_to",
    )


def join_names_as_of(students: DataFrame, records: DataFrame) -> DataFrame:
    """Join each mark record to the roster `name` and `entry_id` valid as of its `file_time`."""
    marks = parse_mark_records(records).select(
        "line_id", "key", "subject", "mark", "file_time"
    )
    entries = parse_roster_entries(students).select(
        "key", "file_time", "name", F.col("line_id").alias("entry_id")
    )
    joined = as_of_join(
        marks, entries, key="key", time="file_time", tie_break=["entry_id"]
    )
    return joined.drop("file_time")


def group_student_numbers(students: DataFrame) -> DataFrame:
    """Return (key, group_key, group_size), mapping each student number to the smallest linked one.

    A roster line links its key to the former number in its fourth field. Connected components are
    computed and counted only for linked numbers; every other number is a singleton group.
    """
    links = parse_numeric_key_links(students)
    non_roots = component_roots(links.dropna().toDF("a", "b")).toDF("key", "root")
    members = non_roots.union(
        non_roots.select(F.col("root").alias("key"), "root").distinct()
    )
    members_with_size = with_group_total(members, "root", F.count("*").alias("size"))
    keys = (
        links.select(F.explode(F.array("key", "former")).alias("key"))
        .dropna()
        .distinct()
    )
    return keys.join(members_with_size, "key", "left").select(
        "key",
        F.coalesce("root", "key").alias("group_key"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
