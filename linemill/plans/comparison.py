"""Check whether two jobs wrote the same lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.operators.lines import observe_line_count, union_labelled
from linemill.session import clone_session
from linemill.sources import filesystem
from linemill.sources.tables import overwrite_table
from linemill.sources.text import read_lines

_OUTCOME_FILE = "_OUTCOME"

# Each task aggregates its lines in memory, but Spark sizes input splits by bytes on disk. At this
# limit, a split of gzip files holds about as many lines as a default-sized uncompressed split.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


@dataclass(frozen=True)
class Comparison:
    """The persisted `diff_lines` result for two folders, and its row count."""

    differences: DataFrame
    n_differences: int

    @property
    def outcome(self) -> str:
        """The comparison result: `equal` or `different`."""
        return "different" if self.n_differences else "equal"


def diff_lines(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return (line, n_first, n_second) for each line whose count differs between the inputs.

    Lines are compared by full text, not by hash. Duplicates are pre-aggregated before the single
    shuffle.
    """
    combined = union_labelled(
        {True: first.select("line"), False: second.select("line")}, "is_first"
    )
    counts = combined.groupBy("line").agg(
        F.count_if("is_first").alias("n_first"),
        F.count_if(~F.col("is_first")).alias("n_second"),
    )
    return counts.where(F.col("n_first") != F.col("n_second"))


def compare_outputs(
    spark: SparkSession, first_path: str, second_path: str, report_path: str
) -> Comparison:
    """Compare the text files under two folders, ignoring line order and file layout.

    Overwrites `report_path` with the differences as Parquet, then writes an `_OUTCOME` marker file
    last. A missing input raises an error and leaves the report untouched; an empty input is
    treated as having no lines.
    """
    filesystem.check_no_path_overlap(spark, [report_path], [first_path, second_path])
    read_session = clone_session(spark, _SMALL_SPLIT_CONF)
    inputs = [
        read_lines(read_session, [folder], recursive=True)
        for folder in (first_path, second_path)
    ]
    observation = Observation()
    persisted = overwrite_table(
        observe_line_count(diff_lines(*inputs), observation), report_path
    )
    differences = spark.read.schema(persisted.schema).parquet(report_path)
    comparison = Comparison(differences, observation.get["n_lines"])
    filesystem.write_small_file(
        spark, f"{report_path}/{_OUTCOME_FILE}", f"{comparison.outcome}\n"
    )
    return comparison
