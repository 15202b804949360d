"""Load raw record lines into a typed, deduplicated table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.formats import RECORD_COLUMNS, validate_records
from linemill.sources.weekly_table import WeeklyTable, get_weekly_spans

_TYPED_SCHEMA = "line_id bigint, file_time timestamp, key string, subject string, mark int, exam_date date"
_QUARANTINE_SCHEMA = (
    "line_id bigint, file_time timestamp, file_path string, line string, reason string"
)


class RecordTable:
    """Stores typed records in `<folder>/records` and invalid lines in `<folder>/quarantine`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = WeeklyTable(spark, f"{folder}/records", _TYPED_SCHEMA)
        self.quarantine = WeeklyTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Append lines whose `line_id` is new. Rerunning an interrupted load completes it."""
        weekly_spans = get_weekly_spans(lines)
        validated = validate_records(lines)
        is_valid = F.col("status") == "loaded"
        valid_records = validated.where(is_valid).select(
            "line_id", "file_time", *RECORD_COLUMNS
        )
        invalid_lines = validated.where(~is_valid).select(
            "line_id", "file_time", "file_path", "line", F.col("status").alias("reason")
        )
        self.records.append_new(valid_records, "line_id", weekly_spans)
        self.quarantine.append_new(invalid_lines, "line_id", weekly_spans)

    def unused_paths(self) -> list[str]:
        """Return obsolete paths from earlier runs that readers no longer need."""
        return self.records.unused_paths() + self.quarantine.unused_paths()

    def outcomes(self) -> DataFrame:
        """Return (line_id, status, key, subject, mark, exam_date) for every ingested line."""
        valid_records = self.records.read().select(
            "line_id", F.lit("loaded").alias("status"), *RECORD_COLUMNS
        )
        invalid_lines = self.quarantine.read().select(
            "line_id", F.col("reason").alias("status")
        )
        return valid_records.unionByName(invalid_lines, allowMissingColumns=True)
