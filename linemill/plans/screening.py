"""A prevalidation pass that can be shared by all jobs reading the same input.

Before writing, each job checks for rejected lines, and a pair join also checks for hot keys.
Prevalidation checkpoints the small subset these checks need, so jobs avoid a full input scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.formats import routed_scores
from linemill.functions.fields import is_only_separators
from linemill.functions.numbers import ValueRanges
from linemill.reports.enrichment import is_reject_candidate
from linemill.session import get_sample_fraction, get_shuffle_partitions
from linemill.sources.scratch import checkpoint
from linemill.sources.text import LEFT_TAG, RIGHT_TAG


def prevalidate_join_input(
    lines: DataFrame, tag: int, *, for_lookup: bool = False
) -> DataFrame:
    """Checkpoint the lines a pair join rejects, plus a sample of all lines flagged `is_sampled`.

    `tag` seeds the sample, so inputs with different tags are sampled independently. `for_lookup`
    also keeps the lines that the lookup join may reject.
    """
    should_keep = F.col("is_sampled") | is_only_separators("line")
    if for_lookup:
        should_keep |= is_reject_candidate()
    flagged = lines.withColumn(
        "is_sampled", F.rand(tag) < get_sample_fraction(lines.sparkSession)
    )
    return _checkpoint_and_coalesce(flagged.where(should_keep))


def prevalidate_join_inputs(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Apply `prevalidate_join_input` to both inputs of a pair join."""
    return [
        prevalidate_join_input(left, LEFT_TAG),
        prevalidate_join_input(right, RIGHT_TAG),
    ]


def prevalidate_scores(lines: DataFrame, ranges: ValueRanges) -> DataFrame:
    """Checkpoint the lines a sort into `ranges` rejects, a superset of a global sort's rejects."""
    rejected = routed_scores(lines, ranges).where(F.col("reason").isNotNull())
    return _checkpoint_and_coalesce(rejected.select(lines.columns))


def _checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    # Coalesce so that downstream readers do not launch a nearly empty task per input split.
    return checkpoint(df).coalesce(get_shuffle_partitions(df.sparkSession))
