"""As-of (point-in-time) join of each event to the version of its key in effect at event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.scans import ScanSpec, scan_in_order


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    time: str,
    tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add the value columns of the key's latest version at or before each event's time.

    Versions with the same time are resolved by the greatest `tie_break` values. The added columns
    are null if no version matches. Events and versions are unioned into one timeline per key rather
    than joined pairwise, so the cost stays linear even when a key has many of both.
    """
    value_cols = [name for name in versions.columns if name not in (key, time)]
    changes = versions.select(
        key, time, F.struct(*value_cols).alias("_version")
    ).dropna()
    timeline = events.unionByName(changes, allowMissingColumns=True)
    version = F.col("_version")
    order_by = [time, version.isNull(), *(version[name] for name in tie_break)]
    scanned = scan_in_order(
        timeline, order_by, ScanSpec(previous={"_held": version}), keys=[key]
    )
    return scanned.where(version.isNull()).select(*events.columns, "_held.*")
