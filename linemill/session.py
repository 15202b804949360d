"""SparkSession defaults and library configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_LIMIT_SETTING = "spark.linemill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

FILTER_LIMIT_SETTING = "spark.linemill.filterLimitBytes"
DEFAULT_FILTER_LIMIT = 512 * 1024 * 1024

SAMPLE_FRACTION_SETTING = "spark.linemill.hotKeySampleFraction"
DEFAULT_SAMPLE_FRACTION = 0.01

_DEFAULT_CONF = {
    "spark.app.name": "linemill",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long-running streaming and iterative jobs would otherwise keep all checkpoints until they end.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with the library's defaults and `options`.

    Results do not depend on the defaults, so the library also works in any other session.
    """
    builder = SparkSession.builder.config(map={**_DEFAULT_CONF, **(options or {})})
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that do not affect jobs in other threads."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**inherited, **values}.items():
        session.conf.set(name, value)
    return session


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def get_filter_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes of a key filter to broadcast at once."""
    return int(spark.conf.get(FILTER_LIMIT_SETTING, str(DEFAULT_FILTER_LIMIT)))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the fraction of rows sampled to detect hot keys."""
    return float(spark.conf.get(SAMPLE_FRACTION_SETTING, str(DEFAULT_SAMPLE_FRACTION)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
