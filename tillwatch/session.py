"""SparkSession setup and default configuration for the tillwatch jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark reports only average block sizes above 2,000 partitions, which hides skewed keys from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A single scoring run compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``conf`` or from ``spark-submit``."""
    return (
        SparkSession.builder.appName("tillwatch")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def partitions_at_least(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily use at least ``count`` shuffle partitions. This also affects other threads sharing the session."""
    original_count = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if original_count >= count:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_count)
