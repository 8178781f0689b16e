"""Spark session setup and performance tuning. None of these settings affect results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For the jobs that join and compare whole dimensions.
WIDE_ROW_SETTINGS = {
    # On wide rows, whole-stage codegen is slower than running each operator separately.
    "spark.sql.codegen.maxFields": "30",
    # Denormalized parent text compresses well, so file size underestimates the broadcast size.
    "spark.sql.sources.fileCompressionFactor": "4",
    # A lookup makes a row ten times wider, so a skewed partition delays the write long before it
    # reaches Spark's default threshold for splitting it.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

RECOMMENDED_SETTINGS = {
    # Foreign-key lookups rely on adaptive query execution (AQE) to split skewed partitions, even
    # if that adds a shuffle to a later stage.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the parent's partitions are small, to avoid sorting order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Order lines compress to a few bytes each, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A load runs hundreds of small stages, many of them similar. These settings let them reuse
    # generated classes that the JVM has already compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active `preferring` contexts that rely on each (session, setting) pair.
_ref_counts: Counter[tuple[str, str]] = Counter()
_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply tuning settings, skipping any that are already set on the session.

    Contexts may overlap across threads; a setting is unset when the last one using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        acquired = [
            n
            for n in settings
            if _ref_counts[session_id, n] or spark.conf.get(n, None) is None
        ]
        for name in acquired:
            if not _ref_counts[session_id, name]:
                spark.conf.set(name, settings[name])
            _ref_counts[session_id, name] += 1
    try:
        yield
    finally:
        with _lock:
            for name in acquired:
                _ref_counts[session_id, name] -= 1
                if not _ref_counts[session_id, name]:
                    del _ref_counts[session_id, name]
                    spark.conf.unset(name)
