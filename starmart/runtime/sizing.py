"""Partition tuning that bounds task size as tables grow. None of this affects results.

Spark sizes tasks by compressed bytes and uses a fixed number of shuffle partitions. An order line
takes about 8 bytes on disk but over 100 in a hash table or a sort, so without tuning, a task grows
with the input until it spills.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime.filesystem import get_total_size
from starmart.runtime.session import preferring
from starmart.runtime.workspace import materialize

# Input file bytes per shuffle partition.
PARTITION_BYTES = 4 << 20

_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8 << 20,
}

_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Otherwise the shuffle files of a finished step stay on disk until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Maps (session, setting) to its original value and the overrides of the active contexts.
_active_overrides: dict[tuple[str, str], tuple[str | None, list[int]]] = {}
_lock = threading.Lock()


@contextmanager
def bounded_tasks(spark: SparkSession, *tables: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes and scale shuffle partitions to the largest of ``tables``.

    Session settings that already specify smaller or more partitions take precedence.
    """
    max_bytes = max(
        (get_total_size(spark, table.inputFiles()) for table in tables), default=0
    )
    num_partitions = max_bytes // PARTITION_BYTES
    with preferring(spark, _SETTINGS), ExitStack() as stack:
        stack.enter_context(
            _restrict_setting(
                spark, "spark.sql.shuffle.partitions", num_partitions, max
            )
        )
        for name, limit in _BYTE_LIMITS.items():
            stack.enter_context(_restrict_setting(spark, name, limit, min))
        yield


def materialize_in_bounded_tasks(
    build: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Materialize ``build(*tables)`` so that its final stages also run in ``bounded_tasks``."""
    with bounded_tasks(tables[0].sparkSession, *tables):
        return materialize(build(*tables), "result")


@contextmanager
def _restrict_setting(
    spark: SparkSession, name: str, value: int, tighter: Callable
) -> Iterator[None]:
    """Temporarily override a setting with ``tighter(value, current)``. Contexts may overlap."""
    key = spark._jsparkSession.sessionUUID(), name
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with _lock:
        original, overrides = _active_overrides.setdefault(
            key, (spark.conf.get(name, None), [])
        )
        overrides.append(value := tighter(value, parse_bytes(spark.conf.get(name))))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            overrides.remove(value)
            if overrides:
                spark.conf.set(name, tighter(overrides))
            else:
                del _active_overrides[key]
                spark.conf.unset(name)
                if original is not None:
                    spark.conf.set(name, original)
