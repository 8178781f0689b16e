"""Shared operator helpers: materialized intermediates, bounded broadcasts and worker singletons."""

import ctypes
import json
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime.session import preferring
from starmart.runtime.workspace import drop_materialized, materialize

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 1_000_000

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and the Python worker hold several copies of each batch and its result in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_steps: ContextVar[list[DataFrame]] = ContextVar("steps")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files."""
    with preferring(rows.sparkSession, _STEP_SETTINGS):
        materialized_df = materialize(rows, label)
    _steps.get([]).append(materialized_df)
    return materialized_df


@contextmanager
def scratch() -> Iterator[list[DataFrame]]:
    """On exit, drop the results materialized in this scope unless added to the yielded list."""
    intermediates, retained = [], []
    token = _steps.set(intermediates)
    try:
        yield retained
    finally:
        _steps.reset(token)
        _steps.get([]).extend(retained)
        drop_materialized(*(df for df in intermediates if df not in retained))


def nested_literal(value: list | dict, kind: str) -> Column:
    """Build a nested literal of SQL type ``kind`` as a single expression, regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a materialized id table and add a broadcast hint if it is small, to avoid a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def is_frequent(rows: DataFrame, count: str, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` rows with the highest ``count``.

    The threshold comes from a log-scale histogram (eight bins per doubling), which avoids a sort.
    """
    bucket_col = F.floor(8 * F.log2(count))
    cumulative_rows = 0
    for bucket, bucket_size in sorted(
        rows.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows > limit:
            return bucket_col > bucket
    return F.lit(True)


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and boolean ``label`` of at most ``limit`` labelled ids.

    Rows with a null id or label are dropped, and an id with several labels is true if any of them
    is. Ids are sampled by hash and the sample is broadcast, so no text is shuffled.
    """
    doc_labels_df = (
        labels_df.filter(F.col("doc_id").isNotNull() & labels_df[label_col].isNotNull())
        .groupBy("doc_id")
        .agg(F.max(labels_df[label_col].cast("boolean")).alias("label"))
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = doc_labels_df.filter(
        sample_key <= (2 * limit + 100) / max(doc_labels_df.count(), 1)
    )
    sample_df = stored(
        candidates_df.orderBy(sample_key, "doc_id").limit(limit), "labels"
    )
    return docs_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")


def release_memory() -> None:
    """Release unused memory that a reused worker's allocators still hold from earlier stages."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


class WorkerSingleton[Value]:
    """An object built lazily once per Python worker and reused across its tasks in a stage.

    Everything captured by ``build`` is broadcast, so it must be bounded in size.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Value]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Value:
        cache = self._slot.value
        if "value" not in cache:
            release_memory()
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]
