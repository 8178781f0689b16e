"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.runtime.filesystem import escape_glob, matching_paths
from starmart.runtime.session import preferring
from starmart.sources.store import TableStore, empty_table

# State grows with the number of keys, so use RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Incrementally updates tables in a store from a stream.

    ``track`` keeps per-key state in Spark's state store, so the cost of a micro-batch depends on
    its size rather than on how long the stream has run.

    After a restart, Spark replays the uncommitted batch with the same batch ID. ``apply`` must
    therefore be idempotent: it reads only the output of earlier batches and writes only under its
    own batch ID. A replay then overwrites the same output, and no rows are lost or duplicated.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self._checkpoint = f"{store.root}/_checkpoints/{self.name}"

    def track(self, stream: DataFrame) -> DataFrame:
        """Transform the input into a stream of changes. By default, return it unchanged."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch from ``track``, evaluating it only once."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or if unset, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with preferring(stream.sparkSession, _STATE_SETTINGS):
            return (
                self.track(stream)
                .writeStream.foreachBatch(self.apply)
                .outputMode(self.output_mode)
                .option("checkpointLocation", self._checkpoint)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process new data since the last run. Create empty tables if no data has ever arrived."""
        spark = stream.sparkSession
        self.start(stream).awaitTermination()
        if not matching_paths(spark, f"{escape_glob(self._checkpoint)}/commits/[0-9]*"):
            self.apply(empty_table(spark, self.track(stream).schema), -1)
