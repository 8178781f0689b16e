"""Streaming delivery and stock monitors, built from snapshots whose rows may arrive out of order."""

from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.functions.measures import sum_columns, unit_difference
from starmart.functions.names import ID, LOAD_NO
from starmart.operators.cleaning import fill_missing_values
from starmart.reports.shipping import delivery_status
from starmart.sources.keyed import KeyedTable
from starmart.sources.store import BatchTable, TableStore
from starmart.streaming.base import StreamJob

# Up to this many consecutive Ids share a state row, to amortize the overhead of each Python call.
ORDERS_PER_STATE = 256


class DeliveryStatus(StreamJob):
    """Counts undelivered, on-time and late orders per shipper, using each order's latest version.

    A newer version decrements the order's previous count and increments the new one. An older
    version that arrives late is ignored.
    """

    name = "delivery_status"

    def __init__(self, store: TableStore) -> None:
        super().__init__(store)
        self._counts = BatchTable(store, "DeliveryStatus")

    def track(self, stream: DataFrame) -> DataFrame:
        """Emit count deltas. A built-in aggregate would not expose an order's previous version."""

        def update_order_state(
            _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
        ) -> Iterator:
            stored_orders = state.get[0] if state.exists else []
            latest = {order[0]: tuple(order[1:]) for order in stored_orders}
            previous_counts = Counter(version[1:] for version in latest.values())
            for order_id, *version in (
                row for pdf in pdfs for row in pdf.to_numpy().tolist()
            ):
                if order_id not in latest or version[0] > latest[order_id][0]:
                    latest[order_id] = tuple(version[:3])
            state.update(
                ([(order_id, *version) for order_id, version in latest.items()],)
            )
            deltas = Counter(version[1:] for version in latest.values())
            deltas.subtract(previous_counts)
            changes = [
                (*group_key, delta) for group_key, delta in deltas.items() if delta
            ]
            yield pd.DataFrame(changes, columns=["ShipVia", "Status", "Orders"])

        group_schema = "ShipVia bigint, Status string"
        return (
            fill_missing_values(stream)
            .select(ID, LOAD_NO, "ShipVia", delivery_status().alias("Status"))
            .withColumn("Block", F.expr(f"{ID} DIV {ORDERS_PER_STATE}"))
            .groupBy("Block")
            .applyInPandasWithState(
                update_order_state,
                outputStructType=f"{group_schema}, Orders bigint",
                stateStructType=f"Orders array<struct<{ID} bigint, {LOAD_NO} int, {group_schema}>>",
                outputMode=self.output_mode,
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.unionByName(
            self._counts.latest_before(batch_id, batch_df.schema)
        )
        counts_df = combined_df.groupBy("ShipVia", "Status").agg(*sum_columns("Orders"))
        self._counts.append(batch_id, counts_df.where("Orders > 0"))

    def counts(self) -> DataFrame:
        return self._counts.latest()


class ReorderAlerts(StreamJob):
    """Raises one alert each time a product's stock falls below its reorder level.

    A late reading can add or retract a past alert, so a product's state holds all its readings, one
    per snapshot. Each batch upserts the full alert list for every product it contains.
    """

    name = "reorder_alerts"
    output_mode = "update"

    def __init__(self, store: TableStore) -> None:
        super().__init__(store)
        self._alerts = KeyedTable(store, "ReorderAlerts", ["ProductId"])

    def track(self, stream: DataFrame) -> DataFrame:
        """Return the first reading in each run of consecutive low-stock readings, per product."""
        reading_columns = [LOAD_NO, "UnitsInStock", "ReorderLevel"]
        alert_predicate = "(_, n) -> IsLow[n] AND get(IsLow, n - 1) IS NOT TRUE"
        return (
            stream.dropna(subset=reading_columns)
            .groupBy(F.col(ID).alias("ProductId"))
            .agg(
                F.sort_array(F.collect_set(F.struct(reading_columns))).alias("Readings")
            )
            .selectExpr(
                "*",
                "transform(Readings, r -> r.UnitsInStock < r.ReorderLevel) AS IsLow",
            )
            .selectExpr("ProductId", f"filter(Readings, {alert_predicate}) AS Alerts")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.commit(batch_id, batch_df)

    def alerts(self) -> DataFrame:
        alerts_df = self._alerts.read().select("ProductId", F.inline("Alerts"))
        return alerts_df.withColumn(
            "Delta", unit_difference("ReorderLevel", "UnitsInStock")
        )
