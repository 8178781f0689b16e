"""Star schema access for reports, read from the warehouse or computed on demand from the source."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from starmart.functions.measures import sum_columns
from starmart.functions.names import DIMENSION_PREFIX, ID, surrogate_key_column, quoted
from starmart.operators.cleaning import fill_missing_values
from starmart.operators.duplicates import without_duplicates
from starmart.operators.facts import FactSpec
from starmart.operators.flatten import Snowflake
from starmart.operators.ordering import with_surrogate_key
from starmart.runtime.parallel import ActionPool
from starmart.sources.catalog import SOURCE_TABLES, SourceFolder
from starmart.sources.store import TableStore

SOURCE_MODEL = Snowflake({name: spec.columns for name, spec in SOURCE_TABLES.items()})

_MEASURES = ("Lines", "Quantity", "ExtendedAmt", "TotalAmt")


def _get_order_keys(fact: FactSpec) -> tuple[str, ...]:
    """Return the order-level keys in a fact's grain."""
    return tuple(key for key in fact.grain if key in SOURCE_MODEL.columns("Order"))


class StarSchema(ABC):
    """Interface for reading dimensions and facts at the coarsest grain that a query allows."""

    @abstractmethod
    def dimension(self, table: str, *columns: str) -> DataFrame:
        """Return the given columns of a table's dimension."""

    @abstractmethod
    def fact(self, fact: FactSpec) -> DataFrame:
        """Return the rows of a fact table."""

    def measures(self, fact: FactSpec) -> DataFrame:
        """Return rows with order-level keys whose quantities and amounts sum to a fact's totals."""
        return self.fact(fact)

    def lines(self, fact: FactSpec, *attributes: str) -> DataFrame:
        """Return a fact's order lines, with additional ``attributes`` from ``D_OrderDetail``."""
        return fact.lines(self.dimension("OrderDetail", *fact.inputs, *attributes))

    def orders(self, fact: FactSpec, *attributes: str) -> DataFrame:
        """Aggregate a fact's order lines per order, with additional order ``attributes``."""
        lines_df = self.lines(fact, *attributes)
        return lines_df.groupBy(*_get_order_keys(fact), *attributes).agg(
            *sum_columns(*_MEASURES)
        )

    def bare_lines(self, fact: FactSpec) -> DataFrame:
        """Return lines that have a fact's line-level keys; ``OrderId`` is the only order column."""
        line_keys = tuple(key for key in fact.grain if key not in _get_order_keys(fact))
        return self.lines(replace(fact, grain=line_keys, freight=None), "OrderId")

    def with_orders(
        self, totals_df: DataFrame, fact: FactSpec, *attributes: str
    ) -> DataFrame:
        """Join per-``OrderId`` totals to the keys and attributes of the orders in a fact."""
        orders_df = self.dimension(
            "Order", "OrderId", *_get_order_keys(fact), *attributes
        )
        return (
            orders_df.dropna(subset=_get_order_keys(fact))
            .join(totals_df, "OrderId")
            .drop("OrderId")
        )

    def line_counts(self, *attributes: str) -> DataFrame:
        """Return ``Lines`` counts covering all order lines, with the given order ``attributes``."""
        return self.dimension("OrderDetail", *attributes).selectExpr("*", "1L AS Lines")


class PublishedStarSchema(StarSchema):
    """A star schema backed by warehouse tables. Reading an unpublished table fails."""

    def __init__(self, warehouse: TableStore) -> None:
        self._warehouse = warehouse

    def dimension(self, table: str, *columns: str) -> DataFrame:
        df = self._warehouse.read(DIMENSION_PREFIX + table)
        return df.selectExpr(*map(quoted, dict.fromkeys(columns)))

    def fact(self, fact: FactSpec) -> DataFrame:
        return self._warehouse.read(fact.name)


class SourceStarSchema(StarSchema):
    """The star schema that an initial load would publish, computed on demand from the source.

    Surrogate keys are generated only for the tables in ``ranked``. The others reuse ``Id``, which
    is equivalent for joins and grouping and avoids a sort. Order-level queries aggregate the lines
    before joining them to orders, so even a very large order joins as one row.
    """

    def __init__(self, source: SourceFolder, ranked: Collection[str] = ()) -> None:
        self._source = source
        self._ranked = ranked

    def dimension(self, table: str, *columns: str) -> DataFrame:
        own_columns, parent_columns = SOURCE_MODEL.inputs(table, columns)
        with ActionPool(self._source.spark) as pool:
            futures = {
                parent: pool.submit(self.dimension, parent, *names)
                for parent, names in parent_columns.items()
            }
            keyed_df = self._keyed(table, own_columns)
        parent_dfs = {parent: future.result() for parent, future in futures.items()}
        return SOURCE_MODEL.flatten(table, keyed_df, parent_dfs, columns)

    def fact(self, fact: FactSpec) -> DataFrame:
        if _get_order_keys(fact) == fact.grain:
            return fact.summed(self.orders(fact, "Freight"))
        return fact.summed(self.lines(fact))

    def measures(self, fact: FactSpec) -> DataFrame:
        return self.orders(fact)

    def orders(self, fact: FactSpec, *attributes: str) -> DataFrame:
        totals_df = (
            self.bare_lines(fact).groupBy("OrderId").agg(*sum_columns(*_MEASURES))
        )
        return self.with_orders(totals_df, fact, *attributes)

    def line_counts(self, *attributes: str) -> DataFrame:
        counts_df = self.dimension("OrderDetail", "OrderId").groupBy("OrderId").count()
        orders_df = self.dimension("Order", "OrderId", *attributes)
        return counts_df.join(orders_df, "OrderId", "left").selectExpr(
            *attributes, "count AS Lines"
        )

    def _keyed(self, table: str, columns: list[str]) -> DataFrame:
        clean_df = fill_missing_values(
            without_duplicates(self._source[table]).selectExpr(*columns)
        )
        if table in self._ranked:
            return with_surrogate_key(clean_df, [ID], surrogate_key_column(table))
        return clean_df.selectExpr(f"{ID} AS {surrogate_key_column(table)}", "*")
