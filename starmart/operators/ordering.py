"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and materialized, which keeps the sampled range boundaries stable
across task retries. Each partition is then numbered independently and offset by the totals of the
preceding partitions. Only one summary row per partition is collected to the driver.
"""

from collections.abc import Iterable, Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.names import quoted
from starmart.operators.blocks import BLOCK, BucketedTable
from starmart.runtime.workspace import materialize

Order = Sequence[Column | str]


def _range_partition(
    df: DataFrame, order_by: Order, num_partitions: int | None = None
) -> DataFrame:
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.sortWithinPartitions(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )


class _MaterializedRanges:
    """Materialized ``_range_partition`` output, with each range's row count and ``measure`` sum."""

    def __init__(
        self,
        partitioned_df: DataFrame,
        measure: str = "0",
        blocks: BucketedTable | None = None,
    ) -> None:
        if blocks:
            self.rows = blocks.stored(
                partitioned_df.withColumn(
                    BLOCK, blocks.of_task(partitioned_df.sparkSession)
                )
            )
        else:
            self.rows = materialize(partitioned_df, "ranges")
        summary = F.expr(f"struct(min(_serial), count(*), coalesce(sum({measure}), 0))")
        summary_by_range = dict(self.rows.groupBy("_range").agg(summary).collect())
        self.count = max(summary_by_range, default=0) + 1
        summaries = [
            summary_by_range.get(range_id, (0, 0, 0)) for range_id in range(self.count)
        ]
        self._first_serials, self._sizes, self.weights = zip(*summaries)

    def position(self, start: int) -> Column:
        """Return the global row number by offsetting each range's consecutive ``_serial`` IDs."""
        range_starts = accumulate(self._sizes, initial=start)
        offsets = (
            range_start - serial
            for range_start, serial in zip(range_starts, self._first_serials)
        )
        return F.expr(f"_serial + {_range_lookup_sql(offsets, 'bigint')}")


def _range_lookup_sql(values: Iterable[object], dtype: str) -> str:
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{dtype}>)[_range]"


def with_row_number(
    df: DataFrame, order_by: Order, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, beginning at ``start``."""
    ranges = _MaterializedRanges(_range_partition(df, order_by))
    return ranges.rows.withColumn(output_column, ranges.position(start)).drop(
        "_range", "_serial"
    )


def with_surrogate_key(
    df: DataFrame,
    natural_key: Sequence[str],
    output_column: str,
    start: int = 0,
    blocks: BucketedTable | None = None,
) -> DataFrame:
    """Prepend a dense surrogate key ordered by ``natural_key``, beginning at ``start``.

    Fails on duplicate natural keys, which would cause join fan-out. The uniqueness check reuses
    the sort needed for ranking, as does bucketing: with ``blocks``, each sorted range is stored as
    one block and the result includes ``_block``.
    """
    order_by = [quoted(column) for column in natural_key]
    occurrence = F.row_number().over(Window.partitionBy(order_by).orderBy(order_by))
    error_message = F.concat(
        F.lit(f"Cannot assign {output_column}: repeated "),
        F.to_json(F.struct(order_by)),
    )
    validated_df = (
        _range_partition(df, order_by, blocks.tasks if blocks else None)
        .withColumn("_occurrence", occurrence)
        .filter(F.assert_true(F.expr("_occurrence = 1"), error_message).isNull())
        .drop("_occurrence")
    )
    ranges = _MaterializedRanges(validated_df, blocks=blocks)
    return ranges.rows.select(ranges.position(start).alias(output_column), "*").drop(
        "_range", "_serial"
    )


def with_running_total(df: DataFrame, order_by: Order, measure: str) -> DataFrame:
    """Add a 1-based ``Position``, and the ``RunningTotal`` and ``GrandTotal`` of ``measure``."""
    ranges = _MaterializedRanges(_range_partition(df, order_by), quoted(measure))
    with localcontext(prec=38):
        *offsets, grand_total = accumulate(ranges.weights, initial=0)
    [(_, dtype)] = ranges.rows.select(F.sum(quoted(measure))).dtypes
    window_sql = "PARTITION BY _range ORDER BY _serial ROWS UNBOUNDED PRECEDING"
    running_total_sql = f"{_range_lookup_sql(offsets, dtype)} + coalesce(sum({quoted(measure)}) OVER ({window_sql}), 0)"
    return ranges.rows.repartitionById(ranges.count, "_range").select(
        *map(quoted, df.columns),
        ranges.position(1).alias("Position"),
        F.expr(f"{running_total_sql} AS RunningTotal"),
        F.expr(f"CAST('{grand_total}' AS {dtype}) AS GrandTotal"),
    )
