"""Partition large tables into blocks of consecutive keys, so each block is joined in one task."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime.workspace import materialize_in_buckets

BLOCK = "_block"

# These settings let a bucketed table join on its block and a foreign key without a shuffle.
BUCKETED_JOIN_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


class KeyBlocks(NamedTuple):
    """Range partitioning into ``tasks`` blocks of ``size`` consecutive surrogate keys."""

    tasks: int
    size: int

    def assigned(self, df: DataFrame, key_sql: str) -> DataFrame:
        """Add the ``_block`` column, derived from the surrogate key expression ``key_sql``."""
        return df.selectExpr("*", f"int({key_sql} div {self.size}) AS {BLOCK}")

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by ``_block``. Co-partitioned tables join without another shuffle."""
        return df.repartitionById(self.tasks, BLOCK)


class BucketedTable(NamedTuple):
    """A table stored in ``tasks`` buckets, one per task, so it need not be shuffled again."""

    tasks: int

    @staticmethod
    def join_in_place(spark: SparkSession) -> bool:
        return all(
            spark.conf.get(name) == value
            for name, value in BUCKETED_JOIN_SETTINGS.items()
        )

    def of_task(self, spark: SparkSession) -> Column:
        """Return a per-partition ``_block`` value, chosen so that no two tasks share a bucket."""
        candidates = spark.range(32 * self.tasks, numPartitions=1).selectExpr(
            "int(id) AS id"
        )
        bucket_blocks = (
            candidates.groupBy(F.pmod(F.hash("id"), self.tasks)).min("id").collect()
        )
        blocks_sql = ", ".join(str(block) for _, block in sorted(bucket_blocks))
        return F.expr(
            f"array({blocks_sql})[spark_partition_id() % {len(bucket_blocks)}]"
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Hash-partition by ``_block`` to match the table's buckets."""
        return df.repartition(self.tasks, BLOCK)

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a bucketed table. It must already be partitioned by block."""
        return materialize_in_buckets(df, "blocks", self.tasks, BLOCK)


Blocks = KeyBlocks | BucketedTable
