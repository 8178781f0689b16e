"""Market basket analysis: frequent pairs and itemsets, with exact counts for any basket size.

Individual pairs are never shuffled. Each basket emits one *prefix* row per product: that product
and the products after it (``Rest``). Prefixes are partitioned by product, so each task counts
co-occurrences locally and emits only the frequent pairs. Products are sorted by ascending support,
so a best seller comes last in its baskets and has the fewest pairs to count.

An oversized basket is never collected into one row. It usually emits no prefixes either, and is
only checked for candidate pairs generated from other baskets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import sum_columns
from starmart.operators.joins import broadcast_if_small, union_tables
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.workspace import drop_materialized, materialize

MAX_BASKET_SIZE = 300
MAX_PREFIXES_PER_TASK = 20_000


class Baskets:
    """Each order's distinct products, prepared for mining with minimum support ``min_orders``.

    A basket with more than ``max_size`` products is oversized. Pair counting for a product in more
    than ``max_stems`` baskets is split across tasks. Neither limit affects the results.
    """

    def __init__(
        self,
        lines: DataFrame,
        min_orders: int,
        max_size: int = MAX_BASKET_SIZE,
        max_stems: int = MAX_PREFIXES_PER_TASK,
    ) -> None:
        self._min_orders = min_orders
        self._max_size = max_size
        self._max_stems = max_stems
        items = materialize(
            lines.select("OrderId", "ProductId").dropna().distinct(), "items"
        )
        sizes = items.groupBy("OrderId").agg(F.count("*").alias("Size"))
        support = items.groupBy("ProductId").agg(F.count("*").alias("Support"))
        self._sizes, self._support = run_concurrently(
            lines.sparkSession,
            lambda: materialize(sizes, "basket-sizes"),
            lambda: materialize(
                support.filter(F.col("Support") >= min_orders), "product-support"
            ),
        )
        entries = (
            items.join(self._support, "ProductId", "left")
            .dropna()
            .withColumn("Item", F.struct("Support", "ProductId"))
        )
        oversized = self._sizes.filter(F.col("Size") > max_size)
        self._oversized = None
        if count := oversized.count():
            oversized = broadcast_if_small(oversized, count)
            self._oversized = materialize(
                entries.join(oversized, "OrderId"), "oversized-baskets"
            )
            entries = entries.join(oversized, "OrderId", "left_anti")
        self._ordinary = entries.groupBy("OrderId").agg(
            F.sort_array(F.collect_list("Item")).alias("Items")
        )

    def pairs_with_lift(self) -> DataFrame:
        """Return the frequent pairs with their lift (observed over expected co-occurrence)."""
        num_baskets = self._sizes.count()
        return (
            self._frequent_pairs(_build_prefixes(self._ordinary))
            .selectExpr(
                "least(A, B) AS ProductA", "greatest(A, B) AS ProductB", "Orders"
            )
            .join(self._support.toDF("ProductA", "OrdersA"), "ProductA", "left")
            .join(self._support.toDF("ProductB", "OrdersB"), "ProductB", "left")
            .select("ProductA", "ProductB", "Orders", "OrdersA", "OrdersB")
            .withColumn(
                "Lift",
                F.expr(f"double(Orders) * {num_baskets} / (double(OrdersA) * OrdersB)"),
            )
        )

    def bundles(self) -> DataFrame:
        """Return the frequent itemsets of three or more products.

        Prefixes are first pruned to frequent pairs. Itemsets then grow by one product per
        iteration. Each row holds a frequent ``Set``, the ``Rest`` of a basket containing it and the
        number of such baskets, so an iteration reads only rows that the previous one did not prune.
        """
        baskets = materialize(self._ordinary, "baskets")
        prefixes = _build_prefixes(baskets)
        pairs = materialize(self._frequent_pairs(prefixes), "pairs")
        pruned = self._with_frequent_partners(prefixes, pairs)
        frontier = _extend_prefixes(
            pruned.selectExpr("array(A) AS Set", "Rest", "1L AS Orders")
        )
        itemsets: list[DataFrame] = []
        to_drop = [baskets, pairs]
        while not itemsets or not itemsets[-1].isEmpty():
            merged = (
                frontier.filter("size(Rest) > 0")
                .groupBy("Set", "Rest")
                .agg(*sum_columns("Orders"))
            )
            merged = materialize(merged, "growing-sets")
            drop_materialized(*to_drop)
            candidates = _extend_prefixes(merged)
            to_drop = [merged]
            counts = candidates.groupBy("Set").agg(*sum_columns("Orders"))
            itemsets.append(
                materialize(counts.filter(F.col("Orders") >= self._min_orders), "sets")
            )
            frontier = candidates.join(itemsets[-1], "Set", "left_semi")
        return union_tables(itemsets).selectExpr(
            "array_join(sort_array(Set), ',') AS ProductIds",
            "size(Set) AS SetSize",
            "Orders",
        )

    def _frequent_pairs(self, prefixes: DataFrame) -> DataFrame:
        """Return frequent pairs of ``A`` and the more common ``B``, with their ``Orders`` count."""
        if self._oversized is None:
            counts = self._count_partners(prefixes, at_least=F.lit(self._min_orders))
        else:
            counts = self._count_with_oversized(prefixes)
        return counts.filter(F.col("Orders") >= self._min_orders)

    def _sliced(self, prefixes: DataFrame) -> DataFrame:
        return prefixes.filter("size(Rest) > 0").selectExpr(
            "*",
            "Item.ProductId AS A",
            f"ceil(Item.Support / {self._max_stems}) AS Slices",
            "pmod(xxhash64(OrderId), Slices) AS Slice",
        )

    def _count_partners(self, prefixes: DataFrame, at_least: Column) -> DataFrame:
        """Return exact counts for all pairs with support >= ``at_least``, and possibly some others.

        Prefixes are shuffled before they are exploded, so the first aggregation needs no further
        shuffle. Pairs of a product salted across tasks cannot be pruned until after the second.
        """
        min_count = F.when(F.col("Slices") > 1, 1).otherwise(at_least).alias("Needed")
        return (
            self._sliced(prefixes)
            .select("A", "Slice", min_count, "Rest")
            .repartition("A", "Slice")
            .select("A", "Slice", "Needed", F.explode("Rest").alias("B"))
            .groupBy("A", "Slice", "Needed", "B")
            .agg(F.count("*").alias("Orders"))
            .filter("Orders >= Needed")
            .groupBy("A", "B")
            .agg(*sum_columns("Orders"))
        )

    def _count_with_oversized(self, prefixes: DataFrame) -> DataFrame:
        """Count pairs across the oversized baskets and the ``prefixes`` of the regular ones.

        Each product defers its ``min_orders - 1`` largest oversized baskets. No frequent pair is
        missed, because its smallest basket is deferred by neither product. The remaining baskets
        therefore generate all candidates, and the deferred ones only add to the counts. That
        increase is bounded by either product's number of oversized baskets (``Slack``), which is 0
        for most products.
        """
        entry_key = ["OrderId", "ProductId"]
        largest_first = Window.partitionBy("ProductId").orderBy(
            F.desc("Size"), "OrderId"
        )
        deferred = materialize(
            self._oversized.withColumn("Place", F.row_number().over(largest_first))
            .filter(F.col("Place") < self._min_orders)
            .select(*entry_key, "Place"),
            "set-aside",
        )
        slack = materialize(self._oversized.groupBy("ProductId").count(), "slack")
        slack = broadcast_if_small(slack, slack.count())
        remaining = self._oversized.join(deferred, entry_key, "left_anti")
        prefixes = prefixes.union(self._stems_in_blocks(remaining)).select(
            "*", "Item.ProductId"
        )
        min_count = self._min_orders - F.zeroifnull("Slack")
        pair_counts = self._count_partners(
            prefixes.join(slack.toDF("ProductId", "Slack"), "ProductId", "left"),
            min_count,
        )
        for product_col in "AB":
            pair_counts = pair_counts.join(
                slack.toDF(product_col, "Slack"), product_col, "left"
            )
            pair_counts = pair_counts.filter(F.col("Orders") >= min_count).drop("Slack")
        candidates = materialize(pair_counts, "candidate-pairs")

        def match_deferred(
            deferred_col: str, other_col: str, entries: DataFrame
        ) -> DataFrame:
            probe = candidates.join(
                deferred.select(entry_key).toDF("OrderId", deferred_col), deferred_col
            )
            lookup = entries.select(entry_key).toDF("OrderId", other_col)
            return probe.join(lookup, ["OrderId", other_col]).selectExpr(
                "A", "B", "1L AS Orders"
            )

        parts = [
            candidates,
            match_deferred("A", "B", self._oversized),
            match_deferred("B", "A", remaining),
        ]
        return union_tables(parts).groupBy("A", "B").agg(*sum_columns("Orders"))

    def _stems_in_blocks(self, entries: DataFrame) -> DataFrame:
        """Build prefixes for non-deferred oversized entries, one per product and basket block."""
        entries = entries.withColumn("Blocks", F.ceil(F.col("Size") / self._max_size))
        blocks = entries.groupBy(
            "OrderId", F.expr("pmod(hash(ProductId), Blocks) AS Block")
        ).agg(F.collect_list("Item").alias("Items"))
        return (
            entries.selectExpr(
                "OrderId", "Item", "explode(sequence(0, Blocks - 1)) AS Block"
            )
            .join(blocks.hint("merge"), ["OrderId", "Block"])
            .selectExpr(
                "OrderId",
                "Item",
                "filter(Items, other -> other > Item).ProductId AS Rest",
            )
        )

    def _with_frequent_partners(
        self, prefixes: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """For each basket and product ``A``, prune ``Rest`` to items frequently paired with it."""
        partners = (
            pairs.groupBy("A")
            .agg(F.collect_list("B").alias("Partners"))
            .filter("size(Partners) > 1")
            .join(self._support.toDF("A", "Support"), "A")
            .selectExpr(
                "*",
                f"explode(sequence(0, ceil(Support / {self._max_stems}) - 1)) Slice",
            )
        )
        regular = (
            self._sliced(prefixes)
            .join(partners, ["A", "Slice"])
            .selectExpr("A", "array_intersect(Rest, Partners) AS Rest")
        )
        if self._oversized is None:
            return regular
        return regular.unionByName(
            self._oversized.selectExpr("OrderId", "ProductId AS A")
            .join(pairs.selectExpr("A", "B AS ProductId"), "A")
            .join(self._oversized, ["OrderId", "ProductId"])
            .groupBy("OrderId", "A")
            .agg(F.expr("sort_array(collect_list(Item)).ProductId AS Rest"))
            .drop("OrderId")
        )


def _build_prefixes(baskets: DataFrame) -> DataFrame:
    return (
        baskets.withColumn("Products", F.col("Items.ProductId"))
        .selectExpr("OrderId", "Products", "posexplode(Items) AS (Place, Item)")
        .selectExpr(
            "OrderId", "Item", "slice(Products, Place + 2, size(Products)) AS Rest"
        )
    )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Emit a row per product in ``Rest``, appending it to ``Set`` and keeping those after it."""
    return prefixes.selectExpr("*", "posexplode(Rest) AS (Place, Product)").selectExpr(
        "concat(Set, array(Product)) AS Set",
        "slice(Rest, Place + 2, size(Rest)) AS Rest",
        "Orders",
    )
