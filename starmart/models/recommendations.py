"""Product recommendations based on clusters of customers with similar preferences.

Clusters (the ``Taste`` column) are communities in the bipartite customer-product graph, found by
label propagation (after Barber, "Modularity and community detection in bipartite networks", 2007).
No step cross joins customers with each other or with the full catalogue, so the cost is linear in
the number of purchases.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import sum_columns
from starmart.operators.ordering import with_row_number
from starmart.operators.orders import rename_id_to_order_id, with_order_day
from starmart.runtime.workspace import materialize

PASSES = 1
_RANKS_PER_ARRAY = 10_000


def count_purchases_before(
    orders: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Count order ``Lines`` per customer and product before ``cutoff``."""
    prior_orders = rename_id_to_order_id(with_order_day(orders)).filter(
        f"Day < DATE '{cutoff}'"
    )
    return (
        lines.join(prior_orders, "OrderId")
        .filter("CustomerId IS NOT NULL AND ProductId IS NOT NULL")
        .groupBy("CustomerId", "ProductId")
        .agg(F.count("*").alias("Lines"))
    )


def recommend(purchases: DataFrame, top_k: int = 10, n_iter: int = PASSES) -> DataFrame:
    """Return the ``top_k`` products that each customer has not yet bought, ranked best first.

    Products are ranked by buyer count within the customer's cluster, falling back to global
    popularity once those run out. All rankings are concatenated under a single ``Place`` index,
    with the global ranking last.
    """
    purchases = materialize(purchases, "purchases")
    buyer_counts = purchases.groupBy("ProductId").agg(F.count("*").alias("Buyers"))
    popularity = materialize(buyer_counts, "popularity")
    clusters = cluster_by_preference(purchases, popularity, n_iter)

    global_counts = popularity.selectExpr(
        "NULL AS Taste", "ProductId", "Buyers AS Fans"
    )
    sort_keys = [F.asc_nulls_last("Taste"), F.desc("Fans"), "ProductId"]
    ranked = with_row_number(
        _count_buyers_per_cluster(purchases, clusters).union(global_counts),
        sort_keys,
        "Place",
    )

    rank_window = Window.partitionBy("CustomerId").orderBy("Place")
    return (
        _expand_candidate_ranks(clusters, ranked, top_k)
        .join(ranked, "Place", "left")
        .join(purchases, ["CustomerId", "ProductId"], "left_anti")
        .groupBy("CustomerId", "ProductId")
        .agg(F.min("Place").alias("Place"))
        .select(
            "CustomerId",
            F.row_number().over(rank_window).alias("Position"),
            "ProductId",
        )
        .filter(F.col("Position") <= top_k)
    )


def cluster_by_preference(
    purchases: DataFrame, popularity: DataFrame, n_iter: int
) -> DataFrame:
    """Return each customer's cluster label (``Taste``) and distinct product count (``Bought``).

    A customer's initial label is their most-ordered product, weighted by popularity. Inverse
    frequency down-weights products that nearly everyone buys, as they carry no preference signal.
    In each iteration, a product takes the label most over-represented among its buyers, and a
    customer takes the label that wins a weighted vote of their products.
    """
    n_customers, n_edges = purchases.agg(
        F.count_distinct("CustomerId"), F.count("*")
    ).first()
    affinity = f"double(Lines) * Buyers * pow(ln({n_customers} / Buyers), 3)"
    clusters = _assign_labels_by_vote(
        purchases.join(popularity, "ProductId").selectExpr(
            "CustomerId", "ProductId AS Taste", f"{affinity} AS Votes", "1 AS Bought"
        )
    )
    for _ in range(n_iter):
        shares = clusters.groupBy("Taste").agg(
            F.expr(f"sum(Bought) / {n_edges} AS Share")
        )
        product_labels = (
            _count_buyers_per_cluster(purchases, clusters)
            .join(materialize(shares, "taste-shares"), "Taste")
            .join(popularity, "ProductId")
            # Integer weights keep vote totals deterministic regardless of summation order.
            .withColumn("Strength", F.expr("bigint(1e6 * (Fans / Buyers - Share))"))
            .groupBy("ProductId")
            .agg(F.max(F.struct("Strength", "Taste")).alias("Best"))
            .select("ProductId", "Best.*")
        )
        clusters = _assign_labels_by_vote(
            purchases.join(materialize(product_labels, "flavours"), "ProductId")
            .groupBy("CustomerId", "Taste")
            .agg(F.expr("sum(Lines * Strength) AS Votes"), F.count("*").alias("Bought"))
        )
    return clusters


def _assign_labels_by_vote(votes: DataFrame) -> DataFrame:
    top_label = F.expr("max(struct(Votes, Taste)).Taste AS Taste")
    return materialize(
        votes.groupBy("CustomerId").agg(top_label, *sum_columns("Bought")), "tastes"
    )


def _count_buyers_per_cluster(purchases: DataFrame, clusters: DataFrame) -> DataFrame:
    labelled = purchases.join(clusters, "CustomerId")
    return labelled.groupBy("Taste", "ProductId").agg(F.count("*").alias("Fans"))


def _expand_candidate_ranks(
    clusters: DataFrame, ranked: DataFrame, top_k: int
) -> DataFrame:
    """Return one row per customer and candidate rank (``Place``).

    For a customer who has bought ``n`` products, the first ``n + top_k`` entries of a ranking are
    guaranteed to include its best ``top_k`` unpurchased products. The global ranking is only needed
    when the customer's cluster has fewer than ``n + top_k`` products.
    """
    spans = ranked.groupBy("Taste").agg(
        F.min("Place").alias("First"), F.max("Place").alias("Last")
    )
    spans = materialize(spans, "rankings")
    global_span = (
        spans.filter("Taste IS NULL").select(F.struct("First", "Last")).scalar()
    )
    spans_expr = """stack(2,
        First, Last,
        if(Last - First + 1 < Depth, Overall.First, NULL), Overall.Last
    ) AS (First, Last)"""
    step = _RANKS_PER_ARRAY
    return (
        clusters.join(spans, "Taste")
        .withColumns({"Depth": F.col("Bought") + top_k, "Overall": global_span})
        .selectExpr("CustomerId", "Depth", spans_expr)
        .selectExpr("CustomerId", "First", "least(Last, First + Depth - 1) AS Last")
        .selectExpr(
            "CustomerId", "Last", f"explode(sequence(First, Last, {step})) AS Start"
        )
        .selectExpr(
            "CustomerId", f"explode(sequence(Start, least(Last, Start + {step - 1})))"
        )
        .toDF("CustomerId", "Place")
    )
