"""Graph algorithms whose iteration count grows logarithmically with path length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import sum_columns
from starmart.runtime.workspace import drop_materialized, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``Node`` in the edges ``(A, B)`` with a representative node of its ``Component``.

    Each iteration labels a node with the lowest-hashing node among itself and its neighbours, then
    contracts nodes with the same label. This shrinks any graph by a constant factor in expectation
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_history: list[DataFrame] = []
    edges_df = materialize(edges_df, "edges")
    while not label_history or not edges_df.isEmpty():
        labels_df = materialize(
            edges_df.selectExpr("stack(4, A, A, A, B, B, A, B, B) AS (Node, Neighbour)")
            .groupBy("Node")
            .agg(
                F.expr(
                    f"min_by(Neighbour, xxhash64({len(label_history)}, Neighbour)) AS Component"
                )
            ),
            "merges",
        )
        label_history.append(labels_df)
        contracted_df = materialize(
            edges_df.join(labels_df.toDF("A", "NewA"), "A")
            .join(labels_df.toDF("B", "NewB"), "B")
            .filter("NewA != NewB")
            .selectExpr("least(NewA, NewB) AS A", "greatest(NewA, NewB) AS B")
            .distinct(),
            "edges",
        )
        drop_materialized(edges_df)
        edges_df = contracted_df

    components_df = label_history.pop()
    for labels_df in reversed(label_history):
        components_df = labels_df.join(
            components_df.toDF("Component", "Later"), "Component", "left"
        )
        components_df = components_df.selectExpr(
            "Node", "coalesce(Later, Component) AS Component"
        )
    return components_df


def roll_up_hierarchy(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``Node`` and its descendants, as defined by ``Parent``.

    Also returns the ``Depth`` below the root ``Top``, a node whose parent is null or unknown. Both
    are null if the path leads into a cycle; every node in a cycle gets that cycle's total.

    Uses pointer jumping rather than a transitive closure. Each node propagates its sums along one
    pointer whose distance doubles per iteration, so each iteration is linear in the node count.
    """
    nodes_df = materialize(nodes_df, "nodes")
    parents_df = nodes_df.selectExpr("Node AS Parent", "Node AS Jump")
    state_df = nodes_df.join(parents_df, "Parent", "left").selectExpr(
        "Node",
        "Jump",
        "int(Jump IS NOT NULL) AS Depth",
        "if(Jump IS NULL, Node, NULL) AS Top",
        "Node AS Lowest",
        *measures,
    )

    # The set of pointer targets shrinks until it contains only cycle members. `Lowest` converges
    # after propagating around the whole cycle, and then serves as the cycle ID.
    target_count = None
    while True:
        previous_df = state_df
        state_df = materialize(_pointer_jumping_step(state_df, measures), "pointers")
        if target_count is not None:
            drop_materialized(previous_df)
        progress_df = state_df.filter("Jump IS NOT NULL").agg(
            F.count_distinct("Jump"), F.count_if("Fell")
        )
        previous_target_count, (target_count, changed_count) = (
            target_count,
            progress_df.first(),
        )
        if target_count in (0, previous_target_count) and not changed_count:
            break

    rooted_df = state_df.filter("Jump IS NULL").select(
        "Node", "Depth", "Top", *measures
    )
    if not target_count:
        return rooted_df
    unrooted_df = _resolve_cycles(
        state_df.filter("Jump IS NOT NULL"), nodes_df, measures
    )
    return rooted_df.unionByName(unrooted_df, allowMissingColumns=True)


def _pointer_jumping_step(state_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    targets_df = state_df.selectExpr(
        "Node AS Jump", "struct(Jump, Depth, Top, Lowest) AS Ahead"
    )
    descendant_sums_df = state_df.groupBy(F.col("Jump").alias("Node")).agg(
        F.struct(*sum_columns(*measures)).alias("Below")
    )
    # Join finished nodes to themselves to avoid partition skew from null join keys.
    return (
        state_df.withColumn("Done", F.isnull("Jump"))
        .withColumn("Jump", F.coalesce("Jump", "Node"))
        .join(targets_df, "Jump")
        .join(descendant_sums_df, "Node", "left")
        .selectExpr(
            "Node",
            "Ahead.Jump AS Jump",
            "if(Done, Depth, try_add(Depth, Ahead.Depth)) AS Depth",
            "Ahead.Top AS Top",
            "least(Lowest, Ahead.Lowest) AS Lowest",
            "Ahead.Lowest < Lowest AS Fell",
            *(
                f"coalesce({name} + Below.{name}, {name}) AS {name}"
                for name in measures
            ),
        )
    )


def _resolve_cycles(
    unrooted_df: DataFrame, nodes_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Replace the overcounted sums of cycle members with the total for their cycle."""
    members_df = unrooted_df.join(
        unrooted_df.selectExpr("Jump AS Node").distinct(), "Node"
    )
    members_df = members_df.selectExpr("Node AS Member", "Lowest AS Loop")
    cycle_totals_df = (
        unrooted_df.selectExpr("Node", "Jump AS Member")
        .join(nodes_df, "Node")
        .groupBy("Member")
        .agg(*sum_columns(*measures))
        .join(members_df, "Member")
        .groupBy("Loop")
        .agg(F.struct(*sum_columns(*measures)).alias("Total"))
    )
    member_totals_df = members_df.join(
        materialize(cycle_totals_df, "loops"), "Loop"
    ).withColumnRenamed("Member", "Node")
    return unrooted_df.join(member_totals_df, "Node", "left").selectExpr(
        "Node", *(f"coalesce(Total.{name}, {name}) AS {name}" for name in measures)
    )
