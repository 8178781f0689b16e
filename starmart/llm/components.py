"""Connected components, each labelled with its smallest node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.cluster import stored
from starmart.operators.graphs import connected_components

# One task handles this many edges in about a second and 100 MB, cheaper than a distributed pass.
MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, max_local_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component_id`` to each ``doc_id`` in a two-column edge list.

    Graphs with up to ``max_local_edges`` edges are solved in a single task, and larger ones by
    distributed contraction. Both paths give the same result.
    """
    edges_df = stored(edges_df.toDF("A", "B"), "links")
    if edges_df.count() <= max_local_edges:
        components_df = edges_df.coalesce(1).mapInArrow(
            _find_partition_components, "doc_id long, component_id long"
        )
        return stored(components_df, "components")
    members_df = stored(connected_components(edges_df), "members")
    min_ids_df = stored(
        members_df.groupBy("Component").agg(F.min("Node").alias("component_id")),
        "names",
    )
    components_df = members_df.join(min_ids_df, "Component").selectExpr(
        "Node AS doc_id", "component_id"
    )
    return stored(components_df, "components")


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        src, dst = pa.concat_batches(batches).columns
        components = find_local_components(src.to_numpy(), dst.to_numpy())
        yield pa.record_batch(list(components), ["doc_id", "component_id"])
