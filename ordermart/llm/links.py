"""Connected components for near-duplicate graphs, which consist of dense clusters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ordermart.llm.tasks import Columns, map_groups, store
from ordermart.operators.components import lowest_connected

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each `node` to its component's minimum node, `lower`, omitting the minimum itself.

    The input edges use the same two columns. They are hash-partitioned across tasks, and each task
    reduces its edges to star graphs. Stars from different tasks are then merged using shuffles.
    """
    edges = store(edges)
    n_tasks = 1 + edges.count() // links_per_task

    def reduce_edges(partition: pa.Table) -> Columns:
        return local_components(
            partition["node"].to_numpy(), partition["lower"].to_numpy()
        )

    bucketed = edges.withColumn("task", pmod(xxhash64("node", "lower"), lit(n_tasks)))
    reduced = map_groups(
        bucketed, "task", reduce_edges, "node long, lower long"
    ).filter("lower < node")
    return store(reduced) if n_tasks == 1 else lowest_connected(reduced)


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the minimum node in each one's component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]
