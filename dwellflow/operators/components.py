"""Connected components by iterative graph contraction.

Each task computes the local components of its edges and labels each with a representative node. A
node in multiple local components links them, and these links form the edges of the next, smaller graph.
Representatives are chosen in a new pseudo-random order on each iteration, which shrinks even a long path
by a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.sizing import broadcast_if_fits

EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges_df: DataFrame, edge_count: int | None = None
) -> DataFrame:
    """Compute the connected components of an undirected edge list with bigint columns ``one`` and ``other``.

    Returns ``node`` and ``component``, the id of a representative node in the same component. Once the edges are
    known to fit in one task's memory, a final iteration processes them in a single partition. Pass `edge_count` to
    enable this check on the first iteration.
    """
    levels = []
    while True:
        fits_in_memory = edge_count is not None and edge_count < EDGES_IN_MEMORY
        partitioned_df = (
            edges_df.repartition(1)
            if fits_in_memory
            else edges_df.hint("rebalance", "one")
        )
        merged_df = (
            partitioned_df.selectExpr(
                "one",
                "other",
                *[
                    f"xxhash64({len(levels)}, {endpoint})"
                    for endpoint in ("one", "other")
                ],
            )
            .mapInArrow(
                _make_partition_merger(EDGES_IN_MEMORY), "node bigint, component bigint"
            )
            .groupBy("node")
            .agg(expr("sort_array(collect_set(component)) AS sets"))
        )
        memberships_df, metrics = measure(merged_df, ties="sum(size(sets) - 1)")
        levels.append(
            (
                memberships_df.selectExpr("node", "sets[0] AS component"),
                metrics["bytes"],
            )
        )
        if not (edge_count := metrics["ties"]):
            break
        edges_df = memberships_df.selectExpr(
            "sets[0] AS one", "explode(slice(sets, 2, size(sets))) AS other"
        ).distinct()

    labels_df, label_bytes = levels.pop()
    for level_df, level_bytes in reversed(levels):
        parent_labels_df = broadcast_if_fits(
            labels_df.toDF("component", "merged"), label_bytes
        )
        joined_df = level_df.join(parent_labels_df, "component", "left")
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(merged, component) AS component")
        )
        label_bytes = level_bytes
    return labels_df


def _make_partition_merger(
    edge_limit: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package installed."""

    def find_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst, src_hash, dst_hash = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        # The hash is a bijection on 64-bit ids, so it both identifies and orders the nodes.
        _, first_indices, endpoints = np.unique(
            np.concatenate([src_hash, dst_hash]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([src, dst])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "component": nodes[parent]})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edge_limit:
                yield find_local_components(buffer)
                buffer, edge_count = [], 0
        if edge_count:
            yield find_local_components(buffer)

    return merge_partition
