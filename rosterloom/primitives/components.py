"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter. Only min
aggregations and lookup joins are used, so a high-degree node's edges never have to fit in one task.
After each iteration, every task also contracts its local edges, like a map-side combiner, which
speeds up convergence.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.primitives.keyed import lookup_join
from rosterloom.primitives.scratch import materialize

# Number of Arrow batches that a task contracts at once. This bounds its memory use.
_BATCHES_PER_BLOCK = 100


def label_components(nodes_df: DataFrame, node_values_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's ID (the smallest node) and size.

    ``node_values_df`` holds ``(node, value)`` rows, and nodes that share a value are connected. Each
    node is linked only to the smallest node with that value, so a frequent value adds just one edge
    per node.
    """
    node_values_df = materialize(node_values_df)
    min_nodes_df = node_values_df.groupBy("value").agg(F.min("node").alias("parent"))
    stars_df = connected_components(
        lookup_join(node_values_df, min_nodes_df, "value").select("node", "parent")
    )
    sizes_df = stars_df.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    labelled_df = nodes_df.join(stars_df, "node", "left").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    return lookup_join(labelled_df, sizes_df, "parent").select(
        "node",
        F.col("parent").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one edge from each node to its component's root.

    The root is the smallest node in the component and has no row of its own.
    """
    edges_df = _contract_edges(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = _contract_edges(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = lookup_join(edges_df, grandparents_df, "parent")
    return materialize(
        joined_df.select("node", F.coalesce("grandparent", "parent").alias("parent"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all its parents to the smallest of those parents."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
    parent_edges_df = lookup_join(edges_df, min_parents_df, "node").select(
        "parent", "smallest"
    )
    return parent_edges_df.union(min_parents_df).toDF("node", "parent")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_by_node = edges_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, parents)"
    ).groupBy("node")
    degrees_df = endpoints_by_node.agg(
        F.sum("parents").alias("parents"), F.count("*").alias("edges")
    )
    return degrees_df.filter("parents > 0 AND edges > 1").isEmpty()


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    distinct_df = edges_df.filter(F.col("node") != F.col("parent")).distinct()
    contracted_df = distinct_df.mapInArrow(
        partial(_contract_edge_blocks, _BATCHES_PER_BLOCK), edges_df.schema
    )
    return materialize(contracted_df.distinct())


def _contract_edge_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while block := list(islice(batches, size)):
        endpoints = pa.concat_arrays(
            [batch[col_name] for col_name in ("node", "parent") for batch in block]
        )
        nodes, node_ids = np.unique(
            endpoints.to_numpy(zero_copy_only=False), return_inverse=True
        )
        roots = compute_component_ids(len(nodes), *np.split(node_ids, 2))
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        columns = [
            pa.array(nodes[indices], endpoints.type)
            for indices in (children, roots[children])
        ]
        yield pa.record_batch(columns, schema=block[0].schema)


def compute_component_ids(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest connected ID for each ID below ``num_nodes``, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots
