"""Exact Hamming-distance self-joins on 64-bit fingerprints using a vantage-point tree.

Each node has a vantage point and a radius. Points beyond the radius go to the outer branch, and points
within the radius plus the search distance go to the inner branch. By the triangle inequality, every
close pair shares at least one branch, so points in different branches never need to be compared.

The top levels of the tree partition the table into shards that overlap at these boundaries. Each task
builds the subtree for its shard and compares the points within each leaf.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rosterloom.llm.arrays import lengths_to_bounds, chain_hashes
from rosterloom.primitives.components import compute_component_ids
from rosterloom.primitives.settings import get_shuffle_partitions

# The top levels of the tree are fitted on about this many points per shard, up to MAX_SAMPLE in total.
# Sampling affects only shard balance: every point is still routed and every pair is still found.
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 1 << 20
MIN_SHARD_POINTS = 1 << 11
MAX_SHARD_POINTS = 1 << 20
_LEAF_POINTS = 256
_VANTAGE_TRIES = 4
_PAIRS_PER_BLOCK = 1 << 20

# Maps node ID to (vantage point, radius, inner child ID). The outer child ID is the inner child ID + 1.
VantagePointTree = dict[int, tuple[int, int, int]]


def find_close_pairs(points: DataFrame, max_distance: int) -> DataFrame:
    """Return all pairs ``left < right`` of ``(id, fingerprint)`` rows within ``max_distance`` bits.

    Fingerprints must be distinct, which bounds each one's matches by the size of its Hamming ball.
    """
    shards = _group_by_shard(points, max_distance)
    schema = "left long, right long, distance int"
    return shards.applyInArrow(
        lambda shard: _find_shard_pairs(max_distance, shard), schema
    ).distinct()


def find_spanning_links(points: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as ``find_close_pairs``.

    Each point emits at most one edge per shard.
    """
    shards = _group_by_shard(points, max_distance)
    return shards.applyInArrow(
        lambda shard: _build_shard_forest(max_distance, shard), "node long, parent long"
    )


def _group_by_shard(points: DataFrame, max_distance: int) -> GroupedData:
    spark = points.sparkSession
    num_points = points.count()
    shard_size = min(
        max(num_points // get_shuffle_partitions(spark), MIN_SHARD_POINTS),
        MAX_SHARD_POINTS,
    )
    stride = max(shard_size // SAMPLE_PER_SHARD, num_points // MAX_SAMPLE + 1)
    sample = points.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0).limit(
        MAX_SAMPLE
    )
    sample = np.sort(_to_uint64(sample.select("fingerprint").toArrow()["fingerprint"]))
    tree = spark.sparkContext.broadcast(
        _build_tree(sample, shard_size // stride, max_distance)
    )
    schema = "shard long, ids array<long>, fingerprints array<long>"
    return points.mapInArrow(
        partial(_route_to_shards, tree, max_distance), schema
    ).groupBy("shard")


def _build_tree(
    points: np.ndarray, leaf_size: int, max_distance: int
) -> VantagePointTree:
    tree, stack = {}, [(0, points)]
    while stack:
        node, node_points = stack.pop()
        if len(node_points) > leaf_size and (
            split := _find_best_split(node_points, max_distance)
        ):
            tree[node] = (*split, 2 * len(tree) + 1)
            stack += [
                (child, node_points[mask])
                for child, mask in _branch_masks(tree[node], node_points, max_distance)
            ]
    return tree


def _find_best_split(points: np.ndarray, max_distance: int) -> tuple[int, int] | None:
    """Return the vantage point and radius that minimize comparisons, or None if no split saves enough.

    Candidates sampled from the data separate clusters from each other. Their hashes act as distant
    vantage points, which split the clusters themselves.
    """
    candidates = points[:: -(-len(points) // _VANTAGE_TRIES)]
    best_cost = 0.98 * len(points) ** 2
    best_split = None
    for vantage in np.concatenate([candidates, chain_hashes(candidates, ~candidates)]):
        cumulative_counts = np.cumsum(
            np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + max_distance)
        )
        costs = (
            cumulative_counts[max_distance:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        if costs.min() < best_cost:
            best_cost = costs.min()
            best_split = (int(vantage), int(costs.argmin()))
    return best_split


def _branch_masks(
    split: tuple[int, int, int], points: np.ndarray, max_distance: int
) -> list[tuple]:
    """Return both child IDs of a node, each with a boolean mask of the points routed to it."""
    vantage, radius, inner_child = split
    distances = np.bitwise_count(points ^ np.uint64(vantage))
    return [
        (inner_child, distances <= radius + max_distance),
        (inner_child + 1, distances > radius),
    ]


def _iter_leaves(
    tree: VantagePointTree, points: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf that receives points, with the indices of those points."""
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if node in tree:
            branches = _branch_masks(tree[node], points[indices], max_distance)
            stack += [(child, indices[mask]) for child, mask in branches if mask.any()]
        else:
            yield node, indices


def _route_to_shards(
    tree: Broadcast, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_ids, row_indices = zip(
            *_iter_leaves(tree.value, _to_uint64(batch["fingerprint"]), max_distance)
        )
        routed_rows = batch.take(np.concatenate(row_indices))
        bounds = lengths_to_bounds(list(map(len, row_indices)))
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "ids": pa.ListArray.from_arrays(bounds, routed_rows["id"]),
                "fingerprints": pa.ListArray.from_arrays(
                    bounds, routed_rows["fingerprint"]
                ),
            }
        )


def _iter_close_pairs(points: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield blocks of close pairs as (2, n) index arrays, smaller index first. Duplicates are possible."""
    for _, indices in _iter_leaves(
        _build_tree(points, _LEAF_POINTS, max_distance), points, max_distance
    ):
        leaf = points[indices]
        block_size = _PAIRS_PER_BLOCK // len(indices) + 1
        for start in range(0, len(leaf), block_size):
            is_close = (
                np.bitwise_count(leaf[start : start + block_size, None] ^ leaf[start:])
                <= max_distance
            )
            pairs = np.stack(np.nonzero(is_close))
            yield indices[start + pairs[:, pairs[0] < pairs[1]]]


def _find_shard_pairs(max_distance: int, shard: pa.Table) -> pa.Table:
    ids, points = _sort_by_id(shard)
    left, right = np.hstack(list(_iter_close_pairs(points, max_distance)))
    distances = np.bitwise_count(points[left] ^ points[right]).astype(np.int32)
    return pa.table({"left": ids[left], "right": ids[right], "distance": distances})


def _build_shard_forest(max_distance: int, shard: pa.Table) -> pa.Table:
    ids, points = _sort_by_id(shard)
    nodes, parents = _reduce_to_star_edges(
        np.hstack(
            [
                _reduce_to_star_edges(pairs)
                for pairs in _iter_close_pairs(points, max_distance)
            ]
        )
    )
    return pa.table({"node": ids[nodes], "parent": ids[parents]})


def _reduce_to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Replace pairs with one edge from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    star_edges = np.stack(
        [
            nodes,
            nodes[compute_component_ids(len(nodes), *endpoints.reshape(pairs.shape))],
        ]
    )
    return star_edges[:, star_edges[0] != star_edges[1]]


def _sort_by_id(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, points = (
        shard[name].combine_chunks().flatten() for name in ("ids", "fingerprints")
    )
    order = np.argsort(ids.to_numpy())
    return ids.to_numpy()[order], _to_uint64(points)[order]


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
