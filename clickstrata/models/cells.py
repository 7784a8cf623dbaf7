"""Partition similar vectors into cells and run nearest-neighbour comparisons within each cell.

Most of a node's neighbours are in its own cell or a few others, so its vector is shuffled to a few
cells rather than once per pair. The partitioning affects where work runs, never the result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

# Approximate maximum number of nodes assigned to a cell.
CELL_NODES = 150_000

# Centroids are fitted on a sample of bounded size.
_SAMPLE_NODES = 20_000
_MAX_CENTROIDS = 500

# Number of pairs that a task compares per batch.
_BATCH_PAIRS = 1_000_000


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def with_cells(
    vectors: DataFrame, num_nodes: int, max_cell_size: int
) -> tuple[DataFrame, int]:
    """Assign each node a ``cell`` using k-means, and return the DataFrame and the cell count.

    An oversized cluster, such as many identical vectors, is hash-partitioned into several cells.
    """
    if not num_nodes:
        return vectors.withColumn("cell", lit(0)), 1
    sample_table = vectors.orderBy(xxhash64("node")).limit(_SAMPLE_NODES).toArrow()
    sample = _to_matrix(sample_table["vector"].combine_chunks())
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    centroids = sample[
        : min(max(cores, math.ceil(1.5 * num_nodes / max_cell_size)), _MAX_CENTROIDS)
    ]
    for _ in range(20):
        totals = np.zeros_like(centroids)
        np.add.at(totals, (sample @ centroids.T).argmax(axis=1), sample)
        centroids = totals / np.maximum(
            np.linalg.norm(totals, axis=1, keepdims=True), 1e-30
        )
    shares = np.bincount(
        (sample @ centroids.T).argmax(axis=1), minlength=len(centroids)
    ) / len(sample)
    cell_counts = np.maximum(np.ceil(shares * num_nodes / max_cell_size), 1).astype(int)
    offsets = cell_counts.cumsum() - cell_counts

    @arrow_udf("int")
    def assign_cell(vector: pa.Array, node_hash: pa.Array) -> pa.Array:
        cluster = (_to_matrix(vector) @ centroids.T).argmax(axis=1)
        return pa.array(
            offsets[cluster] + node_hash.to_numpy() % cell_counts[cluster], pa.int32()
        )

    return vectors.withColumn("cell", assign_cell("vector", xxhash64("node"))), int(
        cell_counts.sum()
    )


def _similarities(
    components: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute dot products, summing in dimension order to match Spark's floating-point rounding."""
    terms = (values[left] * values[right] for values in components)
    return sum(terms, next(terms))


def _top_k_per_group(
    group: np.ndarray, similarity: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and zero-based ranks of each group's k most similar rows. Ties are stable."""
    order = np.lexsort((-similarity, group))
    ranks = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    return order[ranks < k], ranks[ranks < k]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def find_closer_pairs(rows: pa.Table, k: int) -> pa.Table:
    """Run the NN-descent local join in one cell and return pairs that improve a neighbour list.

    Each row is a ``node`` sent to the ``host`` cell, with its assigned ``cell``, its ``vector``,
    its neighbours (``listed``), their ``new`` flags, and the last one's similarity (``floor``).
    """
    rows = rows.sort_by("node").combine_chunks().to_batches()[0]
    nodes = rows["node"].to_numpy(zero_copy_only=False)
    vectors = _to_matrix(rows["vector"])
    num_nodes = len(nodes)
    is_local = rows["cell"].to_numpy() == rows["host"].to_numpy()
    neighbour_ids = rows["listed"].flatten().to_numpy(zero_copy_only=False)
    is_new = rows["new"].flatten().to_numpy(zero_copy_only=False)
    lengths = rows["listed"].value_lengths().to_numpy()
    thresholds = np.where(lengths < k, -np.inf, rows["floor"].to_numpy())
    last_neighbour = neighbour_ids[lengths.cumsum() - 1]

    # From here on, nodes are row indices and each pair is encoded as src * num_nodes + dst.
    src = np.arange(num_nodes).repeat(lengths)
    dst = np.searchsorted(nodes, neighbour_ids) % num_nodes
    is_present = nodes[dst] == neighbour_ids
    src = src[is_present]
    dst = dst[is_present]
    is_new = is_new[is_present]
    known_pairs = np.sort(np.append(src * num_nodes + dst, num_nodes**2))
    components = np.ascontiguousarray(vectors.T, np.float64)
    similarity = _similarities(components, src, dst)
    adjacency = np.full((num_nodes, 2 * k), -1, np.int32)
    new_mask = np.zeros((num_nodes, 2 * k), bool)
    for pivot, neighbour, offset in ((src, dst, 0), (dst, src, k)):
        top_k, ranks = _top_k_per_group(pivot, similarity, k)
        adjacency[pivot[top_k], offset + ranks] = neighbour[top_k]
        new_mask[pivot[top_k], offset + ranks] = is_new[top_k]

    def select_closer_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = _distinct(pairs)
        pairs = pairs[known_pairs[np.searchsorted(known_pairs, pairs)] != pairs]
        left, right = np.divmod(pairs, num_nodes)
        scores = _similarities(components, left, right)
        is_closer = (scores > thresholds[left]) | (scores == thresholds[left]) & (
            nodes[right] < last_neighbour[left]
        )
        top_k, _ = _top_k_per_group(left[is_closer], scores[is_closer], k)
        return pairs[is_closer][top_k], scores[is_closer][top_k]

    def generate_candidates(pivots: np.ndarray) -> np.ndarray:
        neighbours = adjacency[pivots].astype(np.int64)
        left, right = np.broadcast_arrays(
            neighbours[:, :, None], neighbours[:, None, :]
        )
        batch_vectors = vectors[neighbours].astype(np.float64)
        # Matrix multiplication rounds differently, so use it only to prune clearly distant pairs.
        mask = (
            batch_vectors @ batch_vectors.swapaxes(1, 2)
            >= thresholds[neighbours][:, :, None] - 1e-9
        )
        mask &= new_mask[pivots][:, :, None] | new_mask[pivots][:, None, :]
        left, right = left[mask], right[mask]
        return (left * num_nodes + right)[
            (left != right) & (np.minimum(left, right) >= 0)
        ]

    active_nodes = np.flatnonzero(is_local & new_mask.any(axis=1))
    batches = np.array_split(
        active_nodes, len(active_nodes) * (2 * k) ** 2 // _BATCH_PAIRS + 1
    )
    pairs, scores = select_closer_pairs(
        np.concatenate(
            [select_closer_pairs(generate_candidates(pivots))[0] for pivots in batches]
        )
    )
    left, right = np.divmod(pairs, num_nodes)
    columns = (
        rows["node"].take(left),
        -scores,
        rows["node"].take(right),
        rows["cell"].take(right),
    )
    return pa.table(list(columns), ["node", "distance", "dst", "dst_cell"])
