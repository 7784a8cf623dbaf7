"""Graph algorithms built on joins and aggregations. Edges have ``src``, ``dst`` and ``weight``.

A node's neighbours are never collected into one row or window, so the cost of a high-degree node
is linear in its edges. Each iteration is checkpointed to a table to survive executor loss.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickstrata.functions.measures import sum_columns
from clickstrata.operators.joins import lookup_join, tiled_join
from clickstrata.session import cached
from clickstrata.sources.scratch import Snapshots, materialize

# PageRank iterations per Spark query, between checkpoints and convergence checks.
_STEPS_PER_QUERY = 8

# Approximate maximum links per PageRank task, and per salt bucket of a high-degree node.
_LINKS_PER_TASK = 4_000_000
_LINKS_PER_CHUNK = 10_000


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, with the weights of the two directions summed."""
    reversed_edges = edges.select(
        col("dst").alias("src"), col("src").alias("dst"), "weight"
    )
    return (
        edges.unionByName(reversed_edges)
        .groupBy("src", "dst")
        .agg(*sum_columns("weight"))
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each ``node`` with its ``out_weight`` and its PageRank ``score``; scores sum to 1.

    Dangling nodes teleport uniformly, which only scales all scores. Each iteration is therefore
    mass = 1 + damping * inflow and needs no global sum. Between queries the masses are rescaled to
    balance outgoing and incoming teleport mass, which removes the slowest-decaying error term.
    Iteration stops when the maximum relative change in mass over a query is at most ``tolerance``.

    The links are shuffled once and cached in a few large partitions. Each iteration shuffles only
    the masses and one partial sum per destination node and partition.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    mass = col("mass")
    out_weight = col("out_weight")
    out_stats = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        ceil(count("*") / _LINKS_PER_CHUNK).alias("pieces"),
    )
    dangling_defaults = {"out_weight": 0, "pieces": 1}
    node_stats = materialize(
        nodes.join(out_stats, "node", "left").fillna(dangling_defaults)
    )
    salt = pmod(xxhash64("dst"), "pieces").alias("piece")
    share = (damping * col("weight") / out_weight).alias("share")
    # A zero-weight self-loop keeps nodes without incoming edges in every iteration's result,
    # and carries each node's salt bucket count (``pieces``) to the next iteration.
    links = (
        edges.join(node_stats, col("src") == col("node"))
        .select("node", salt, "dst", share, lit(0).alias("pieces"))
        .union(node_stats.select("node", lit(0), "node", lit(0.0), "pieces"))
    )
    cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores, math.ceil((edges.count() + node_stats.count()) / _LINKS_PER_TASK)
    )
    links = links.repartition(num_partitions, "node", "piece")
    teleport_mass = F.sum(when(out_weight > 0, (1 - damping) * mass).otherwise(mass))

    def propagate_mass(masses: DataFrame) -> DataFrame:
        all_salts = explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
        salted_masses = masses.select("node", all_salts, mass).hint("shuffle_hash")
        return (
            links.join(salted_masses, ["node", "piece"])
            .groupBy(col("dst").alias("node"))
            .agg(
                (1 + F.sum(mass * col("share"))).alias("mass"),
                F.max("pieces").alias("pieces"),
            )
        )

    snapshots = Snapshots()
    state = node_stats.withColumn("mass", lit(1 / (1 - damping)))
    max_change = float("inf")
    with cached(links):
        # Spark only reuses a cached DataFrame's partitioning once the cache is materialized.
        links.count()
        while max_change and max_change > tolerance:
            updated = state
            for _ in range(_STEPS_PER_QUERY):
                updated = propagate_mass(updated)
            previous = state.select("node", out_weight, mass.alias("before"))
            state = snapshots.advance(previous.join(updated, "node"))
            max_change, scale_factor = state.agg(
                F.max(F.abs(col("before") / mass - 1)), count("*") / teleport_mass
            ).first()
            state = state.drop("before").withColumn("mass", mass * scale_factor)
    return state.select(
        "node", out_weight, (mass / state.agg(F.sum(mass)).scalar()).alias("score")
    )


def expected_visits(
    nodes: DataFrame, transitions: DataFrame, tolerance: float = 1e-15
) -> DataFrame:
    """Return, as ``weight``, the expected number of visits to ``dst`` on a walk from ``src``.

    Input weights are transition probabilities, and every walk must eventually terminate. The result
    is the fundamental matrix, the sum of all powers of the transition matrix. Repeated squaring
    doubles the number of powers covered in each iteration.
    """

    def multiply_entries(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = tiled_join(
            left.toDF("src", "via", "a"), right.toDF("via", "dst", "b"), ["via"]
        )
        return joined.select("src", "dst", (col("a") * col("b")).alias("weight"))

    def sum_weights(paths: DataFrame) -> DataFrame:
        return paths.groupBy("src", "dst").agg(*sum_columns("weight"))

    total_snapshots = Snapshots()
    power_snapshots = Snapshots()
    total = nodes.select("node", "node", lit(1.0)).toDF("src", "dst", "weight")
    power = power_snapshots.advance(transitions)
    while (power.agg(F.sum("weight")).first()[0] or 0.0) > tolerance:
        total = total_snapshots.advance(
            sum_weights(total.union(multiply_entries(total, power)))
        )
        power = power_snapshots.advance(sum_weights(multiply_entries(power, power)))
    return total


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``component``, the minimum node ID reachable from it.

    The minimum node itself is omitted. Uses the large-star/small-star algorithm of Kiveris et al.
    (2014), whose iteration count is logarithmic in the length of a chain.
    """

    def canonicalize(pairs: DataFrame) -> DataFrame:
        high = greatest(*pairs.columns)
        low = least(*pairs.columns)
        return (
            pairs.filter(high > low)
            .select(high.alias("high"), low.alias("low"))
            .distinct()
        )

    def symmetrize(pairs: DataFrame) -> DataFrame:
        return pairs.union(pairs.select("low", "high")).toDF("node", "neighbour")

    def large_star(pairs: DataFrame) -> DataFrame:
        min_ids = symmetrize(pairs).groupBy(col("node").alias("low"))
        min_ids = min_ids.agg(F.min(least("node", "neighbour")).alias("least"))
        return canonicalize(
            lookup_join(pairs, min_ids, ["low"]).select("high", "least")
        )

    def small_star(pairs: DataFrame) -> DataFrame:
        min_ids = pairs.groupBy("high").agg(F.min("low").alias("least"))
        return canonicalize(
            lookup_join(pairs, min_ids, ["high"]).select("low", "least").union(min_ids)
        )

    def has_converged(pairs: DataFrame) -> bool:
        neighbours = symmetrize(pairs).groupBy("node")
        needs_update = (count("*") > 1) & (F.min("neighbour") < col("node"))
        return (
            neighbours.agg(needs_update.alias("unsettled"))
            .filter("unsettled")
            .isEmpty()
        )

    snapshots = Snapshots()
    pairs = snapshots.advance(canonicalize(edges.select("src", "dst")))
    while not has_converged(pairs):
        pairs = snapshots.advance(small_star(large_star(pairs)))
    return pairs.toDF("node", "component")


def _run_louvain_sweep(
    edges: DataFrame, members: DataFrame, total_degree: int, sweep: int
) -> DataFrame:
    """Move nodes to the neighbouring community with the highest modularity gain.

    Moving all nodes at once would make neighbours oscillate. To prevent this, each sweep skips a
    rotating third of the nodes, and a singleton only joins another singleton with a smaller ID.
    """
    volumes = members.groupBy("community").agg(
        F.sum("degree").alias("volume"), (count("*") == 1).alias("alone")
    )
    dst_communities = members.select(col("node").alias("dst"), "community")
    community_weights = (
        edges.filter(col("src") != col("dst"))
        .filter(pmod(xxhash64("src"), lit(3)) != sweep % 3)
        .join(dst_communities, "dst")
        .select(col("src").alias("node"), "community", "weight")
        .unionByName(members.select("node", "community", lit(0).alias("weight")))
        .groupBy("node", "community")
        .agg(*sum_columns("weight"))
    )
    is_current = col("community") == col("own")
    degree = col("degree")
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    gain = col("weight") - degree * (volume_without_node / total_degree)
    best = F.min(struct(-gain, ~is_current, "community", "alone"))
    both_singletons = best["alone"] & bool_or(is_current & col("alone"))
    target = when(both_singletons, least(best["community"], "own")).otherwise(
        best["community"]
    )
    assignments = members.select("node", "degree", col("community").alias("own"))
    return (
        lookup_join(
            lookup_join(community_weights, volumes, ["community"]),
            assignments,
            ["node"],
        )
        .groupBy("node", "degree", "own")
        .agg(target.alias("community"))
    )


def _singleton_communities(edges: DataFrame) -> DataFrame:
    """Assign each node its own community, with its ``degree`` and self-loop weight (``inside``)."""
    self_loop_weight = F.sum(when(col("src") == col("dst"), col("weight")).otherwise(0))
    return (
        edges.groupBy(col("src").alias("node"))
        .agg(F.sum("weight").alias("degree"), self_loop_weight.alias("inside"))
        .withColumn("community", col("node"))
    )


def _map_to_communities(df: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Replace the node IDs in a column with their community IDs."""
    mapping = members.select(
        col("node").alias(column), col("community").alias("target")
    )
    return (
        df.join(mapping, column).withColumn(column, col("target")).select(*df.columns)
    )


def communities(edges: DataFrame, sweeps: int = 3, min_gain: float = 0.02) -> DataFrame:
    """Map each ``node`` of an undirected graph to a ``community`` using the Louvain method.

    Each level runs ``sweeps`` passes of local moves, then contracts every community into a single
    node. This repeats until a level improves modularity by less than ``min_gain``. Every edge must
    be given in both directions.
    """
    graph_snapshots = Snapshots()
    assignment_snapshots = Snapshots()
    best_assignments = assignments = _singleton_communities(edges).select(
        "node", "community"
    )
    best_modularity = float("-inf")
    while True:
        member_snapshots = Snapshots()
        members = member_snapshots.advance(_singleton_communities(edges))
        total_degree, internal_weight, sum_squared_degrees = members.agg(
            F.sum("degree"), F.sum("inside"), F.sum(F.pow("degree", 2))
        ).first()
        if not total_degree:
            return best_assignments
        modularity = (
            internal_weight / total_degree - sum_squared_degrees / total_degree**2
        )
        if modularity < best_modularity + min_gain:
            return assignments if modularity > best_modularity else best_assignments
        best_assignments = assignment_snapshots.advance(assignments)
        best_modularity = modularity

        for sweep in range(sweeps):
            members = member_snapshots.advance(
                _run_louvain_sweep(edges, members, total_degree, sweep)
            )
        assignments = _map_to_communities(best_assignments, "community", members)
        contracted = _map_to_communities(
            _map_to_communities(edges, "src", members), "dst", members
        )
        edges = graph_snapshots.advance(
            contracted.groupBy("src", "dst").agg(*sum_columns("weight"))
        )
