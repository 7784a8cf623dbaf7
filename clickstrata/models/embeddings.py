"""Learn product embeddings from view sequences and find each product's nearest neighbours.

Word2Vec would hold all vectors in one process and broadcast them to every executor. Factorising
the co-occurrence matrix of adjacent views captures the same contexts (Levy and Goldberg, 2014),
and alternating least squares (ALS) keeps the vectors distributed across the cluster.
"""

import itertools

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    posexplode,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from clickstrata.models.cells import CELL_NODES, find_closer_pairs, with_cells
from clickstrata.models.networks import browse_edges, viewed_nodes
from clickstrata.operators.graph import to_undirected
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import with_neighbours_in_chunks, with_row_number
from clickstrata.operators.ranking import top_k_per_group
from clickstrata.sources.scratch import Snapshots, keeps_only_result, materialize

DIMENSIONS = 16

# Fields of a link in a neighbour list. The distance is the negated similarity, so links sort
# closest first, and ``found`` is the iteration in which the link was added.
_LINK_FIELDS = ["distance", "dst", "dst_cell", "found"]

# Below this fraction of changed neighbour lists, only the changes are written and only the affected
# neighbourhoods are sent to their cells. The many late iterations then shuffle very little data.
_LOW_CHANGE_RATIO = 0.1


def _dot(left: str, right: str, dimensions: int) -> Column:
    """Build an unrolled dot product, which supports Spark codegen, unlike a loop over arrays."""
    return expr(
        " + ".join(f"double({left}[{n}]) * {right}[{n}]" for n in range(dimensions))
    )


def train_embeddings(
    nodes: DataFrame,
    edges: DataFrame,
    dimensions: int = DIMENSIONS,
    iterations: int = 8,
) -> DataFrame:
    """Train a unit-length ``vector`` per ``node``. Similar contexts produce similar vectors."""
    indexed_nodes = materialize(with_row_number(nodes, ["node"], "id"))
    if indexed_nodes.isEmpty():
        return indexed_nodes.select(
            "node", lit(None).cast("array<float>").alias("vector")
        )

    def select_ids(endpoint: str) -> DataFrame:
        return indexed_nodes.select(
            col("node").alias(endpoint), col("id").alias(f"{endpoint}_id")
        )

    # Add self-loops so that isolated nodes also get a vector.
    self_loops = indexed_nodes.select("node", "node", lit(1))
    ratings = materialize(
        edges.union(self_loops)
        .join(select_ids("src"), "src")
        .join(select_ids("dst"), "dst")
        .select("src_id", "dst_id", log1p("weight").alias("rating"))
    )
    num_blocks = max(ratings.rdd.getNumPartitions(), 2)
    model = ALS(
        userCol="src_id",
        itemCol="dst_id",
        implicitPrefs=True,
        alpha=20.0,
        rank=dimensions,
        maxIter=iterations,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(ratings)
    norm = greatest(sqrt(_dot("features", "features", dimensions)), lit(1e-30))
    unit_vector = transform(
        "features", lambda value: (value / col("length")).cast("float")
    )
    factors = model.userFactors.withColumn("length", norm).join(indexed_nodes, "id")
    return materialize(factors.select("node", unit_vector.alias("vector")))


def _random_links(vectors: DataFrame, num_links: int) -> DataFrame:
    """Link each node to its successor in several hash orderings, to help avoid local optima."""
    salt = explode(lit(list(range(num_links)))).alias("turn")
    node_hash = xxhash64("turn", "node")
    hashed_nodes = vectors.select("node", salt).withColumns(
        {"draw": node_hash, "part": shiftright(node_hash, 54)}
    )
    linked_nodes = with_neighbours_in_chunks(
        hashed_nodes, ["turn"], "part", ["draw", "node"]
    )
    return linked_nodes.select("node", "next.node").toDF("src", "dst")


def _init_neighbour_lists(
    cell_vectors: DataFrame, seed_pairs: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Set each node's ``links`` to its k closest seed pairs, scoring each unordered pair once."""
    endpoints = least("src", "dst").alias("node"), greatest("src", "dst").alias("dst")
    distance = -_dot("vector", "dst_vector", dimensions)
    forward_cols = ["node", "cell", "dst", "dst_cell"]
    reverse_cols = ["dst", "dst_cell", "node", "cell"]
    reverse_link = struct(
        *(
            col(old).alias(new)
            for old, new in zip(reverse_cols, forward_cols, strict=True)
        )
    )
    scored_links = (
        seed_pairs.filter("src != dst")
        .select(*endpoints)
        .distinct()
        .join(cell_vectors, "node")
        .join(cell_vectors.toDF("dst", "dst_vector", "dst_cell"), "dst")
        .select(*forward_cols, distance.alias("distance"))
        .select("distance", inline(array(struct(*forward_cols), reverse_link)))
    )
    closest = top_k_per_group(scored_links, ["node"], ["distance", "dst"], k)
    links = sort_array(collect_list(struct(*_LINK_FIELDS))).alias("links")
    return closest.withColumn("found", lit(0)).groupBy("node", "cell").agg(links)


def _assign_host_cells(
    neighbours: DataFrame, changed_nodes: DataFrame | None, k: int
) -> DataFrame:
    """Return the cells (``hosts``) needing each node to process ``changed_nodes`` (all if None)."""

    def explode_links(df: DataFrame) -> DataFrame:
        return df.select("node", "cell", inline("links"))

    if changed_nodes is None:
        pivots = neighbours
        outgoing = incoming = explode_links(neighbours).filter("cell != dst_cell")
    else:
        pivots = neighbours.join(changed_nodes, "node", "semi")
        outgoing = explode_links(pivots)
        incoming = lookup_join(
            explode_links(neighbours), changed_nodes.toDF("dst"), ["dst"], "semi"
        )
    closest_incoming = top_k_per_group(incoming, ["dst"], ["distance", "node"], k)
    return (
        pivots.select("node", "cell")
        .union(outgoing.select("dst", "cell"))
        .union(closest_incoming.select("node", "dst_cell"))
        .groupBy("node")
        .agg(collect_set("cell").alias("hosts"))
    )


def _find_candidate_links(
    cell_vectors: DataFrame,
    neighbours: DataFrame,
    host_cells: DataFrame,
    num_cells: int,
    k: int,
    iteration: int,
) -> DataFrame:
    """Run one local join per cell and return each node's candidate links as ``offered``."""
    summaries = neighbours.select(
        "node",
        col("links.dst").alias("listed"),
        transform("links.found", lambda found_at: found_at == iteration - 1).alias(
            "new"
        ),
        (-element_at("links.distance", -1)).alias("floor"),
    )
    pair_schema = (
        neighbours.select("node", inline("links")).drop("found").schema.simpleString()
    )
    return (
        cell_vectors.join(host_cells, "node")
        .join(summaries.join(host_cells, "node", "semi"), "node")
        .withColumn("host", explode("hosts"))
        .drop("hosts")
        .repartitionById(num_cells, "host")
        .groupBy("host")
        .applyInArrow(lambda rows: find_closer_pairs(rows, k), pair_schema)
        .withColumn("found", lit(iteration))
        .groupBy("node")
        .agg(
            F.slice(sort_array(collect_set(struct(*_LINK_FIELDS))), 1, k).alias(
                "offered"
            )
        )
    )


def _merge_neighbour_lists(
    neighbours: DataFrame, candidates: DataFrame, k: int, how: str
) -> DataFrame:
    """Merge each node's existing and candidate links, keeping the k closest."""
    # One array per field produces less shuffle data than an array of structs.
    field_arrays = neighbours.select(
        "node", "cell", *(col("links")[name].alias(name) for name in _LINK_FIELDS)
    )
    links = arrays_zip(*_LINK_FIELDS)
    merged = F.slice(sort_array(concat("offered", links)), 1, k)
    joined = field_arrays.join(candidates, "node", how)
    return joined.select("node", "cell", coalesce(merged, links).alias("links"))


def nearest_neighbours(
    vectors: DataFrame,
    initial_pairs: DataFrame,
    k: int,
    dimensions: int = DIMENSIONS,
    cell_nodes: int = CELL_NODES,
) -> DataFrame:
    """Find approximate k-nearest neighbours by cosine similarity, without comparing all pairs.

    NN-descent (Dong et al., 2011) starts from ``initial_pairs`` and random pairs. Each iteration
    compares a node's neighbours and k closest reverse neighbours pairwise, until no list changes.
    Comparisons run in that node's cell, which emits only the pairs that improve a neighbour list.
    """
    num_nodes = vectors.count()
    cell_vectors, num_cells = with_cells(
        vectors.toDF("node", "vector"), num_nodes, cell_nodes
    )
    cell_vectors = materialize(cell_vectors)
    base_snapshots = Snapshots()
    delta_snapshots = Snapshots()
    host_snapshots = Snapshots()
    candidate_snapshots = Snapshots()
    seed_pairs = initial_pairs.union(_random_links(vectors, k))
    neighbours = base = base_snapshots.advance(
        _init_neighbour_lists(cell_vectors, seed_pairs, k, dimensions)
    )
    delta = base.limit(0)
    delta_updates = 0
    changed_nodes = None
    for iteration in itertools.count(1):
        host_cells = host_snapshots.advance(
            _assign_host_cells(neighbours, changed_nodes, k)
        )
        candidates = candidate_snapshots.advance(
            _find_candidate_links(
                cell_vectors, neighbours, host_cells, num_cells, k, iteration
            )
        )
        if not (num_updates := candidates.count()):
            break
        delta_updates += num_updates
        if delta_updates < _LOW_CHANGE_RATIO * num_nodes:
            next_delta = delta.join(candidates, "node", "anti").union(
                _merge_neighbour_lists(neighbours, candidates, k, "inner")
            )
            delta = delta_snapshots.advance(next_delta.hint("rebalance"))
            neighbours = base.join(delta, "node", "anti").union(delta)
        else:
            neighbours = base = base_snapshots.advance(
                _merge_neighbour_lists(neighbours, candidates, k, "left")
            )
            delta, delta_updates = base.limit(0), 0
        endpoints = explode(array_append("offered.dst", col("node"))).alias("node")
        changed_nodes = (
            candidates.select(endpoints)
            if num_updates < _LOW_CHANGE_RATIO * num_nodes
            else None
        )
    return neighbours.select(col("node").alias("src"), posexplode("links")).select(
        "src",
        (col("pos") + 1).alias("place"),
        "col.dst",
        (-col("col.distance")).alias("similarity"),
    )


def product_vectors(events: DataFrame) -> DataFrame:
    """Return the embedding ``vector`` of every viewed product, for use in other models."""
    vectors = train_embeddings(
        viewed_nodes(events), to_undirected(browse_edges(events))
    )
    return vectors.withColumnRenamed("node", "product_id")


@keeps_only_result
def similar_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k products by embedding similarity for every viewed product."""
    edges = materialize(to_undirected(browse_edges(events)))
    vectors = train_embeddings(viewed_nodes(events), edges)
    neighbours = nearest_neighbours(vectors, edges.select("src", "dst"), k)
    return neighbours.toDF("product_id", "place", "similar_product_id", "similarity")
