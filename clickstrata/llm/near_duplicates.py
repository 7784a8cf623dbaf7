"""Near-duplicate clustering with a multi-index Hamming join on b-bit MinHash signatures.

Every signature pair within the Hamming radius is either verified on its full shingle sets or
already known to be connected, without enumerating all pairs of a large duplicate cluster:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node that shares an index key is assigned a pivot, the best-connected node in its buckets.
   A pivot's nodes are split into bounded blocks, and each block is linked in one task together
   with the pivot. This connects most duplicates of a text at a cost linear in their number.
3. Unconnected nodes in different blocks are compared by signature if they share a pivot or a key.
   Shingle sets are compared only between blocks that have a pair within the radius.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from clickstrata.llm.hamming import MultiIndex
from clickstrata.llm.minhash import shingle_sets, signatures
from clickstrata.llm.tables import select_id_and_text
from clickstrata.llm.tasks import Columns, map_groups, map_slices, staged
from clickstrata.operators.graph import connected_components
from clickstrata.operators.joins import lookup_join
from clickstrata.session import shuffle_partitions
from clickstrata.sources.scratch import keeps_only_result

_ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
_SIGNATURE_SCHEMA = f"row {_ROW_KEY_TYPE}, n_bytes long, n_shingles long, digest binary, signature binary"

# When sizing blocks, this many bytes of text count as one additional node.
_BYTES_PER_NODE = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``min_percent``.

    ``index`` defaults to one whose radius covers that threshold. ``block_nodes`` limits the work
    per task and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    index: MultiIndex | None = None
    block_nodes: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.block_nodes) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError("sizes must be positive, and min_percent from 1 to 100")
        if self.index is None:
            object.__setattr__(self, "index", MultiIndex.covering(self.min_percent))


def _row_key() -> Column:
    """Build a key that distinguishes rows even when ids are null or duplicated.

    The key must match its stored type exactly, or joining on it would add a shuffle.
    """
    return struct("doc_id", xxhash64(coalesce("text", lit("")))).cast(_ROW_KEY_TYPE)


def _first_row() -> Column:
    """Aggregate to the row key with the smallest id, ordering nulls last."""
    return min_by("row", struct(isnull("row.doc_id"), "row"))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        minhashes = signatures(sets, similarity.index.symbols, similarity.index.dtype)
        return {
            "row": batch["row"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_shingles": list(map(len, sets)),
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "signature": [signature.tobytes() for signature in minhashes],
        }

    return map_slices(texts, hash_batch, _SIGNATURE_SCHEMA)


def _verify_and_merge_pairs(
    nodes: pa.Table, pair_mask: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Verify candidate pairs within the radius by exact Jaccard similarity and return merged labels.

    Already connected pairs are skipped. A merged component takes the label of its first row.
    """
    minhashes = nodes["signature"].combine_chunks()
    pair_mask = np.triu(
        pair_mask & similarity.index.within_radius(minhashes, minhashes), 1
    )
    labels = nodes["label"].to_numpy().copy()
    if not pair_mask.any():
        return labels
    sets = shingle_sets(nodes["text"].combine_chunks(), similarity.shingle_words)
    sizes = np.array(list(map(len, sets)))
    shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets, present = np.split(shingle_ids, sizes.cumsum()[:-1]), np.zeros(
        len(shingles), bool
    )
    for row in np.flatnonzero(pair_mask.any(1)):
        candidates = np.flatnonzero(pair_mask[row] & (labels != labels[row]))
        present[sets[row]] = True
        intersection = np.array(
            [np.count_nonzero(present[sets[other]]) for other in candidates], int
        )
        present[sets[row]] = False
        union = sizes[row] + sizes[candidates] - intersection
        matches = candidates[100 * intersection >= similarity.min_percent * union]
        if matches.size:
            merge_mask = (labels[:, None] == labels[[row, *matches]]).any(1)
            labels[merge_mask] = labels[merge_mask.argmax()]
    return labels


def _assign_blocks(buckets: DataFrame, nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each node that shares a bucket a ``pivot`` and a ``block`` within that pivot's group."""
    pivots = buckets.groupBy("node").agg(F.max("best")["node"].alias("pivot"))
    nodes_with_pivot = staged(nodes.drop("digest").join(pivots, "node"))
    weight = F.sum(col("n_bytes") + _BYTES_PER_NODE) / _BYTES_PER_NODE
    block_counts = nodes_with_pivot.groupBy("pivot").agg(
        ceil(weight / block_nodes).alias("parts")
    )
    block = xxhash64("pivot", pmod(xxhash64("node"), "parts"))
    return lookup_join(nodes_with_pivot, block_counts, ["pivot"]).select(
        "row", "node", "signature", "pivot", block.alias("block")
    )


def _link_inside_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Set each node's ``label`` to its pivot if they are connected, otherwise to a node in its block."""

    def link_block(block: pa.Table) -> Columns:
        nodes = block.sort_by([("is_pivot", "descending")])
        labels = _verify_and_merge_pairs(
            nodes, np.ones((len(nodes), len(nodes)), bool), similarity
        )
        is_member = nodes["at_home"].to_numpy()
        return dict(zip(nodes.column_names, nodes.filter(is_member))) | {
            "label": labels[is_member]
        }

    node = col("node")
    pivot_blocks = members.select(
        col("pivot").alias("node"), col("block").alias("host")
    )
    pivot_replicas = (
        members.join(pivot_blocks.distinct(), "node")
        .filter(col("host") != col("block"))
        .withColumns({"block": col("host"), "pivot": node, "at_home": lit(False)})
    )
    partitioned = (
        members.withColumn("at_home", lit(True))
        .unionByName(pivot_replicas.drop("host"))
        .withColumns({"label": node, "is_pivot": node == col("pivot")})
        .repartition(shuffle_partitions(members.sparkSession), "block")
    )
    schema = "node long, pivot long, block long, signature binary, label long"
    return map_groups(partitioned, ["block"], link_block, schema)


def _get_unresolved_entries(buckets: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return index entries covering all pairs not yet compared in a block or connected by a label.

    Nodes with the same pivot share dozens of keys. They are placed in one synthetic bucket so that
    they are compared only once, and the index buckets cover only pairs with different pivots.
    """

    def find_unresolved_keys(
        entries: DataFrame, key_col: str, group_col: str
    ) -> DataFrame:
        is_mixed = (F.min(group_col) < F.max(group_col)) & (
            F.min("label") < F.max("label")
        )
        return (
            entries.groupBy(key_col)
            .agg(is_mixed.alias("mixed"))
            .filter("mixed")
            .select(key_col)
        )

    pivot = col("pivot")
    pivot_members = lookup_join(
        labelled,
        find_unresolved_keys(labelled, "pivot", "block"),
        ["pivot"],
        "left_semi",
    )
    same_pivot = pivot_members.withColumns(
        {"key": xxhash64(pivot), "core": col("label") == pivot}
    )
    keys = find_unresolved_keys(buckets.join(labelled, "node"), "key", "pivot")
    bucket_members = lookup_join(buckets, keys, ["key"], "left_semi").join(
        labelled, "node"
    )
    cross_pivot = bucket_members.withColumn("core", pivot == col("best.node")).drop(
        "best"
    )
    return same_pivot.unionByName(cross_pivot)


def _link_across_blocks(
    block_pairs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each pair of blocks and return (``src``, ``dst``) edges between their labels."""

    def link_block_pair(nodes: pa.Table) -> Columns:
        blocks = nodes["block"].to_numpy()
        old_labels = nodes["label"].to_numpy()
        new_labels = _verify_and_merge_pairs(
            nodes, blocks[:, None] != blocks, similarity
        )
        edges = np.unique(
            [
                old_labels[old_labels != new_labels],
                new_labels[old_labels != new_labels],
            ],
            axis=1,
        )
        return {"src": edges[0], "dst": edges[1]}

    exploded_pairs = block_pairs.withColumn("block", explode(array("left", "right")))
    partitioned = exploded_pairs.join(members, "block").repartition(
        shuffle_partitions(members.sparkSession), "left", "right"
    )
    return map_groups(
        partitioned, ["left", "right"], link_block_pair, "src long, dst long"
    )


def _build_edges(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect the nodes of each near-duplicate cluster."""
    reach = F.sum("count").over(Window.partitionBy("node"))
    entries = staged(similarity.index.shared_entries(nodes).withColumn("reach", reach))
    bucket_pivots = entries.groupBy("key").agg(
        F.max(struct("reach", "node")).alias("best")
    )
    buckets = staged(lookup_join(entries.select("key", "node"), bucket_pivots, ["key"]))

    blocks = _assign_blocks(buckets, nodes, similarity.block_nodes)
    members = staged(texts.dropDuplicates(["row"]).join(blocks, "row").drop("row"))
    labelled = staged(_link_inside_blocks(members, similarity))

    unresolved = staged(_get_unresolved_entries(buckets, labelled))
    block_pairs = similarity.index.near_blocks(unresolved, similarity.block_nodes)
    labels = labelled.select("node", "label")
    cross_block_edges = _link_across_blocks(
        block_pairs, members.join(labels, "node"), similarity
    )
    return cross_block_edges.union(labels)


@keeps_only_result
def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``row`` with ``n_shingles`` and its component's canonical row as ``first``."""
    texts = select_id_and_text(docs).select(_row_key().alias("row"), "text")
    doc_signatures = staged(_compute_signatures(texts, similarity))
    node_aggs = F.max("n_bytes").alias("n_bytes"), first("signature").alias("signature")
    nodes = staged(
        doc_signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(_first_row().alias("row"), *node_aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    components = connected_components(_build_edges(nodes, texts, similarity))
    node_components = nodes.join(components, "node", "left").select(
        "digest", "row", coalesce("component", "node").alias("component")
    )
    canonical_rows = node_components.groupBy("component").agg(
        _first_row().alias("first")
    )
    canonical_by_digest = lookup_join(
        node_components, canonical_rows, ["component"]
    ).select("digest", "first")
    joined = lookup_join(doc_signatures, canonical_by_digest, ["digest"], "left")
    return joined.select("row", "n_shingles", coalesce("first", "row").alias("first"))


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its smallest id, and that document is kept. Texts are
    compared in full. Null texts and texts without words match nothing. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Different texts with the
    same id are separate documents, with ties broken by text hash. Rows with the same id and text
    get the same result. Other columns are ignored.
    """
    return _find_components(docs, similarity).select(
        "row.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("row") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one canonical row per component, preserving all columns.

    Ties between rows with the same id and text go to the row whose other columns sort first when
    cast to a string.
    """
    canonical_keys = (
        _find_components(docs, similarity)
        .filter(col("row") == col("first"))
        .select("row")
    )
    keyed_docs = docs.select(_row_key().alias("row"), struct("*").alias("doc"))
    tiebreaker = col("doc").dropFields("text").cast("string")
    deduplicated = keyed_docs.groupBy("row").agg(min_by("doc", tiebreaker).alias("doc"))
    return deduplicated.join(canonical_keys.distinct(), "row").select("doc.*")
