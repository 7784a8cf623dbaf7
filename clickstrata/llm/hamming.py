"""A multi-index Hamming join on signatures (after Norouzi, Punjani and Fleet, 2012).

If two signatures differ in at most ``chunks * (errors + 1) - 1`` symbols, then by the pigeonhole
principle one of their chunks differs in at most ``errors``. Each chunk is indexed once for every
way of omitting ``errors`` symbols. Every pair within the radius therefore shares an index key, and
only signatures that share a key are compared.
"""

import math
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickstrata.llm.tasks import Columns, map_slices, staged
from clickstrata.llm.words import mix64
from clickstrata.operators.joins import lookup_join

TILE_SIGNATURES = 512

# Maximum probability that a pair at the similarity threshold falls outside the radius.
MAX_FALSE_NEGATIVE_RATE = 2e-4

# Number of signatures compared against a full tile in one vectorized step.
_STRIP_SIZE = 16


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout and index parameters.

    The defaults give 144 symbols and a radius of 47. The false negative rate is about 1 in 8,000
    for sets with 80% similarity, and below 1 in 10 million at 85%.
    """

    chunks: int = 24
    chunk_symbols: int = 6
    errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if self.bits not in (8, 16, 32):
            raise ValueError("a symbol has 8, 16 or 32 bits")
        if self.chunks < 1 or not 0 <= self.errors < self.chunk_symbols:
            raise ValueError(
                "there must be a chunk, and it needs more symbols than errors"
            )

    @classmethod
    def covering(cls, similarity_pct: int) -> "MultiIndex":
        """Return an index for the similarity threshold, using shorter or more chunks as needed."""
        chunk_symbols = min(
            max(120 // max(100 - similarity_pct, 1), 2), cls.chunk_symbols
        )
        candidates = (cls(chunks, chunk_symbols) for chunks in count(cls.chunks))
        return next(
            index
            for index in candidates
            if index.miss_chance(similarity_pct) <= MAX_FALSE_NEGATIVE_RATE
        )

    def miss_chance(self, similarity_pct: int) -> float:
        """Return the probability that a pair with the given similarity falls outside the radius."""
        p_match, n = similarity_pct / 100, self.symbols
        missed_distances = range(self.radius + 1, n + 1)
        return sum(
            math.comb(n, k) * (1 - p_match) ** k * p_match ** (n - k)
            for k in missed_distances
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.bits // 8}")

    def _symbols_of(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), self.dtype).reshape(
            -1, self.symbols
        )

    def keys(self, signatures: pa.Array) -> np.ndarray:
        """Return one row per signature, with a key per chunk and combination of omitted symbols."""
        positions = np.arange(1, self.symbols + 1, dtype=np.uint64) << 32
        hashes = mix64(positions | self._symbols_of(signatures))
        hashes = hashes.reshape(len(signatures), self.chunks, self.chunk_symbols)
        subsets = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.errors
        )
        return np.hstack([hashes[:, :, subset].sum(2) for subset in subsets]).view(
            np.int64
        )

    def _entries(self, nodes: pa.RecordBatch) -> Columns:
        keys = self.keys(nodes["signature"])
        sort_indices = keys.argsort(None)
        node_ids = nodes["node"].to_numpy()[sort_indices // keys.shape[1]]
        keys = keys.ravel()[sort_indices]
        is_duplicate = np.append(False, keys[1:] == keys[:-1])
        return {
            "key": keys,
            "node": node_ids,
            "salt": pa.array(node_ids, mask=~is_duplicate),
            "shared": is_duplicate | np.roll(is_duplicate, -1),
        }

    def shared_entries(self, nodes: DataFrame) -> DataFrame:
        """Return a row per ``node`` and shared ``key``, with the ``count`` of nodes for that key.

        Nearly all keys are unique and are filtered out in one shuffle. A key duplicated within a
        slice is already known to be shared, so all but one entry are salted to avoid hot keys.
        """
        schema = "key long, node long, salt long, shared boolean"
        entries = map_slices(nodes.select("node", "signature"), self._entries, schema)
        has_collision = F.count("*").over(Window.partitionBy("key", "salt")) > 1
        shared = entries.withColumn("shared", col("shared") | has_collision).filter(
            "shared"
        )
        shared = staged(shared.select("key", "node"))
        return lookup_join(shared, shared.groupBy("key").count(), ["key"])

    def within_radius(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a left-by-right mask of the pairs within the radius. Input sizes must be bounded."""
        rows = self._symbols_of(left)
        columns = self._symbols_of(right)
        mismatches = (
            rows[start : start + _STRIP_SIZE, None] != columns
            for start in range(0, len(rows), _STRIP_SIZE)
        )
        return np.concatenate(
            [mask.sum(2, dtype=np.uint16) <= self.radius for mask in mismatches]
        )

    def near_blocks(
        self, entries: DataFrame, tile_signatures: int = TILE_SIGNATURES
    ) -> DataFrame:
        """Return the block pairs ``left`` < ``right`` that have a signature pair within the radius.

        Entries have ``key``, ``node``, ``signature``, ``block``, ``label`` and ``core``. Pairs with
        the same label are already connected and are skipped. Core entries of a key are not compared
        with each other, so the cost is roughly linear for a bucket that is almost entirely core.
        Buckets are split into tiles, which are compared pairwise.
        """
        is_core = col("core")
        tile = col("tile")
        members = col("members")
        tile_counts = entries.groupBy("key").agg(
            ceil(count_if(~is_core) / tile_signatures).alias("outer_tiles"),
            ceil(count_if(is_core) / tile_signatures).alias("core_tiles"),
        )
        outer_tiles = col("outer_tiles")
        node_hash = xxhash64("node")
        core_tile = when(is_core, outer_tiles + pmod(node_hash, "core_tiles"))
        tiles = (
            lookup_join(entries, tile_counts, ["key"])
            .withColumn("tile", core_tile.otherwise(pmod(node_hash, outer_tiles)))
            .repartition("key", "tile")
            .groupBy("key", "tile", "outer_tiles", "core_tiles")
            .agg(collect_list(struct("block", "label", "signature")).alias("members"))
        )
        right_tile_ids = sequence(tile, outer_tiles + col("core_tiles") - 1)
        left_tile_ids = sequence(lit(0), least(tile, outer_tiles - 1))
        left_tiles = tiles.filter(tile < outer_tiles).select(
            "key", tile.alias("host"), explode(right_tile_ids).alias("guest"), members
        )
        right_tiles = tiles.filter(outer_tiles > 0).select(
            "key",
            explode(left_tile_ids).alias("host"),
            tile.alias("guest"),
            members.alias("others"),
        )
        tile_pairs = left_tiles.join(right_tiles, ["key", "host", "guest"]).select(
            "members", "others"
        )
        return staged(
            map_slices(tile_pairs, self._meet, "left long, right long").distinct()
        )

    def _meet(self, tile_pairs: pa.RecordBatch) -> Columns:
        pairs = set()
        for left_tile, right_tile in zip(tile_pairs["members"], tile_pairs["others"]):
            left_blocks, left_labels, left_signatures = left_tile.values.flatten()
            right_blocks, right_labels, right_signatures = right_tile.values.flatten()
            labels_differ = left_labels.to_numpy()[:, None] != right_labels.to_numpy()
            in_radius = self.within_radius(left_signatures, right_signatures)
            rows, columns = np.nonzero(in_radius & labels_differ)
            left_ids = left_blocks.to_numpy()[rows]
            right_ids = right_blocks.to_numpy()[columns]
            pairs.update(
                zip(
                    np.minimum(left_ids, right_ids).tolist(),
                    np.maximum(left_ids, right_ids).tolist(),
                )
            )
        cross_block_pairs = [(left, right) for left, right in pairs if left != right]
        return {
            "left": [left for left, _ in cross_block_pairs],
            "right": [right for _, right in cross_block_pairs],
        }
