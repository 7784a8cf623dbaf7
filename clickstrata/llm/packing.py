"""Best-fit packing of documents into training sequences, subject to conflict constraints.

A document is split only if it exceeds the sequence length (Ding et al., 2024). The pieces are
hash-partitioned into fixed-size shards, which evenly distributes even the largest source or
duplicate cluster. Each shard is then packed independently, longest piece first.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickstrata.llm.tasks import Columns, map_groups, map_slices, staged
from clickstrata.llm.tokenizer import Tokenizer
from clickstrata.session import shuffle_partitions

PIECES_PER_SHARD = 4096

_CHUNK_SIZE = 2**16
_PIECE_SCHEMA = (
    "doc_id long, copy long, source string, cluster long, start long, tokens long"
)


@dataclass(frozen=True)
class PackingConstraints:
    """Per-sequence limits. Documents from the same duplicate cluster never share a sequence.

    ``apart`` lists source pairs that must not share a sequence; a source may be paired with itself.
    """

    capacity: int = 2048
    max_sources: int | None = 4
    apart: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or (self.max_sources is not None and self.max_sources < 1):
            raise ValueError("a sequence must have room for a token and a source")


@dataclass(slots=True)
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


def best_fit(
    sizes: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    constraints: PackingConstraints,
) -> Iterator[tuple[int, int]]:
    """Assign each piece, in order, to the fullest eligible bin and yield its bin number and offset.

    Open bins are sorted by remaining capacity. The search starts at the first bin that fits the
    piece and scans forward, skipping bins whose bitmasks show a conflict.
    """
    source_bits = {
        source: 1 << bit for bit, source in enumerate(dict.fromkeys(sources))
    }
    repeated_clusters = [
        name
        for name, count in Counter(clusters).items()
        if count > 1 and name is not None
    ]
    cluster_bits = {cluster: 1 << bit for bit, cluster in enumerate(repeated_clusters)}
    conflict_masks: defaultdict = defaultdict(int)
    for left, right in constraints.apart:
        conflict_masks[left] |= source_bits.get(right, 0)
        conflict_masks[right] |= source_bits.get(left, 0)
    max_sources = constraints.max_sources or len(source_bits)

    open_bins: list[_Bin] = []
    n_bins = 0
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit = source_bits[source]
        conflict_mask = conflict_masks[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        for index in range(
            bisect_left(open_bins, size, key=attrgetter("room")), len(open_bins)
        ):
            target_bin = open_bins[index]
            conflict = (
                target_bin.clusters & cluster_bit or target_bin.sources & conflict_mask
            )
            if (
                not conflict
                and (target_bin.sources | source_bit).bit_count() <= max_sources
            ):
                del open_bins[index]
                break
        else:
            target_bin = _Bin(n_bins, constraints.capacity)
            n_bins += 1
        yield target_bin.number, constraints.capacity - target_bin.room
        target_bin.room -= size
        target_bin.sources |= source_bit
        target_bin.clusters |= cluster_bit
        if target_bin.room:
            insort(open_bins, target_bin, key=attrgetter("room", "number"))


def measure(
    docs: DataFrame, tokenizer: Tokenizer, cluster: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``cluster`` and the ``size`` in tokens of each document.

    Identical texts form a cluster unless an integer column, such as a near-duplicate component id,
    is given. The size includes an end-of-document token, but a null or empty text has size 0.
    """

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        counts = tokenizer.encode_all(batch["text"]).value_lengths().to_numpy()
        sizes = counts + (counts > 0)
        return {name: batch[name] for name in ("doc_id", "source", "cluster")} | {
            "size": sizes
        }

    cluster = xxhash64("text") if cluster is None else cluster
    df = docs.select("doc_id", "source", cluster.alias("cluster"), "text")
    return map_slices(
        df, count_tokens, "doc_id long, source string, cluster long, size long"
    )


def _explode_chunks(df: DataFrame, count: Column) -> DataFrame:
    """Explode each row into one row per chunk, starting at index ``first``, to bound array sizes."""
    return df.withColumn(
        "first", explode(sequence(lit(0), count - 1, lit(_CHUNK_SIZE)))
    )


def _explode_chunk_indices(
    chunks: DataFrame, index_col: str, count: Column
) -> DataFrame:
    """Explode each chunk into one row for each of its indices below ``count``."""
    chunk_start = col("first")
    indices = sequence(chunk_start, least(chunk_start + _CHUNK_SIZE, count) - 1)
    return chunks.withColumn(index_col, explode(indices)).drop("first")


def pack(
    items: DataFrame,
    constraints: PackingConstraints = PackingConstraints(),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack the output of ``measure`` into sequences and return one row per document piece.

    A piece covers ``tokens`` tokens from ``start`` in its document and is placed at ``offset`` in
    sequence ``bin_id``. Duplicate rows get a zero-based ``copy`` index. An item with a null or zero
    size produces one row with no sequence. A null source counts as a distinct source, a null
    cluster never conflicts, and a null id is packed like any other. Ties are broken by id, so the
    result is independent of input partitioning. Other columns are ignored.
    """
    size = col("size")
    capacity = constraints.capacity
    key_cols = ["doc_id", "source", "cluster", "size"]
    normalized = items.select(
        *key_cols[:3], greatest(size.cast("long"), lit(0)).alias("size")
    )
    item_counts = staged(normalized.groupBy(*key_cols).count())
    n_pieces = greatest(ceil(size / capacity), lit(1))
    total_pieces = item_counts.agg(F.sum(n_pieces * col("count"))).first()[0] or 1
    n_shards = lit(math.ceil(total_pieces / shard_pieces))
    start = col("piece") * capacity
    # Repartition the chunks so that one task does not explode all copies of a heavily duplicated row.
    n_partitions = shuffle_partitions(items.sparkSession)
    chunks = _explode_chunks(item_counts, col("count")).repartition(
        n_partitions, *key_cols, "first"
    )
    copies = _explode_chunk_indices(chunks, "copy", col("count"))
    pieces = _explode_chunk_indices(
        _explode_chunks(copies, n_pieces), "piece", n_pieces
    ).withColumns(
        {
            "start": start,
            "tokens": least(size - start, lit(capacity)),
            "shard": pmod(xxhash64(*key_cols, "copy", "piece"), n_shards),
        }
    )
    tiebreak_cols = ["doc_id", "copy", "source", "cluster", "start"]

    def pack_shard(shard: pa.Table) -> Columns:
        rows = shard.sort_by(
            [("tokens", "descending"), *((name, "ascending") for name in tiebreak_cols)]
        )
        non_empty = rows.slice(
            0, sum(tokens > 0 for tokens in rows["tokens"].to_pylist())
        )
        columns = (
            non_empty[name].to_pylist() for name in ("tokens", "source", "cluster")
        )
        assignments = list(best_fit(*columns, constraints))
        base_bin_id = shard["shard"][0].as_py() << 32
        null_padding = [None] * (len(rows) - len(assignments))
        return {name: rows[name] for name in [*tiebreak_cols, "tokens"]} | {
            "bin_id": [base_bin_id + bin_number for bin_number, _ in assignments]
            + null_padding,
            "offset": [offset for _, offset in assignments] + null_padding,
        }

    return map_groups(
        pieces, ["shard"], pack_shard, f"{_PIECE_SCHEMA}, bin_id long, offset long"
    )
