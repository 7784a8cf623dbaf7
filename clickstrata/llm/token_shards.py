"""Token ids written in training order, as binary shards with a fixed stride.

Documents are terminated with an end-of-text token and concatenated in a reproducible random order.
The stream is split into fixed-length sequences, and a keyed permutation assigns each one a slot, so
the sequences of a long document are shuffled too. Shard k holds the k-th range of slots. A trainer
reads the files sequentially and can resume from any slot with a single seek.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from clickstrata.llm import storage
from clickstrata.llm.feistel import permute
from clickstrata.llm.ordering import find_skewed_keys, random_key, with_offsets
from clickstrata.llm.tables import select_id_and_text
from clickstrata.llm.tasks import Columns, arrow_schema, map_slices, staged
from clickstrata.llm.tokenizer import Tokenizer
from clickstrata.session import shuffle_partitions
from clickstrata.sources import files
from clickstrata.sources.scratch import working_tables

MANIFEST = "manifest.json"
INDEX = "index"

_INDEX_COLUMNS = "doc_id long, start long, tokens int, slot long, position int"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. The stream's last sequence is padded with end-of-text."""

    tokenizer: str
    dtype: str
    end_of_text: int
    n_tokens: int
    sequence_length: int
    shard_sequences: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:07d}.bin"


def _build_token_stream(docs: DataFrame, tokenizer: Tokenizer, key: int) -> DataFrame:
    """Return each document's binary token ``ids``, token count ``size`` and stream ``offset``."""

    def encode(batch: pa.RecordBatch) -> Columns:
        eot_bytes = np.array(tokenizer.end_of_text, tokenizer.dtype).tobytes()
        encoded = tokenizer.encode_all(batch["text"])
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        return {
            "doc_id": batch["doc_id"],
            "key": batch["key"],
            "size": np.diff(offsets) + 1,
            "ids": [
                ids[start:end].tobytes() + eot_bytes for start, end in pairwise(offsets)
            ],
        }

    keyed = select_id_and_text(docs).withColumn("key", random_key(key))
    encoded = map_slices(keyed, encode, "doc_id long, key long, size long, ids binary")
    return with_offsets(encoded, find_skewed_keys(keyed))


def _split_at_sequence_boundaries(
    stream: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and return the chunks assigned to ``shards``."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize

    def split_docs(batch: pa.RecordBatch) -> Columns:
        offsets = batch["offset"].to_numpy()
        sizes = batch["size"].to_numpy()
        n_chunks = (offsets + sizes - 1) // seq_len - offsets // seq_len + 1
        doc_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
        seq_idx = (
            np.arange(len(doc_idx))
            + (offsets // seq_len - n_chunks.cumsum() + n_chunks)[doc_idx]
        )
        slots = permute(seq_idx, layout.n_sequences, layout.key)
        shard_ids = slots // layout.shard_sequences
        in_range = (shards.start <= shard_ids) & (shard_ids < shards.stop)
        doc_idx, rel_offsets = (
            doc_idx[in_range],
            (seq_idx * seq_len - offsets[doc_idx])[in_range],
        )
        starts = np.maximum(rel_offsets, 0)
        ends = np.minimum(rel_offsets + seq_len, sizes[doc_idx])
        ids = batch["ids"].to_pylist()
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts,
            "tokens": ends - starts,
            "slot": slots[in_range],
            "position": starts - rel_offsets,
            "shard": shard_ids[in_range],
            "ids": [
                ids[i][lo * itemsize : hi * itemsize]
                for i, lo, hi in zip(doc_idx, starts, ends)
            ],
        }

    return map_slices(
        stream.drop("key"), split_docs, f"{_INDEX_COLUMNS}, shard int, ids binary"
    )


def _write(
    chunks: DataFrame, folder: str, layout: ShardLayout, shards: range
) -> DataFrame:
    """Stream a range of shards to files from each task, and return the chunks' index rows."""
    schema = arrow_schema(_INDEX_COLUMNS)
    padding = np.full(
        layout.sequence_length, layout.end_of_text, layout.dtype
    ).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            index_rows = []
            with storage.draft(folder) as file:
                for _, slot_rows in groupby(shard_rows, itemgetter("slot")):
                    slot_chunks = list(slot_rows)
                    content = b"".join(chunk.pop("ids") for chunk in slot_chunks)
                    file.stream.write(content + padding[len(content) :])
                    index_rows += slot_chunks
                file.publish(shard_name(shard))
            yield pa.RecordBatch.from_pylist(index_rows, schema)

    shards_per_task = math.ceil(len(shards) / shuffle_partitions(chunks.sparkSession))
    partition_id = floor((col("shard") - shards.start) / shards_per_task).cast("int")
    partitioned = chunks.repartitionById(
        math.ceil(len(shards) / shards_per_task), partition_id
    )
    return staged(
        partitioned.sortWithinPartitions("slot", "position").mapInArrow(
            write, _INDEX_COLUMNS
        )
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
    passes: int = 2,
) -> DataFrame:
    """Write the shards, their index and finally the manifest to an empty folder.

    Returns the index, where each row maps ``tokens`` ids from offset ``start`` of a document to
    ``position`` in ``slot``. The shard bytes depend only on the documents and the key, not on Spark
    partitioning. Shards are written in ``passes`` to limit executor disk usage.

    Texts are never truncated. Null or empty text produces only the end-of-text token. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces a manifest
    with no shards.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("sequence_length, shard_sequences and passes must be positive")
    spark = docs.sparkSession
    folder = storage.create_empty_folder(spark, folder)
    with working_tables(spark):
        stream = _build_token_stream(docs, tokenizer, key)
        n_tokens = stream.agg(F.sum("size")).first()[0] or 0
        tokenizer_info = tokenizer.name, tokenizer.dtype.str, tokenizer.end_of_text
        layout = ShardLayout(
            *tokenizer_info, n_tokens, sequence_length, shard_sequences, key
        )
        index_parts = [spark.createDataFrame([], _INDEX_COLUMNS)]
        for i in range(passes):
            shards = range(
                layout.n_shards * i // passes, layout.n_shards * (i + 1) // passes
            )
            if shards:
                index_parts.append(
                    _write(
                        _split_at_sequence_boundaries(stream, layout, shards),
                        folder,
                        layout,
                        shards,
                    )
                )
        reduce(DataFrame.union, index_parts).write.parquet(files.join(folder, INDEX))
    files.write_text(
        spark, files.join(folder, MANIFEST), json.dumps(asdict(layout), indent=2)
    )
    return spark.read.schema(_INDEX_COLUMNS).parquet(
        files.escape_glob(files.join(folder, INDEX))
    )


def read_layout(folder: str) -> ShardLayout:
    """Read the manifest from a folder URI. A missing manifest indicates an incomplete write."""
    with storage.open_file(files.join(folder, MANIFEST)) as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``first_slot``. Trainers can use it without Spark."""
    layout = read_layout(folder)
    slots = range(first_slot, layout.n_sequences)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.shard_sequences
    ):
        with storage.open_file(files.join(folder, shard_name(shard))) as file:
            file.seek(
                max(first_slot - shard * layout.shard_sequences, 0) * layout.stride
            )
            reader = pa.BufferedInputStream(file, 2**23)
            for _ in shard_slots:
                yield np.frombuffer(
                    reader.read(layout.stride), layout.dtype, layout.sequence_length
                )
