"""Join-based document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

For each order, documents are exploded into n-grams, which are aggregated into a hash-partitioned
count table. The same n-grams are joined to that table partition by partition, and the counts are
shuffled back to their documents to compute and sum the word scores.

One row per n-gram would shuffle many times the corpus size. Instead, each row holds all distinct
n-grams of one document block and hash partition in compressed form. An n-gram appears once per
block regardless of its frequency, which avoids hot keys. ``Routing`` keeps these rows densely
packed as the number of partitions grows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from clickstrata.llm.tables import select_id_and_text
from clickstrata.llm.tasks import Columns, arrow_schema, map_groups, map_slices, staged
from clickstrata.llm.words import Words, run_starts
from clickstrata.session import shuffle_partitions
from clickstrata.sources.scratch import keeps_only_result

BLOCK_BYTES = 4 * 2**20
PARTITION_WORDS = 2_000_000

# Maximum number of rows a block is split into, chosen to keep hundreds of n-grams per row.
MAX_FAN_OUT = 4096

_BLOCK_SCHEMA = (
    "doc_ids array<long>, n_words long, vocabulary binary, ids binary, lengths binary"
)
_MATCHES_SCHEMA = "block long, part int, counts binary"
_NGRAMS_SCHEMA = f"{_MATCHES_SCHEMA}, keys binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
)


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that small values compress well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<i8").ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return _unpack(packed).view(np.uint64).cumsum()


def _decode_word_blocks(blocks: pa.Table | pa.RecordBatch) -> Iterator[Words]:
    for row in zip(blocks["vocabulary"], blocks["ids"], blocks["lengths"]):
        vocabulary, ids, lengths = (_unpack(value.as_py()) for value in row)
        yield Words(vocabulary.view(np.uint64), ids, lengths)


def _partition_ngrams(
    block: int, keys: np.ndarray, counts: np.ndarray, parts: int
) -> Columns:
    """Split sorted n-grams into one row per non-empty hash partition."""
    partition_ids = ((keys >> 32) * np.uint64(parts) >> 32).astype(np.int32)
    starts = run_starts(partition_ids)
    runs = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return {
        "block": [block] * len(runs),
        "part": partition_ids[starts],
        "counts": [_pack(counts[run]) for run in runs],
        "keys": [_pack_keys(keys[run]) for run in runs],
    }


def _sum_ngram_counts(ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram keys and their total counts across all rows."""
    keys = np.concatenate([_unpack_keys(packed.as_py()) for packed in ngrams["keys"]])
    counts = np.concatenate([_unpack(packed.as_py()) for packed in ngrams["counts"]])
    sort_indices = keys.argsort()
    starts = run_starts(keys[sort_indices])
    return keys[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)


def _lookup_counts(queries: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Look up each row's n-grams in the sorted ``keys`` and return their counts, or 0 if absent."""
    # Append a sentinel so that searchsorted stays in bounds for n-grams past the last key.
    keys = np.append(keys, np.uint64(2**64 - 1))
    counts = np.append(counts, 0)
    results = []
    for packed in queries["keys"]:
        query_keys = _unpack_keys(packed.as_py())
        indices = np.searchsorted(keys, query_keys)
        results.append(_pack(np.where(keys[indices] == query_keys, counts[indices], 0)))
    return queries.select(["block", "part"]).append_column(
        "counts", pa.array(results, pa.binary())
    )


def _concat_counts_in_key_order(matches: pa.Table) -> np.ndarray:
    return np.concatenate(
        list(map(_unpack, matches.sort_by("part")["counts"].to_pylist()))
    )


@dataclass(frozen=True)
class Corpus:
    """Documents tokenized once and materialized in blocks with unique ids."""

    blocks: DataFrame
    n_words: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus by lowercasing ASCII letters and tokenizing on whitespace."""

        def tokenize(batch: pa.RecordBatch) -> Columns:
            words = Words.of(pc.ascii_lower(batch["text"]))
            packed = {name: [_pack(values)] for name, values in vars(words).items()}
            return packed | {
                "doc_ids": [batch["doc_id"].to_pylist()],
                "n_words": [len(words.ids)],
            }

        blocks = map_slices(
            select_id_and_text(docs), tokenize, _BLOCK_SCHEMA, BLOCK_BYTES
        )
        blocks = staged(blocks.withColumn("block", monotonically_increasing_id()))
        return cls(blocks, blocks.agg(F.sum("n_words")).first()[0] or 0)

    def ngrams(self, order: int, parts: int) -> DataFrame:
        """Return sorted n-gram hashes (``keys``) and ``counts`` per ``block`` and hash ``part``."""

        def count_ngrams(words: Words, block: int) -> Columns:
            positions = np.arange(len(words.ids)) - words.starts()[words.owners()]
            keys, counts = np.unique(
                words.windows(order)[positions >= order - 1], return_counts=True
            )
            return _partition_ngrams(block, keys, counts, parts)

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for words, block in zip(
                    _decode_word_blocks(batch), batch["block"].to_pylist()
                ):
                    yield pa.RecordBatch.from_pydict(count_ngrams(words, block), schema)

        schema = arrow_schema(_NGRAMS_SCHEMA)
        return self.blocks.drop("doc_ids").mapInArrow(explode_blocks, _NGRAMS_SCHEMA)


def build_count_table(ngrams: DataFrame, min_count: int = 1) -> DataFrame:
    """Aggregate n-grams across blocks into sorted ``keys`` and their ``counts`` per ``part``."""

    def aggregate_partition(partition: pa.Table) -> Columns:
        keys, counts = _sum_ngram_counts(partition)
        is_frequent = counts >= min_count
        return {
            "part": partition["part"][:1],
            "keys": [_pack_keys(keys[is_frequent])],
            "counts": [_pack(counts[is_frequent])],
        }

    return map_groups(
        ngrams, ["part"], aggregate_partition, "part int, keys binary, counts binary"
    )


def _join_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Replace each n-gram's count with its count in ``count_table``, or 0 if absent."""

    def join_partition(queries: pa.Table, partition_counts: pa.Table) -> pa.Table:
        if not len(partition_counts):
            return _lookup_counts(
                queries, np.empty(0, np.uint64), np.empty(0, np.int64)
            )
        (row,) = partition_counts.to_pylist()
        return _lookup_counts(
            queries, _unpack_keys(row["keys"]), _unpack(row["counts"])
        )

    return (
        ngrams.groupBy("part")
        .cogroup(count_table.groupBy("part"))
        .applyInArrow(join_partition, _MATCHES_SCHEMA)
    )


def _merge_blocks(parts: int, pool: pa.Table) -> Columns:
    return _partition_ngrams(pool["pool"][0].as_py(), *_sum_ngram_counts(pool), parts)


@dataclass(frozen=True)
class Routing:
    """Multi-stage n-gram partitioning: ``rounds`` shuffles that each split ``fan_out`` ways.

    Splitting a block into millions of partitions at once would leave one n-gram per row. Instead,
    blocks are partitioned coarsely first, and a pool's rows for the same partition are merged into
    a new block that is split further. One round handles about 50 GB of text, and two handle 200 TB.
    """

    fan_out: int
    rounds: int

    @classmethod
    def to(cls, parts: int) -> "Routing":
        """Return a routing to at least ``parts`` partitions in as few rounds as possible."""
        rounds = max(math.ceil(math.log(parts, MAX_FAN_OUT)), 1)
        return cls(math.ceil(parts ** (1 / rounds)), rounds)

    def send(self, corpus: Corpus, order: int) -> Iterator[DataFrame]:
        """Yield the corpus n-grams after each shuffle round."""
        n_tasks = shuffle_partitions(corpus.blocks.sparkSession)
        ngrams = corpus.ngrams(order, self.fan_out)
        for round_number in range(1, self.rounds):
            pool = pmod(
                xxhash64("block"), lit(self.fan_out ** (self.rounds - round_number))
            )
            pooled = ngrams.withColumn("pool", pool).repartition(
                n_tasks, "part", "pool"
            )
            yield pooled
            merge = partial(_merge_blocks, self.fan_out ** (round_number + 1))
            ngrams = map_groups(pooled, ["part", "pool"], merge, _NGRAMS_SCHEMA)
        yield ngrams.repartition(n_tasks, "part")

    def hand_back(self, matches: DataFrame, pooled: DataFrame) -> DataFrame:
        """Map the matched counts of merged blocks back to their source blocks."""

        def distribute_counts(queries: pa.Table, pool_matches: pa.Table) -> pa.Table:
            return _lookup_counts(
                queries,
                _sum_ngram_counts(queries)[0],
                _concat_counts_in_key_order(pool_matches),
            )

        parent_partition = floor(col("part") / self.fan_out).cast("int")
        grouped_matches = matches.withColumn("origin", parent_partition).groupBy(
            "origin", "block"
        )
        return (
            pooled.groupBy("part", "pool")
            .cogroup(grouped_matches)
            .applyInArrow(distribute_counts, _MATCHES_SCHEMA)
        )


@dataclass(frozen=True)
class _Scorer:
    order: int
    backoff: float
    n_words: int
    leave_out_own: bool

    def _counts(
        self, words: Words, order: int, is_complete: np.ndarray, matches: pa.Table
    ) -> np.ndarray:
        """Return the model count of the n-gram ending at each word, or 0 if it is incomplete."""
        counts = np.zeros(len(is_complete), np.int64)
        if is_complete.any():
            keys, inverse = np.unique(
                words.windows(order)[is_complete], return_inverse=True
            )
            counts[is_complete] = _concat_counts_in_key_order(
                matches.filter(pc.field("order") == order)
            )[inverse]
            if self.leave_out_own:
                doc_ngram_ids = words.owners()[is_complete] * len(keys) + inverse
                _, inverse, in_doc_counts = np.unique(
                    doc_ngram_ids, return_inverse=True, return_counts=True
                )
                counts[is_complete] -= in_doc_counts[inverse]
        return counts

    def score(self, block: pa.Table, matches: pa.Table) -> Columns:
        """Score each word by its longest known n-gram and sum the scores per document."""
        words = next(_decode_word_blocks(block))
        doc_indices = words.owners()
        max_order = np.minimum(
            np.arange(len(doc_indices)) - words.starts()[doc_indices] + 1, self.order
        )
        context_counts = np.maximum(
            self.n_words - self.leave_out_own * words.lengths, 1
        )[doc_indices]
        rel_freqs = 1 / context_counts
        matched_order = np.zeros(len(doc_indices), int)
        for order in range(1, self.order + 1):
            counts = self._counts(words, order, max_order >= order, matches)
            seen = counts > 0
            rel_freqs[seen], matched_order[seen] = (
                counts[seen] / np.maximum(context_counts[seen], 1),
                order,
            )
            context_counts = np.roll(counts, 1)
        scores = np.log10(rel_freqs) + (max_order - matched_order) * math.log10(
            self.backoff
        )
        n_docs = len(words.lengths)
        return {
            "doc_id": block["doc_ids"][0].values,
            "n_words": words.lengths,
            "n_backed_off": np.bincount(
                doc_indices[matched_order < max_order], minlength=n_docs
            ),
            "n_unseen": np.bincount(doc_indices[matched_order == 0], minlength=n_docs),
            "log10_score": np.bincount(doc_indices, scores, minlength=n_docs).astype(
                float
            ),
        }


@keeps_only_result
def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return each row's ``log10_score``, summed over all its words, and its ``perplexity``.

    The model is built from all of ``training``. If omitted, each row is scored with leave-one-out
    counts so that it cannot inflate its own score. A word's score is the count of its longest known
    n-gram divided by the count of that n-gram's context, times ``backoff`` per dropped context word.
    An out-of-vocabulary word backs off once more and gets a count of 1. N-grams do not cross
    document boundaries and are identified by 64-bit hashes.

    Text that is null or has no words scores 0 with null perplexity. Null ids and duplicate rows are
    treated like any others, so duplicates raise each other's scores. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    leave_one_out = training is None
    corpus = Corpus.of(docs)
    training_corpus = corpus if leave_one_out else Corpus.of(training)
    min_partitions = math.ceil(
        max(corpus.n_words, training_corpus.n_words) / PARTITION_WORDS
    )
    routing = Routing.to(max(min_partitions, shuffle_partitions(docs.sparkSession)))

    def match_ngrams(ngram_order: int) -> DataFrame:
        *intermediate_rounds, ngrams = routing.send(corpus, ngram_order)
        *_, training_ngrams = (
            [ngrams] if leave_one_out else routing.send(training_corpus, ngram_order)
        )
        # A singleton n-gram occurs only in the scored document, so leave-one-out can prune it.
        joined = _join_counts(
            ngrams,
            build_count_table(training_ngrams, min_count=2 if leave_one_out else 1),
        )
        block_matches = reduce(routing.hand_back, reversed(intermediate_rounds), joined)
        return staged(block_matches).withColumn("order", lit(ngram_order))

    all_matches = reduce(DataFrame.union, map(match_ngrams, range(1, order + 1)))
    scorer = _Scorer(order, backoff, training_corpus.n_words, leave_one_out)
    schema = arrow_schema(_SCORES_SCHEMA)
    scores = (
        corpus.blocks.groupBy("block")
        .cogroup(all_matches.groupBy("block"))
        .applyInArrow(
            lambda block, counts: pa.table(scorer.score(block, counts), schema),
            _SCORES_SCHEMA,
        )
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )
