"""Document fingerprints as a homomorphic hash of the multiset of paragraphs.

Each paragraph (non-empty line) is hashed to a high-dimensional vector. A fingerprint is the
element-wise sum of these vectors modulo a power of two (Bellare and Micciancio, 1997). It is
therefore independent of paragraph order, can be updated by hashing only the edited paragraphs, and
can be summed across documents to fingerprint a collection.

A vector has two components. The 64-bit identity dimensions are uniformly random and determine
equality; they guard against accidental collisions, not adversarial ones. The 16-bit similarity
dimensions hold a signed feature hash of three-word shingles, used to estimate text similarity.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, sha2, spark_partition_id

from clickstrata.llm.tables import select_id_and_text
from clickstrata.llm.tasks import Columns, arrow_schema, map_slices
from clickstrata.llm.words import Words
from clickstrata.session import shuffle_partitions

IDENTITY_DIMS = 16
SIMILARITY_DIMS = 192
FINGERPRINT_DTYPE = np.dtype(
    [("identity", "<u8", IDENTITY_DIMS), ("wording", "<i2", SIMILARITY_DIMS)]
)

_SHINGLE_SIZE = 3
_PARAGRAPH_BATCH_SIZE = 50_000


def _count_paragraphs(text: str | None) -> Counter:
    return Counter(filter(None, (text or "").split("\n")))


def _diff_paragraph_counts(added: str | None, removed: str | None) -> Counter:
    delta = _count_paragraphs(added)
    delta.subtract(_count_paragraphs(removed))
    return delta


def _hash_paragraph(paragraph: str) -> bytes:
    return hashlib.shake_128(paragraph.encode()).digest(8 * IDENTITY_DIMS)


def _hash_multisets(multisets: Sequence[Counter]) -> np.ndarray:
    """Sum the paragraph vectors of each multiset. A negative count subtracts the paragraph."""
    sums = np.zeros(len(multisets), FINGERPRINT_DTYPE)
    entries = [
        (doc_index, paragraph, count)
        for doc_index, multiset in enumerate(multisets)
        for paragraph, count in multiset.items()
        if count
    ]
    for start in range(0, len(entries), _PARAGRAPH_BATCH_SIZE):
        doc_indices, paragraphs, counts = zip(
            *entries[start : start + _PARAGRAPH_BATCH_SIZE]
        )
        doc_indices = np.array(doc_indices)
        counts = np.array(counts)
        digests = b"".join(map(_hash_paragraph, paragraphs))
        identities = np.frombuffer(digests, "<u8").reshape(-1, IDENTITY_DIMS)
        np.add.at(
            sums["identity"],
            doc_indices,
            identities * counts.astype(np.uint64)[:, None],
        )

        words = Words.of(pa.array(paragraphs, pa.large_string()))
        shingles = words.windows(_SHINGLE_SIZE).view(np.int64)
        paragraph_indices = words.owners()
        bins = (
            doc_indices[paragraph_indices] * SIMILARITY_DIMS
            + (shingles & 0xFFFFFFFF) % SIMILARITY_DIMS
        )
        deltas = np.bincount(
            bins, np.sign(shingles) * counts[paragraph_indices], sums["wording"].size
        )
        sums["wording"] += (
            deltas.astype(np.int64).astype(np.int16).reshape(-1, SIMILARITY_DIMS)
        )
    return sums


def _add_vectors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sums = left.copy()
    for field in FINGERPRINT_DTYPE.names:
        sums[field] += right[field]
    return sums


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Dice coefficient of the word shingles. Identical fingerprints score 1."""
    left_vec = left["wording"].astype(float)
    right_vec = right["wording"].astype(float)
    dice = (
        2
        * (left_vec * right_vec).sum(1)
        / np.maximum((left_vec**2 + right_vec**2).sum(1), 1)
    )
    return np.where(left == right, 1.0, dice.clip(0, 1))


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.fill_null(bytes(FINGERPRINT_DTYPE.itemsize))
    return np.frombuffer(b"".join(filled.to_pylist()), FINGERPRINT_DTYPE, len(filled))


def _encode_fingerprints(vectors: np.ndarray) -> list[bytes]:
    return [vector.tobytes() for vector in vectors]


def _fingerprint_texts(texts: pa.Array) -> np.ndarray:
    return _hash_multisets(list(map(_count_paragraphs, texts.to_pylist())))


def _compute_edit_deltas(added: pa.Array, removed: pa.Array) -> np.ndarray:
    return _hash_multisets(
        list(map(_diff_paragraph_counts, added.to_pylist(), removed.to_pylist()))
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the binary ``fingerprint`` of the full text for each input row.

    Null or empty text has an all-zero fingerprint. Null ids and duplicate rows are preserved, and
    other columns are ignored. No shuffle is required.
    """

    def hash_texts(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _encode_fingerprints(_fingerprint_texts(batch["text"])),
        }

    return map_slices(
        select_id_and_text(docs), hash_texts, "doc_id long, fingerprint binary"
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Incrementally update each ``fingerprint`` from its ``added`` and ``removed`` paragraphs.

    Both are newline-delimited strings; the full text is not needed. A null in any of the three
    columns is treated as having no paragraphs.
    """

    def update_batch(batch: pa.RecordBatch) -> Columns:
        updated = _add_vectors(
            _decode_fingerprints(batch["fingerprint"]),
            _compute_edit_deltas(batch["added"], batch["removed"]),
        )
        return {"doc_id": batch["doc_id"], "fingerprint": _encode_fingerprints(updated)}

    inputs = edits.select("doc_id", "fingerprint", "added", "removed")
    return map_slices(inputs, update_batch, "doc_id long, fingerprint binary")


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Estimate the similarity of each ``text`` to its ``edited_text`` and to ``other_text``.

    Returns ``doc_id``, ``n_chars``, the checksum ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the similarity scores ``near_edited`` and ``near_other`` in [0, 1].
    The edited fingerprint is derived from the original by hashing only the changed paragraphs.
    Null texts are treated as empty, and two empty texts have similarity 1.
    """

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        original = _fingerprint_texts(batch["text"])
        edited = _add_vectors(
            original, _compute_edit_deltas(batch["edited_text"], batch["text"])
        )
        return {
            name: batch[name] for name in ("doc_id", "n_chars", "edited_sha256")
        } | {
            "fingerprint": _encode_fingerprints(original),
            "edited_fingerprint": _encode_fingerprints(edited),
            "near_edited": _estimate_similarity(original, edited),
            "near_other": _estimate_similarity(
                original, _fingerprint_texts(batch["other_text"])
            ),
        }

    inputs = revisions.select("doc_id", "text", "edited_text", "other_text").fillna("")
    metadata_columns = {
        "n_chars": length("text"),
        "edited_sha256": sha2("edited_text", 256),
    }
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint binary,"
        " edited_fingerprint binary, near_edited double, near_other double"
    )
    return map_slices(inputs.withColumns(metadata_columns), compare_batch, schema)


def source_fingerprints(docs: DataFrame) -> DataFrame:
    """Return one ``fingerprint`` over all paragraphs of each ``source``, including the null source.

    The result is unaffected by reordering documents or by splitting or concatenating them at line
    boundaries, so it can verify that two copies of a corpus match. Only one partial sum per source
    and slice is shuffled, and salting spreads a large source across tasks before the final merge.
    """
    schema_ddl = "source string, fingerprint binary"
    schema = arrow_schema(schema_ddl)

    def sum_by_source(sources: pa.Array, vectors: np.ndarray) -> Columns:
        encoded = sources.dictionary_encode(null_encoding="encode")
        sums = np.zeros(len(encoded.dictionary), FINGERPRINT_DTYPE)
        for field in FINGERPRINT_DTYPE.names:
            np.add.at(sums[field], encoded.indices.to_numpy(), vectors[field])
        return {"source": encoded.dictionary, "fingerprint": _encode_fingerprints(sums)}

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.RecordBatch.from_pylist([], schema)
        for batch in batches:
            combined = pa.concat_batches(
                [total, batch.select(schema.names).cast(schema)]
            )
            total = pa.record_batch(
                sum_by_source(
                    combined["source"], _decode_fingerprints(combined["fingerprint"])
                ),
                schema,
            )
        yield total

    texts = docs.select("source", "text")
    slice_sums = map_slices(
        texts,
        lambda batch: sum_by_source(batch["source"], _fingerprint_texts(batch["text"])),
        schema_ddl,
    )
    salt = spark_partition_id() % shuffle_partitions(docs.sparkSession)
    salted_sums = (
        slice_sums.withColumn("salt", salt)
        .groupBy("source", "salt")
        .applyInArrow(merge_sums, schema_ddl)
    )
    return salted_sums.groupBy("source").applyInArrow(merge_sums, schema_ddl)
