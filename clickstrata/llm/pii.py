"""PII detection and redaction in a single pass over the texts, without a shuffle.

Validated matches of the strict patterns are always reported. In addition, overlapping candidate
spans are generated and scored on format and context by gradient-boosted trees. The highest-scoring
candidates that meet the calibrated threshold for their kind are selected.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from clickstrata.llm.pii_candidates import (
    KINDS,
    find_candidates,
    find_strict_spans,
    extract_features,
)
from clickstrata.llm.pii_model import Detector
from clickstrata.llm.spans import SPANS, Span, mask
from clickstrata.llm.tables import select_id_and_text
from clickstrata.llm.tasks import Columns, map_slices, ship_package, iter_slices

_INFERENCE_BATCH_SIZE = 10_000


def _classify_candidates(
    texts: Sequence[str], detector: Detector
) -> list[list[tuple[float, Span]]]:
    """Return, per text, a (probability, span) pair for each candidate that meets its threshold."""
    accepted = [[] for _ in texts]
    candidates = (
        (index, span)
        for index, text in enumerate(texts)
        for span in find_candidates(text)
    )
    while batch := list(islice(candidates, _INFERENCE_BATCH_SIZE)):
        features = np.array(
            [extract_features(texts[index], span) for index, span in batch], float
        )
        for (index, span), probability in zip(
            batch, detector.probabilities(features).tolist()
        ):
            if probability >= detector.thresholds.get(span.kind, np.inf):
                accepted[index].append((probability, span))
    return accepted


def _select_non_overlapping_spans(
    length: int, strict_spans: list[Span], accepted: list[tuple[float, Span]]
) -> list[Span]:
    """Return the strict spans plus candidates selected greedily by descending probability.

    A candidate is skipped if strict spans fully cover it or it overlaps a selected candidate.
    """
    strict_mask = np.zeros(length, bool)
    selected_mask = np.zeros(length, bool)
    selected = list(strict_spans)
    for _, start, end in strict_spans:
        strict_mask[start:end] = True
    for _, span in sorted(
        accepted, key=lambda pair: (-pair[0], pair[1].start - pair[1].end)
    ):
        span_slice = slice(span.start, span.end)
        if not strict_mask[span_slice].all() and not selected_mask[span_slice].any():
            selected_mask[span_slice] = True
            selected.append(span)
    return sorted(
        selected, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _detect(
    texts: Sequence[str], detector: Detector
) -> Iterator[tuple[list[Span], list[Span]]]:
    for text, accepted in zip(texts, _classify_candidates(texts, detector)):
        strict_spans = find_strict_spans(text)
        yield strict_spans, (
            _select_non_overlapping_spans(len(text), strict_spans, accepted)
            if accepted
            else strict_spans
        )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id``, strict matches (``certain``) and all ``spans``, each sorted by kind and start.

    Texts are scanned in full, regardless of length. Every input row produces one output row,
    including duplicates and rows with a null id. A null or empty text has no spans. Ties between
    overlapping candidates with equal probability go to the longest. Other columns are ignored.
    """

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        strict_spans, spans = zip(*_detect(batch["text"].to_pylist(), detector))
        return {"doc_id": batch["doc_id"], "certain": strict_spans, "spans": spans}

    return map_slices(
        select_id_and_text(docs),
        detect_batch,
        f"doc_id long, certain {SPANS}, spans {SPANS}",
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace the PII ``find_personal_data`` detects in ``text`` with placeholders like ``[PHONE]``.

    All rows and all other columns are preserved, and a null text stays null.
    """
    ship_package(docs.sparkSession)

    def redact_slice(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        detections = _detect([text or "" for text in texts], detector)
        results = [
            text and mask(text, spans) for text, (_, spans) in zip(texts, detections)
        ]
        return pa.array(results, pa.string())

    @arrow_udf("string")
    def redact_udf(column: pa.Array) -> pa.Array:
        batches = iter_slices(pa.record_batch({"text": column}))
        return pa.concat_arrays([redact_slice(batch["text"]) for batch in batches])

    return docs.withColumn("text", redact_udf("text"))
