"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstrata.llm import pii, queries
from clickstrata.llm.pii_candidates import BASE_KINDS, find_strict_spans
from clickstrata.llm.pii_examples import generate_synthetic_examples
from clickstrata.llm.pii_model import Detector, fit_detector, get_default_detector
from clickstrata.llm.tables import documents
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

MASKING_CASES = {
    "😀 Mail jo.doe@example.com from 192.0.2.7.": "😀 Mail [EMAIL] from [IP].",
    "Reach jo [at] example [dot] org today": "Reach [EMAIL] today",
    "You can ring us on (212) 555-0147 after six.": "You can ring us on [PHONE] after six.",
    "Phone: 2125550147": "Phone: [PHONE]",
    "Dial +1 (212) 555-0147 192.0.2.7 now": "Dial [PHONE] [IP] now",
    "Both 4111111111111111 4012888888881881 expired": "Both [CARD] [CARD] expired",
    "Her SSN is 219-09-9999.": "Her SSN is [SSN].",
    "Pay into DE89 3704 0044 0532 0130 00 by May": "Pay into [IBAN] by May",
    "Seen from 2001:db8::8a2e:370 twice": "Seen from [IP] twice",
}
NON_PII_TEXTS = [
    "Your order 2125550147 has shipped.",
    "It opened on 2024-03-15 12:30:05 and cost 1 250 000 EUR.",
    "See ISBN 978-3-16-148410-0, version 10.0.19045.312.",
    "We met at noon. Look at example.com for more.",
    "Parcel 4111111111111112 arrived between 1998-2021.",
]
LONG_TEXTS = [
    "1" * 200_000,
    "a" * 200_000 + "@",
    "1." * 50_000,
    "+1" + " " * 200_000,
    "a@" * 50_000,
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return get_default_detector(spark)


FRAGMENTS = [
    *"a_@.+-() é",
    "a@b.c",
    "1",
    "0255",
    "256",
    "1.2.3",
    "+12345",
    "4111111111111111",
]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == find_reference_spans(text)


def test_precision_and_recall_on_held_out_examples(spark, detector):
    examples_df = generate_synthetic_examples(spark, 1500, first_seed=10**6)
    true_spans = {
        (row.doc_id, *span) for row in examples_df.collect() for span in row.spans
    }
    results = pii.find_personal_data(examples_df, detector).collect()
    strict_spans = {(row.doc_id, *span) for row in results for span in row.certain}
    detected_spans = {(row.doc_id, *span) for row in results for span in row.spans}
    model_spans = detected_spans - strict_spans
    assert strict_spans <= detected_spans and len(
        strict_spans & true_spans
    ) < 0.3 * len(true_spans)
    assert len(detected_spans & true_spans) > 0.93 * len(true_spans)
    assert len(model_spans & true_spans) > 0.95 * len(model_spans)


def test_redaction_masks_only_pii(spark, detector):
    rows = [*EDGE_CASE_ROWS, *enumerate([*MASKING_CASES, *NON_PII_TEXTS], 100)]
    docs_df = make_docs_df(spark, rows)
    redacted_df = pii.redact(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    expected = [(row[0], MASKING_CASES.get(row[1], row[1])) for row in rows]
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)


def test_detector_save_load_round_trip_preserves_redaction(spark, detector, tmp_path):
    detector.save(spark, f"{tmp_path}/detector.json")
    loaded_detector = Detector.load(spark, f"{tmp_path}/detector.json")
    examples_df = generate_synthetic_examples(spark, 200, first_seed=10**6).select(
        "text"
    )
    assert_rows_equal(
        pii.redact(examples_df, loaded_detector), pii.redact(examples_df, detector)
    )


def test_edge_case_and_long_texts_return_one_row_per_document(spark, detector):
    rows = [*EDGE_CASE_ROWS, *enumerate(LONG_TEXTS, 100)]
    results = pii.find_personal_data(make_docs_df(spark, rows), detector).collect()
    span_counts = [(row.doc_id, len(row.spans)) for row in results]
    assert_rows_equal(span_counts, [(row[0], 12_500 * (row[0] == 102)) for row in rows])


def test_findings_match_reference_on_sample_data(spark, sample_dir):
    def build_expected_row(doc):
        spans = find_reference_spans(doc.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = list(map(build_expected_row, documents(spark, sample_dir).collect()))
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.personal_data_findings(spark, sample_dir), expected)


def test_empty_input(spark, detector):
    assert pii.find_personal_data(make_docs_df(spark, []), detector).isEmpty()
    with pytest.raises(ValueError, match="too few examples"):
        fit_detector(generate_synthetic_examples(spark, 0))
