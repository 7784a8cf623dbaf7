"""Tests for trigram-indexed secret scanning, checked against a full scan with every rule."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstrata.llm import queries, secret_scan
from clickstrata.llm.tables import documents
from clickstrata.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, required_trigrams
from tests.compare import assert_rows_equal, get_formatted_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df

# Synthetic test values; none of these is a valid credential.
SECRETS = {
    "assign": "😀 API_Key' : \"abcd.efgh",
    "access": "AKIA" + "TEST" * 4,
    "hex": "0123456789abcdef" * 2,
    "pem": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "Test" * 9,
    "gitlab": "glpat-" + "Test" * 5,
    "slack": "xoxb-" + "Test" * 3,
    "stripe": "sk_live_" + "Test" * 4,
    "google": "AIza" + "Tests" * 7,
    "jwt": "eyJtYWRlIHVw.eyJtYWRlIHVw.bWFkZSB1cA",
    "bearer": "Bearer abcdefghijklmnopqrstuvwx",
    "url": "postgres://user:made-up@db.example.com",
    "random": "ABCDEFGHIJKLMNOPQRSTUVWXYZghijklmnopqrst",
}
NEAR_MISSES = ["token=secret: abcdefghij", "toKen=abcdefghij", "AKIATOOSHORT", "f" * 31]
SEGMENT_BOUNDARY_TEXT = " " * (secret_scan.SEGMENT_BYTES - 2) + SECRETS["access"]

REFERENCE_RULES = [
    (
        "assign",
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]

REGEX_ATOM_STRATEGY = st.sampled_from(
    ["a", "B", "abc", "é", "[ab]", "[a-z]", "[^a]", ".", r"\d", "(?i:bca)"]
)
REGEX_STRATEGY = st.recursive(
    REGEX_ATOM_STRATEGY,
    lambda inner: st.lists(inner, min_size=2, max_size=5).map("".join)
    | st.lists(inner, min_size=2, max_size=3).map(lambda parts: f"({'|'.join(parts)})")
    | st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])).map(
        "(?:%s)%s".__mod__
    ),
    max_leaves=8,
)


def matches_query(text: str, query) -> bool:
    if isinstance(query, bytes):
        return query in text.encode(errors="surrogatepass").lower()
    return (any if isinstance(query, AnyOf) else all)(
        matches_query(text, part) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("AKIA[A-Z0-9]+", AllOf((b"aki", b"kia"))),
        ("ab[cd]", AnyOf((b"abc", b"abd"))),
        ("abc.*(def|gh+ij)", b"abc"),
        ("(abc.+|xyz)", AnyOf((b"abc", b"xyz"))),
        ("[0-9a-f]{32,}", MATCH_ALL),
        ("(abc)?d", MATCH_ALL),
    ],
)
def test_required_trigrams_for_known_patterns(pattern, query):
    assert required_trigrams(pattern) == query


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(REGEX_STRATEGY, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    match_strategy = st.from_regex(
        re.compile(pattern, re.ASCII), fullmatch=True, alphabet="abcABCé1"
    )
    assert matches_query(data.draw(match_strategy), required_trigrams(pattern))


def test_indexed_scan_matches_full_scan(spark):
    texts = [
        *SECRETS.values(),
        *NEAR_MISSES,
        SEGMENT_BOUNDARY_TEXT,
        " ".join(SECRETS.values()),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    findings_df = secret_scan.find_secrets(make_docs_df(spark, rows))
    assert "Exchange" not in get_formatted_plan(findings_df)
    results = findings_df.collect()

    def run_full_scan(text):
        return sorted(
            tuple(span) for rule in secret_scan.RULES for span in rule.find(text or "")
        )

    assert_rows_equal(
        [(row.doc_id, sorted(map(tuple, row.spans))) for row in results],
        [(row[0], run_full_scan(row[1])) for row in rows],
    )
    results_by_text = {
        texts[row.doc_id - 100]: row
        for row in results
        if 100 <= (row.doc_id or 0) < 200
    }
    assert [
        [span.kind for span in results_by_text[text].spans] for text in SECRETS.values()
    ] == [[rule.kind] for rule in secret_scan.RULES]
    assert [results_by_text[text].masked_text for text in NEAR_MISSES] == [None] * len(
        NEAR_MISSES
    )
    assert results_by_text[SECRETS["assign"]][1:] == (
        [("assign", 2, 23)],
        "😀 [ASSIGN]",
    )


def test_only_rules_without_trigrams_scan_every_document(spark):
    index_df = secret_scan.build_index(
        make_docs_df(spark, [(1, "ak"), (2, "ia"), (3, "Slovakia")])
    )
    candidates_df = secret_scan.find_candidates(
        index_df, secret_scan.BASE_RULES
    ).select("doc_id", "rules")
    assert_rows_equal(candidates_df, [(1, [2]), (2, [2]), (3, [1, 2])])


def test_findings_match_reference_on_sample_data(spark, large_sample_dir):
    def build_expected_row(doc):
        spans = sorted(
            (match.start(), rule_index, match.end(), kind)
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in re.finditer(pattern, doc.text)
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = list(
        map(build_expected_row, documents(spark, large_sample_dir).collect())
    )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secret_findings(spark, large_sample_dir), expected)


def test_empty_input(spark):
    assert secret_scan.find_secrets(make_docs_df(spark, [])).isEmpty()
