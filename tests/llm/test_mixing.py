"""Tests for source mixing against an iterative reference implementation of budget allocation."""

from collections import Counter

import pytest

from clickstrata.llm import mixing, queries
from tests.compare import assert_rows_equal, get_formatted_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, generate_text, split_words

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, generate_text(n, 5 + 7 * n % 90), "hot" if n % 3 else "d")
        for n in range(150)
    ),
]
ROWS += [(300, "", "wordless")]


def allocate_reference_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, remaining = {}, dict(weights)
    while remaining:
        scale = (budget - sum(targets.values())) / sum(remaining.values())
        capped_sources = [
            source
            for source in remaining
            if scale * remaining[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in remaining.items()
            }
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            del remaining[source]
    return targets


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


@pytest.fixture(scope="module")
def mix(spark):
    return queries.plan_default_mix(make_docs_df(spark, ROWS))


def test_quotas_sum_to_each_source_target(mix):
    sizes = sum_by_key((source, len(split_words(text))) for _, text, source in ROWS)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = allocate_reference_budget(sizes, weights, 1.5 * sizes.total(), 2)
    quotas = mix.quotas().collect()
    assert_rows_equal(
        [(row.doc_id, row.size, row.source_size, row.target) for row in quotas],
        [
            (doc_id, len(split_words(text)), sizes[s], float(targets[s]))
            for doc_id, text, s in ROWS
        ],
    )
    sampled_words = sum_by_key((row.source, row.taken) for row in quotas)
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)
    assert all(0 <= row.taken <= 2 * row.size for row in quotas)
    truncated_counts = Counter(
        row.source for row in quotas if row.size and row.taken % row.size
    )
    assert set(truncated_counts.values()) == {1}


def test_mixed_document_word_counts_match_quotas(mix):
    mixed_docs = mix.documents()
    assert mixed_docs.columns == mix.docs.columns
    assert "Python" not in get_formatted_plan(mixed_docs)
    rows = mixed_docs.collect()
    expected_counts = sum_by_key(
        (row.doc_id, row.taken) for row in mix.quotas().collect()
    )
    assert (
        sum_by_key((row.doc_id, len(split_words(row.text))) for row in rows)
        == expected_counts
    )
    assert {row.epoch for row in rows} == {1, 2}
    assert all(
        any((text or "").startswith(row.text) for _, text, _ in ROWS) for row in rows
    )


def test_mix_does_not_depend_on_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    assert_rows_equal(
        queries.plan_default_mix(make_docs_df(session, ROWS[::-1])).quotas(),
        mix.quotas(),
    )


def test_truncates_within_duplicate_rows_and_excludes_unweighted_sources(spark):
    docs = make_docs_df(spark, [(1, "a  b\tc d", "x")] * 5 + [(2, "e f g h", "y")])
    weights = spark.createDataFrame(
        [("x", 1.0), ("gone", 5.0)], "source string, weight double"
    )
    mixed_docs = mixing.plan_mix(docs, weights, share=10 / 24).documents()
    assert_rows_equal(
        mixed_docs.select("text"), [("a  b\tc d",), ("a  b\tc d",), ("a  b",)]
    )


def test_empty_input(spark):
    empty_mix = queries.plan_default_mix(make_docs_df(spark, []))
    assert empty_mix.quotas().isEmpty() and empty_mix.documents().isEmpty()
