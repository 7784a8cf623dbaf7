"""Tests for Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from clickstrata.llm import language_model, queries, statements
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    make_docs_df,
    generate_text,
    split_words,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_text(n, n, vocabulary=6)) for n in range(40)),
]


def tokens(text: str | None) -> tuple:
    return tuple(word.encode().lower() for word in split_words(text))


def count_reference_ngrams(rows: list[tuple], order: int) -> Counter:
    return Counter(
        words[end - length : end]
        for words in (tokens(row[1]) for row in rows)
        for end in range(1, len(words) + 1)
        for length in range(min(order, end) + 1)
    )


def reference_log_score(text: str | None, get_count, order: int) -> float:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(get_count(()), 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score(ngram[1:])
        )

    words = tokens(text)
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    return math.fsum(math.log10(score(ngram)) for ngram in ngrams)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_scores_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = queries.backoff_scores(spark, data_dir)
    assert_matches_corpus_sql(scores, data_dir, statements.load_sql("backoff_scores"))


def test_leave_one_out_scores_do_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    monkeypatch.setattr(language_model, "PARTITION_WORDS", 1000)
    corpus_counts = count_reference_ngrams(ROWS, 4)

    def score_held_out(row: tuple) -> float:
        held_out_counts = count_reference_ngrams([row], 4)
        return reference_log_score(
            row[1], lambda ngram: corpus_counts[ngram] - held_out_counts[ngram], 4
        )

    scores = language_model.score_documents(make_docs_df(spark, ROWS), order=4)
    assert_rows_equal(
        scores.select("doc_id", "log10_score"),
        [(row[0], score_held_out(row)) for row in ROWS],
    )


@pytest.mark.parametrize("training", [ROWS[-20:], []], ids=["some", "none"])
def test_scores_documents_with_separate_training_corpus(spark, training):
    counts = count_reference_ngrams(training, 2)
    scores = language_model.score_documents(
        make_docs_df(spark, ROWS), make_docs_df(spark, training), order=2
    )
    expected = [
        (row[0], reference_log_score(row[1], counts.__getitem__, 2)) for row in ROWS
    ]
    assert_rows_equal(scores.select("doc_id", "log10_score"), expected)


@pytest.mark.parametrize(
    "training", [None, ROWS[-20:]], ids=["held out", "other corpus"]
)
def test_scores_match_reference_with_three_routing_rounds(spark, monkeypatch, training):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    monkeypatch.setattr(language_model, "PARTITION_WORDS", 1000)
    monkeypatch.setattr(language_model, "MAX_FAN_OUT", 4)
    counts = count_reference_ngrams(training or ROWS, 2)

    def make_expected_row(row: tuple) -> tuple:
        held_out_counts = count_reference_ngrams([] if training else [row], 2)
        return row[0], reference_log_score(
            row[1], lambda ngram: counts[ngram] - held_out_counts[ngram], 2
        )

    training_docs = training and make_docs_df(spark, training)
    scores = language_model.score_documents(
        make_docs_df(spark, ROWS), training_docs, order=2
    )
    assert_rows_equal(
        scores.select("doc_id", "log10_score"), map(make_expected_row, ROWS)
    )


@pytest.mark.parametrize(
    "parts, rounds", [(1, 1), (4096, 1), (4097, 2), (10**7, 2), (10**9, 3)]
)
def test_routing_fan_out_is_bounded_for_any_partition_count(parts, rounds):
    routing = language_model.Routing.to(parts)
    assert routing.rounds == rounds
    assert (
        routing.fan_out <= language_model.MAX_FAN_OUT
        and routing.fan_out**rounds >= parts
    )


def test_empty_input(spark):
    assert language_model.score_documents(make_docs_df(spark, [])).isEmpty()
