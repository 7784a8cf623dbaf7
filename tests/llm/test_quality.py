"""Tests for the quality rule ledger, filtering policies and rule ablations."""

import pytest

from clickstrata.llm import quality, queries, statements
from tests.compare import assert_rows_equal, get_formatted_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    make_docs_df,
    generate_text,
)

PASSING_TEXT = generate_text(1, 120)
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(1, 12)] * 6),
    "many_symbols": PASSING_TEXT.replace(" ", "# "),
    "few_letters": PASSING_TEXT.replace(" ", " ---- ", 40),
    "odd_word_length": PASSING_TEXT.replace(" ", "abcdefghij "),
    "shouting": PASSING_TEXT.upper(),
    "placeholder_text": f"Lorem Ipsum {PASSING_TEXT}",
    "broken_encoding": PASSING_TEXT.replace("w", "�", 20),
    "too_long": generate_text(1, 100_001),
    "repeated_lines": PASSING_TEXT + "\nHome." * 8,
    "many_digits": PASSING_TEXT.replace(" ", "123 "),
    "mostly_bullets": "- " + PASSING_TEXT.replace("\n", "\n- "),
    "trailing_off": PASSING_TEXT.replace(".", "..."),
    "unfinished_lines": PASSING_TEXT.replace(".", ""),
    "abusive": f"Stupid idiots, {PASSING_TEXT}",
    "any_insult": f"Idiots, {PASSING_TEXT}",
}
TWO_MINOR_FAILURES_TEXT = FAILING_TEXT_BY_RULE["abusive"].replace(".", "")
ROWS = list(
    enumerate([*FAILING_TEXT_BY_RULE.values(), PASSING_TEXT, TWO_MINOR_FAILURES_TEXT])
)
EXPECTED_FAILED_RULES = [
    names.replace("abusive", "abusive,any_insult")
    for names in [*FAILING_TEXT_BY_RULE, "", "unfinished_lines,abusive"]
]


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.build_ledger(make_docs_df(spark, ROWS)).cache()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_verdicts_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_corpus_sql(
        verdicts_df, data_dir, statements.load_sql("quality_verdicts")
    )


def test_each_rule_sets_its_own_bit(ledger):
    assert list(FAILING_TEXT_BY_RULE) == list(quality.RULES)
    failed_rules_df = ledger.select("doc_id", quality.rule_names(ledger.failed_bits))
    assert_rows_equal(failed_rules_df, enumerate(EXPECTED_FAILED_RULES))


def test_mark_failures_backfills_new_rules(ledger):
    stale_ledger_df = ledger.withColumn(
        "failed_bits", ledger.failed_bits % quality.RULE_BITS["any_insult"]
    )
    assert_rows_equal(quality.mark_failures(stale_ledger_df), ledger)


def test_policy_comparison_needs_only_bitmask_and_word_count(ledger):
    comparison_df = quality.compare_policies(ledger.select("failed_bits", "n_words"))
    counts_df = comparison_df.select(
        "policy_version", "kept_docs", "gained_docs", "lost_docs"
    )
    assert_rows_equal(
        counts_df, [(1, 16, 7, 0), (2, 9, 0, 0), (3, 2, 0, 7), (4, 7, 0, 2)]
    )


def test_ablations_match_filtering_with_each_rule_disabled(ledger):
    policy = quality.STANDARD
    failures = [
        set(names.split(",")) & {*policy.fatal, *policy.minor}
        for names in EXPECTED_FAILED_RULES
    ]

    def count_passing_docs(disabled_rules: set) -> int:
        remaining_failures = [failed - disabled_rules for failed in failures]
        return sum(
            not failed & {*policy.fatal} and len(failed) <= 1
            for failed in remaining_failures
        )

    expected = [
        (
            rule,
            sum(rule in names for names in EXPECTED_FAILED_RULES),
            count_passing_docs({rule}) - count_passing_docs(set()),
        )
        for rule in quality.RULES
    ]
    assert_rows_equal(
        quality.ablations(ledger).select("rule", "failed_docs", "rescued_docs"),
        expected,
    )


def test_filter_on_edge_cases_preserves_columns_and_computes_metrics_once(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS).repartition(2)
    filtered_df = quality.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"), [(8,), (9,), (-10,), (None,), *[(30,)] * 4]
    )
    plan = get_formatted_plan(filtered_df)
    assert plan.count("xxhash64") == 1 and "Python" not in plan


def test_empty_input(spark):
    assert quality.ablations(quality.build_ledger(make_docs_df(spark, []))).isEmpty()
