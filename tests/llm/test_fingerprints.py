"""Tests for the algebraic properties of fingerprints and their similarity estimates."""

from pyspark.sql.functions import length

from clickstrata.llm import fingerprints
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, generate_text

EDITS_SCHEMA = "doc_id long, fingerprint binary, added string, removed string"
REVISIONS_SCHEMA = "doc_id long, text string, edited_text string, other_text string"


def compute_fingerprints(spark, texts) -> list[bytes]:
    by_doc_id = dict(
        fingerprints.fingerprint(make_docs_df(spark, list(enumerate(texts)))).collect()
    )
    return [bytes(by_doc_id[doc_id]) for doc_id in range(len(texts))]


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a b",
        "a \nb",
        "a\n" * 2**16,
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    multisets = [
        tuple(sorted(filter(None, (text or "").split("\n")))) for text in texts
    ]
    actual = compute_fingerprints(spark, texts)
    assert len(set(actual)) == len(set(multisets)) == len(set(zip(actual, multisets)))
    assert actual[texts.index(None)] == bytes(fingerprints.FINGERPRINT_DTYPE.itemsize)


def test_every_edge_case_row_has_fingerprint(spark):
    actual = fingerprints.fingerprint(make_docs_df(spark, EDGE_CASE_ROWS)).select(
        "doc_id", length("fingerprint")
    )
    assert_rows_equal(
        actual,
        [(row[0], fingerprints.FINGERPRINT_DTYPE.itemsize) for row in EDGE_CASE_ROWS],
    )


def test_apply_edits_updates_fingerprint_without_original_text(spark):
    before, after, added = compute_fingerprints(
        spark, ["a b\nc\nc\nd", "a b\nc\ne f g h", "e f g h"]
    )
    rows = [
        (1, before, "e f g h", "c\nd"),
        (2, None, "e f g h", None),
        (None, before, None, ""),
    ]
    edits = spark.createDataFrame(rows, EDITS_SCHEMA)
    assert dict(fingerprints.apply_edits(edits).collect()) == {
        1: after,
        2: added,
        None: before,
    }


def test_similarity_reflects_text_overlap(spark):
    texts = [
        generate_text(n, 400).replace("\n", " " if n % 2 else "\n") for n in range(30)
    ]
    edited_texts = [
        text[: len(text) * 3 // 4] + generate_text(100 + n, 100)
        for n, text in enumerate(texts)
    ]
    rows = [
        *zip(range(30), texts, edited_texts, texts[1:] + texts[:1]),
        (30, None, "", "x"),
    ]
    revisions = spark.createDataFrame(rows, REVISIONS_SCHEMA)
    comparisons = sorted(fingerprints.compare_revisions(revisions).collect())
    assert [row.edited_fingerprint for row in comparisons] == compute_fingerprints(
        spark, [*edited_texts, ""]
    )
    assert all(
        0.6 < row.near_edited < 0.9 and row.near_other < 0.25
        for row in comparisons[:30]
    )
    assert (
        comparisons[30].n_chars,
        comparisons[30].near_edited,
        comparisons[30].near_other,
    ) == (0, 1, 0)


def test_source_fingerprint_matches_concatenated_text(spark):
    sources = list({source for _, _, source in EDGE_CASE_ROWS})
    source_texts = [
        "\n".join(
            text or "" for _, text, row_source in EDGE_CASE_ROWS if row_source == source
        )
        for source in sources
    ]
    actual = dict(
        fingerprints.source_fingerprints(make_docs_df(spark, EDGE_CASE_ROWS)).collect()
    )
    assert actual == dict(zip(sources, compute_fingerprints(spark, source_texts)))


def test_empty_input(spark):
    assert fingerprints.fingerprint(make_docs_df(spark, [])).isEmpty()
    assert fingerprints.source_fingerprints(make_docs_df(spark, [])).isEmpty()
