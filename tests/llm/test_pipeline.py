"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from clickstrata.sources.scratch import checkpoint_root, materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    make_docs_df,
    generate_text,
    make_docs_table,
    split_words,
)

# The email address is synthetic.
TEXT_WITH_EMAIL = f"{generate_text(40, 200)} Write to jo@example.com soon."
ROWS = [
    *EDGE_CASE_ROWS,
    (40, TEXT_WITH_EMAIL, None),
    (41, f"{TEXT_WITH_EMAIL} Thanks.", "a"),
    (42, generate_text(42, 80).upper(), "a"),
]


def test_each_stage_transforms_previous_stage_output(spark, tokenizer, tmp_path):
    docs_df = make_docs_df(spark, ROWS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, packed = stage_outputs
    assert all(list(rows[0].asDict()) == SCHEMA.names for rows in stage_outputs[:-1])

    assert Counter(row.doc_id for row in filtered) == Counter(
        [8, 9, -10, None, 30, 30, 30, 30, 40, 41]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [8, -10, None, 30, 30, 40]
    )
    expected_texts = [
        row.text.replace("jo@example.com", "[EMAIL]") for row in deduplicated
    ]
    assert_rows_equal(
        [(row.text, row.n_chars) for row in redacted],
        zip(expected_texts, map(len, expected_texts)),
    )

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 1
    expected_tokens = sum(len(tokenizer.encode(row.text)) + 1 for row in mixed)
    assert sum(row.tokens for row in packed) == expected_tokens
    assert len({(row.bin_id, row.cluster) for row in packed}) == len(packed)


def test_run_on_empty_input_retains_only_final_checkpoint(spark, tmp_path):
    pq.write_table(make_docs_table([]), tmp_path / "documents.parquet")
    checkpoint_dir = Path(checkpoint_root(spark))
    existing_markers = set(checkpoint_dir.glob("*/_SUCCESS"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(set(checkpoint_dir.glob("*/_SUCCESS")) - existing_markers) == 1
