"""Tests for near-duplicate detection and the Hamming join against brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from clickstrata.llm import minhash, queries, statements
from clickstrata.llm.hamming import MultiIndex
from clickstrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    make_docs_df,
    generate_text,
    split_words,
)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def shingles(text: str) -> set:
    words = split_words(text)
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_corpus_sql(
        clusters, data_dir, statements.load_sql("near_duplicate_groups")
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    rng = random.Random(0)
    texts = [
        text
        for n in range(300)
        for text in (
            generate_text(n, 200),
            apply_random_edits(generate_text(n, 200), 5, rng),
        )
    ]
    signatures = minhash.signatures(
        minhash.shingle_sets(pa.array(texts), 5), 144, np.dtype("<u2")
    )
    shingle_sets = list(map(shingles, texts))
    exact_jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    errors = (signatures[::2] == signatures[1::2]).mean(1) - exact_jaccard
    assert abs(errors.mean()) < 0.01 and errors.std() < 1.15 * np.sqrt(0.8 * 0.2 / 144)


@pytest.mark.parametrize("percent", [10, 50, 60, 70, 80, 100])
def test_hamming_radius_adapts_to_similarity_threshold(percent):
    index = SimilarityConfig(min_percent=percent).index
    n_exclusive = 100 - percent
    unions = np.random.default_rng(percent).integers(0, 2**63, (50, 200), np.uint64)
    left, right = (
        pa.array(
            [
                row.tobytes()
                for row in minhash.signatures(shingle_sets, index.symbols, index.dtype)
            ]
        )
        for shingle_sets in (unions[:, n_exclusive:], unions[:, : 200 - n_exclusive])
    )
    assert index.within_radius(left, right).diagonal().all()
    assert (index.keys(left) == index.keys(right)).any(1).all()
    assert (index == MultiIndex()) == (percent >= 80)


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 1, 16), MultiIndex(2, 5, 2, 8)], ids=str
)
def test_hamming_join_finds_exactly_the_pairs_within_the_radius(spark, index):
    symbols = (
        np.random.default_rng(1).integers(0, 3, (90, index.symbols)).astype(index.dtype)
    )
    rows = [(node, signature.tobytes()) for node, signature in enumerate(symbols)]
    nodes = spark.createDataFrame(rows, "node long, signature binary")
    is_core = col("node") < 30
    node_cols = {
        "block": col("node"),
        "label": when(is_core, 0).otherwise(nodes.node),
        "core": is_core,
    }
    entries = nodes.withColumns(node_cols).join(index.shared_entries(nodes), "node")
    expected = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if b >= 30 and (symbols[a] != symbols[b]).sum() <= index.radius
    ]
    assert len(expected) > 100
    assert_rows_equal(index.near_blocks(entries, tile_signatures=2), expected)


def test_clusters_larger_than_block_size_stay_connected(spark):
    rng = random.Random(2)
    base_text = generate_text(1, 150)
    edit_chain = [generate_text(2, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [
        apply_random_edits(base_text, rng.randrange(8), rng) for _ in range(200)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + n, 12)}" for n in range(60)
    ]
    texts = [*edit_chain, *variants, *shared_prefix_texts]
    rng.shuffle(texts)
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    actual = near_duplicates(
        make_docs_df(spark, list(enumerate(texts))), SimilarityConfig(block_nodes=16)
    )
    assert_rows_equal(
        actual,
        [
            (n, len(shingle_sets[n]), label, n == label)
            for n, label in enumerate(labels)
        ],
    )


def test_keeps_one_row_per_cluster(spark):
    docs = make_docs_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, generate_text(8, 120)),
            (30, generate_text(30, 60), "a"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    duplicates = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] in (6, 9) or row[1] == generate_text(30, 60)
    ]
    expected = [
        *(row for row in EDGE_CASE_ROWS if row not in duplicates),
        (30, generate_text(30, 60), "a"),
    ]
    assert_rows_equal(deduplicated.select("doc_id", "text", "source"), expected)


def test_empty_input(spark):
    assert near_duplicates(make_docs_df(spark, [])).isEmpty()
