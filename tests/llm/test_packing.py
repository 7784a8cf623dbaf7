"""Tests for best-fit sequence packing, checked against a brute-force search over all bins."""

import math
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from clickstrata.llm import packing
from clickstrata.llm.packing import PackingConstraints
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df

ITEMS_SCHEMA = "doc_id long, source string, cluster long, size long"
STRICT_CONSTRAINTS = PackingConstraints(
    capacity=20, max_sources=2, apart=[("a", "b"), (None, None)]
)


def satisfies_constraints(chunks: list[tuple], constraints: PackingConstraints) -> bool:
    source_counts = Counter(source for _, source, _ in chunks)
    clusters = [cluster for _, _, cluster in chunks if cluster is not None]
    return (
        sum(size for size, _, _ in chunks) <= constraints.capacity
        and len(source_counts) <= constraints.max_sources
        and len(set(clusters)) == len(clusters)
        and not any(Counter(pair) <= source_counts for pair in constraints.apart)
    )


def get_validated_bins(rows, constraints: PackingConstraints) -> list[list]:
    bins = defaultdict(list)
    for row in sorted((row for row in rows if row.tokens), key=lambda row: row.offset):
        assert row.offset == sum(size for size, _, _ in bins[row.bin_id])
        bins[row.bin_id].append((row.tokens, row.source, row.cluster))
    assert all(satisfies_constraints(chunks, constraints) for chunks in bins.values())
    return list(bins.values())


NAME_STRATEGY = st.sampled_from([*"abcde", None])
PIECE_STRATEGY = st.tuples(st.integers(1, 20), NAME_STRATEGY, NAME_STRATEGY)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(PIECE_STRATEGY, min_size=1, max_size=40))
def test_best_fit_assigns_each_chunk_to_fullest_feasible_bin(chunks):
    bins, expected = [], []
    for chunk in chunks:
        feasible_bins = [
            n
            for n, contents in enumerate(bins)
            if satisfies_constraints([*contents, chunk], STRICT_CONSTRAINTS)
        ]
        bin_loads = [sum(size for size, _, _ in contents) for contents in [*bins, []]]
        bin_id = max(feasible_bins, key=bin_loads.__getitem__, default=len(bins))
        expected.append((bin_id, bin_loads[bin_id]))
        bins[bin_id : bin_id + 1] = [[*[*bins, []][bin_id], chunk]]
    assert list(packing.best_fit(*zip(*chunks), STRICT_CONSTRAINTS)) == expected


def test_packs_every_token_of_edge_case_documents_once(spark, tokenizer):
    rows = packing.pack(
        packing.measure(make_docs_df(spark, EDGE_CASE_ROWS), tokenizer)
    ).collect()
    get_validated_bins(rows, PackingConstraints())
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        doc_key = row.doc_id, row.cluster, row["copy"]
        assert row.start == end_offsets[doc_key] and (row.bin_id is None) == (
            row.tokens == 0
        )
        end_offsets[doc_key] += row.tokens
    expected_sizes = [
        (doc_id, len(tokenizer.encode(text)) + 1 if text else 0)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        [(doc_key[0], end) for doc_key, end in end_offsets.items()], expected_sizes
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rows = [
        (n, "hot" if n % 3 else f"s{n % 7}", n // 2, 1 + n * 7919 % 3000)
        for n in range(4000)
    ]
    items_df = spark.createDataFrame(rows, ITEMS_SCHEMA)
    packed_rows = packing.pack(items_df, shard_pieces=1500).collect()
    min_bins = math.ceil(sum(row[3] for row in rows) / 2048)
    assert len(get_validated_bins(packed_rows, PackingConstraints())) <= 1.01 * min_bins
    assert_rows_equal(
        packing.pack(items_df.repartition(5), shard_pieces=1500), packed_rows
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    items_df = spark.createDataFrame(
        [(7, "a", 1, 5)] * 3000 + [(8, "a", None, None)], ITEMS_SCHEMA
    )
    rows = packing.pack(items_df, shard_pieces=300).collect()
    assert (
        len(get_validated_bins(rows, PackingConstraints())) == 3000
        and len(rows) == 3001
    )
    assert max(Counter(row.bin_id >> 32 for row in rows if row.tokens).values()) < 400


def test_empty_input(spark, tokenizer):
    assert packing.pack(packing.measure(make_docs_df(spark, []), tokenizer)).isEmpty()
