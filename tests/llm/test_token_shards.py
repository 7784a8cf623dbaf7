"""Tests that token shards round-trip to the original texts, in an order set only by the key."""

import base64
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstrata.llm import queries, token_shards
from clickstrata.llm.feistel import permute
from clickstrata.llm.tables import documents
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, generate_text

SHARD_OPTIONS = {"sequence_length": 128, "shard_sequences": 200}

# The published GPT-2 pre-tokenization regex.
REFERENCE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"    \n\t\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.7é«…の😀",
    "the",
    " the",
    "'s",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join)
)


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "run 100%"
    index_df = token_shards.write_shards(
        make_docs_df(spark, EDGE_CASE_ROWS), str(shard_dir), tokenizer, **SHARD_OPTIONS
    )
    return (
        shard_dir,
        index_df.collect(),
        np.array(list(token_shards.read_sequences(f"file:{shard_dir}"))),
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65537])
def test_permutation_is_bijective(size):
    assert np.array_equal(
        np.sort(permute(np.arange(size), size, key=3)), np.arange(size)
    )


def test_permutation_decorrelates_positions_and_is_deterministic_per_key():
    positions = np.arange(10_000)
    perm_a, perm_b = (permute(positions, 10_000, key) for key in (1, 2))
    assert (
        np.abs(
            np.corrcoef([positions, perm_a, perm_b, np.roll(perm_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert np.array_equal(permute(positions[77:99], 10_000, 1), perm_a[77:99])
    assert 0 <= permute(np.array([2**62]), 2**62 + 1, 1)[0] <= 2**62


@pytest.fixture(scope="module")
def plain_encoder(tokenizer):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.ranks.splitlines())
    }
    return tiktoken.Encoding(
        "plain",
        pat_str=REFERENCE_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY))
def test_batch_encoding_matches_reference_encoder(tokenizer, plain_encoder, texts):
    encoded = tokenizer.encode_all(pa.array(["ahead", *texts], pa.string()).slice(1))
    assert encoded.to_pylist() == [
        plain_encoder.encode_ordinary(text or "") for text in texts
    ]


def test_very_long_word_is_split_on_character_boundaries(tokenizer):
    text = "x" + "の😀" * 40_000
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_long_text_encoding_matches_per_word_encoding(tokenizer):
    text = generate_text(1, 50_000).replace("\n", " ")
    first, *rest = text.split(" ")
    word_tokens = [
        tokenizer.encode(word) for word in [first, *(f" {word}" for word in rest)]
    ]
    assert np.array_equal(tokenizer.encode(text), np.concatenate(word_tokens))
    assert (
        tokenizer.decode(tokenizer.encode(" " * 1_500_000 + "x"))
        == " " * 1_500_000 + "x"
    )


def test_shards_contain_each_document_exactly_once(written, tokenizer):
    shard_dir, _, sequences = written
    layout = token_shards.read_layout(f"file:{shard_dir}")
    token_stream = sequences[
        permute(np.arange(len(sequences)), len(sequences), layout.key)
    ].ravel()
    assert (token_stream[layout.n_tokens - 1 :] == tokenizer.end_of_text).all()
    eot_positions = np.flatnonzero(
        token_stream[: layout.n_tokens] == tokenizer.end_of_text
    )
    texts = [
        tokenizer.decode(token_ids[:-1])
        for token_ids in np.split(token_stream, eot_positions + 1)[:-1]
    ]
    assert Counter(texts) == Counter(text or "" for _, text, _ in EDGE_CASE_ROWS)
    assert {len(content) for content in read_shard_bytes(shard_dir)[:-1]} == {
        200 * layout.stride
    }


def test_index_locates_document_tokens(written, tokenizer):
    _, index_rows, sequences = written
    chunks = sorted(
        (row for row in index_rows if row.doc_id == -10), key=lambda row: row.start
    )
    token_ids = [
        sequences[row.slot, row.position : row.position + row.tokens] for row in chunks
    ]
    assert tokenizer.decode(np.concatenate(token_ids)[:-1]) == generate_text(10, 30_000)


@pytest.mark.parametrize("slot", [1, 200, 333, 10**9])
def test_reading_resumes_at_any_slot(written, slot):
    shard_dir, _, sequences = written
    resumed = list(token_shards.read_sequences(f"file:{shard_dir}", slot))
    assert np.array_equal(np.reshape(resumed, (-1, 128)), sequences[slot:])


def test_shard_bytes_are_independent_of_partitioning_and_pass_count(
    spark, written, tokenizer, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    reordered_df = make_docs_df(session, EDGE_CASE_ROWS[::-1])
    token_shards.write_shards(
        reordered_df, str(tmp_path), tokenizer, **SHARD_OPTIONS, passes=1
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    with pytest.raises(FileExistsError):
        token_shards.write_shards(
            make_docs_df(spark, EDGE_CASE_ROWS), str(tmp_path), tokenizer
        )


def test_training_shards_query_covers_all_sample_tokens(spark, sample_dir, tokenizer):
    token_counts_df = (
        queries.training_shards(spark, sample_dir).groupBy("doc_id").sum("tokens")
    )
    docs = documents(spark, sample_dir).collect()
    assert_rows_equal(
        token_counts_df,
        [(doc.doc_id, len(tokenizer.encode(doc.text)) + 1) for doc in docs],
    )


def test_empty_input(spark, tokenizer, tmp_path):
    assert token_shards.write_shards(
        make_docs_df(spark, []), str(tmp_path), tokenizer
    ).isEmpty()
    assert list(token_shards.read_sequences(f"file:{tmp_path}")) == []
