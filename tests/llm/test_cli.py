"""End-to-end CLI tests in which commands read the output of earlier commands."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from clickstrata.llm import token_shards
from clickstrata.llm.cli import main
from tests.llm.corpus import generate_text, make_docs_table, split_words

# The password is a dummy value.
ROWS = [
    (1, f"{generate_text(1, 99)} password=opensesame", "a"),
    (2, generate_text(2, 100), "b"),
    (3, None, None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the directory containing the test documents."""
    pq.write_table(make_docs_table(ROWS), tmp_path / "docs")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def read_column(path, column: str) -> list:
    return pq.read_table(path)[column].to_pylist()


def test_ablations_from_stored_ledger_match_filter(run, tmp_path):
    run("ledger @docs @ledger")
    run("ablations @ledger @costs --policy 1")
    run("filter @docs @good --policy 1")
    assert sorted(read_column(tmp_path / "good", "doc_id")) == [1, 2]
    assert read_column(tmp_path / "costs", "rescued_docs") == [1]
    with pytest.raises(AnalysisException, match="already exists"):
        run("filter @docs @good")


def test_scans_stored_index_for_secrets(run, tmp_path):
    run("index @docs @index")
    run("secrets @index @found --indexed")
    assert set(read_column(tmp_path / "found", "masked_text")) == {
        f"{generate_text(1, 99)} [ASSIGN]",
        None,
    }


def test_packs_and_shards_mixed_documents(run, tmp_path):
    (tmp_path / "weights.csv").write_text("source,weight\na,3\nb,1\n")
    run("mix @docs @mix @weights.csv")
    run("pack @mix @packed --length 64")
    run("shard @mix @shards --length 64")
    assert sorted(
        len(split_words(text)) for text in read_column(tmp_path / "mix", "text")
    ) == [50, 50, 100]
    layout = token_shards.read_layout(f"file:{tmp_path}/shards")
    assert sum(read_column(tmp_path / "packed", "tokens")) == layout.n_tokens


def test_audit_reports_missing_replica(run, tmp_path):
    page = {"page_id": [1], "url": ["https://example.org/"], "html": ["<p>"]}
    pq.write_table(pa.table(page), tmp_path / "pages")
    run("archive @pages @index @primary")
    run("audit @index @damage @primary @mirror")
    assert read_column(tmp_path / "damage", "fault") == ["missing"]
