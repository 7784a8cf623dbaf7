"""Shared fixtures for the corpus query tests."""

import pyarrow.parquet as pq
import pytest

from clickstrata.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXT_ROWS, make_docs_table


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a dataset of edge-case documents."""
    data_dir = tmp_path_factory.mktemp("awkward")
    pq.write_table(make_docs_table(EDGE_CASE_TEXT_ROWS), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """The default tokenizer."""
    return Tokenizer.load()
