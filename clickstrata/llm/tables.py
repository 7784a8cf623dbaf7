"""Input tables for the corpus jobs, stored as ``<name>.parquet`` in one data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickstrata.sources import files

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
PAGE_COLUMNS = {"page_id": "long", "url": "string", "html": "string"}


def _cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.select([col(name).cast(dtype) for name, dtype in column_types.items()])


def as_documents(df: DataFrame) -> DataFrame:
    """Cast to the document schema, dropping any other columns."""
    return _cast_columns(df, DOCUMENT_COLUMNS)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return _cast_columns(docs, {"doc_id": "long", "text": "string"}).fillna(
        "", ["text"]
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus."""
    return as_documents(spark.read.parquet(files.join(data_dir, "documents.parquet")))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return _cast_columns(
        spark.read.parquet(files.join(data_dir, "pages.parquet")), PAGE_COLUMNS
    )
