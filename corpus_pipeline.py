"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the document schema
and drop any extra columns. Every stage accepts empty input. Usage:

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickstrata.llm import packing, pii, quality
from clickstrata.llm.near_duplicates import drop_near_duplicates
from clickstrata.llm.pii_model import get_default_detector
from clickstrata.llm.queries import plan_default_mix
from clickstrata.llm.tables import as_documents, documents
from clickstrata.llm.tokenizer import Tokenizer
from clickstrata.session import build_session
from clickstrata.sources.scratch import Snapshots, keeps_only_result


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return as_documents(docs.withColumn("n_chars", length("text")))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts.

    Only the text is evaluated, so duplicate rows and nulls in other columns are preserved.
    """
    return quality.keep_good(as_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicates that share 80% of their five-word shingles.

    The row with the smallest ID is kept, with nulls sorted last. Exact duplicates collapse to one
    row. Texts without words never match and are always kept.
    """
    return drop_near_duplicates(as_documents(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return _recompute_n_chars(
        pii.redact(as_documents(docs), get_default_detector(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target size and recompute ``n_chars``.

    A document appears with the same ID once per epoch that samples it, and each source's last
    document is truncated. Documents without words are dropped. Duplicate rows count separately.
    """
    return _recompute_n_chars(plan_default_mix(as_documents(docs)).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences, keeping identical texts in separate sequences.

    Duplicate rows are numbered by ``copy``. A null or empty text yields a row without a sequence.
    """
    return packing.pack(packing.measure(as_documents(docs), Tokenizer.load()))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


@keeps_only_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    snapshots = Snapshots()
    for _, stage in STAGES:
        docs = snapshots.advance(stage(docs.sparkSession, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized as Parquet in the shared directory and read by the next.
    """
    return _run_stages(documents(spark, sf_dir), sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
