"""Named queries that apply each corpus operator to a full table with default settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    floor,
    sha2,
    size,
    transform,
)

from clickstrata.llm import (
    language_model,
    mixing,
    packing,
    pii,
    quality,
    secret_scan,
    token_shards,
)
from clickstrata.llm.near_duplicates import SimilarityConfig, near_duplicates
from clickstrata.llm.pii_candidates import BASE_KINDS
from clickstrata.llm.pii_model import get_default_detector
from clickstrata.llm.tables import documents
from clickstrata.llm.tasks import staged
from clickstrata.llm.tokenizer import Tokenizer
from clickstrata.sources import files
from clickstrata.sources.scratch import scratch_folder


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with round-robin source weights 3, 1, 2, a 150% word budget and a 2-epoch cap."""
    weights = mixing.assign_round_robin_weights(docs, (3, 1, 2))
    return mixing.plan_mix(docs, weights, share=1.5, max_epochs=2)


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return each document's base span counts by kind, base span checksum and full span list."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return findings.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word quota under the default mix."""
    return plan_default_mix(documents(spark, data_dir)).quotas()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        secret_scan.find_secrets(documents(spark, data_dir)), base_spans, kinds
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each chunk."""
    return packing.pack(packing.measure(documents(spark, data_dir), Tokenizer.load()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity of four-word shingles."""
    return near_duplicates(
        documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and return the location of each document chunk."""
    folder = scratch_folder(spark, "shards")
    index = token_shards.write_shards(
        documents(spark, data_dir), folder, Tokenizer.load()
    )
    layout = token_shards.read_layout(files.qualify_path(spark, folder))
    slot = col("slot")
    per_shard = layout.shard_sequences
    location = {
        "shard": floor(slot / per_shard),
        "slot_offset": slot % per_shard * layout.stride,
    }
    return index.withColumns(location)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the standard policy."""
    failed_bits = col("failed_bits")
    ledger = staged(quality.build_ledger(documents(spark, data_dir)))
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.keeps(failed_bits)).alias("base_failed"),
        "kept",
        "policy_version",
        "failed_bits",
        quality.rule_names(failed_bits).alias("failed_rules"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    findings = pii.find_personal_data(
        documents(spark, data_dir), get_default_detector(spark)
    )
    return _build_span_report(findings, col("certain"), BASE_KINDS)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return language_model.score_documents(documents(spark, data_dir))
