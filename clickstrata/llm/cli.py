"""Corpus preparation CLI. Each subcommand reads a Parquet table and writes to a new path."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickstrata.llm import (
    fingerprints,
    fixity,
    language_model,
    mixing,
    packing,
    pii,
    quality,
    secret_scan,
    token_shards,
    warc,
)
from clickstrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from clickstrata.llm.pii_model import Detector, fit_detector, get_default_detector
from clickstrata.llm.tokenizer import Tokenizer
from clickstrata.session import build_session

Arguments = argparse.Namespace
Handler = Callable[[DataFrame, Arguments], DataFrame | None]

_POLICIES = {policy.version: policy for policy in quality.POLICIES}


def _ledger(docs: DataFrame, args: Arguments) -> DataFrame:
    """Compute quality metrics and record which rules each document fails."""
    return quality.build_ledger(docs)


def _ablations(ledger: DataFrame, args: Arguments) -> DataFrame:
    """Report each quality rule's impact under a policy, using a stored ledger."""
    return quality.ablations(quality.mark_failures(ledger), _POLICIES[args.policy])


def _filter(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that pass a quality policy."""
    return quality.keep_good(docs, _POLICIES[args.policy])


def _dedup(docs: DataFrame, args: Arguments) -> DataFrame:
    """Deduplicate documents, keeping one per group of near-duplicates."""
    transform = near_duplicates if args.groups else drop_near_duplicates
    return transform(docs, SimilarityConfig(args.shingle_words, args.min_percent))


def _fit_detector(labelled: DataFrame, args: Arguments) -> None:
    """Train a PII detector on texts with annotated spans and save it to a file."""
    fit_detector(labelled).save(labelled.sparkSession, args.output)


def _redact(docs: DataFrame, args: Arguments) -> DataFrame:
    """Redact PII from the documents."""
    spark = docs.sparkSession
    detector = (
        Detector.load(spark, args.detector)
        if args.detector
        else get_default_detector(spark)
    )
    return pii.redact(docs, detector)


def _index(docs: DataFrame, args: Arguments) -> DataFrame:
    """Store the documents with a trigram index for repeated secret scans."""
    return secret_scan.build_index(docs)


def _secrets(rows: DataFrame, args: Arguments) -> DataFrame:
    """Find and mask credentials."""
    return secret_scan.scan(rows) if args.indexed else secret_scan.find_secrets(rows)


def _score(docs: DataFrame, args: Arguments) -> DataFrame:
    """Score each document with an n-gram model trained on the other documents or another corpus."""
    training_docs = (
        docs.sparkSession.read.parquet(args.training) if args.training else None
    )
    return language_model.score_documents(docs, training_docs, args.order)


def _fingerprint(docs: DataFrame, args: Arguments) -> DataFrame:
    """Compute an order-independent hash of each document's paragraphs."""
    transform = (
        fingerprints.source_fingerprints if args.by_source else fingerprints.fingerprint
    )
    return transform(docs)


def _mix(docs: DataFrame, args: Arguments) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    reader = docs.sparkSession.read.schema("source string, weight double")
    weights = reader.csv(
        args.weights, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return mixing.plan_mix(
        docs, weights, args.share, args.max_epochs, args.seed
    ).documents()


def _pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Pack the documents into training sequences."""
    cluster = col(args.cluster) if args.cluster else None
    items = packing.measure(docs, Tokenizer.load(args.tokenizer), cluster)
    return packing.pack(
        items, packing.PackingConstraints(args.length, args.max_sources)
    )


def _shard(docs: DataFrame, args: Arguments) -> None:
    """Write the token ids as binary shards in training order."""
    tokenizer = Tokenizer.load(args.tokenizer)
    token_shards.write_shards(docs, args.output, tokenizer, args.length, key=args.key)


def _archive(pages: DataFrame, args: Arguments) -> DataFrame:
    """Write pages to a directory as WARC archives and output their index."""
    return warc.write_archives(pages, args.folder, args.captured or datetime.now(UTC))


def _audit(index: DataFrame, args: Arguments) -> DataFrame:
    """Locate corruption in an archive's replicas using its index."""
    return fixity.audit(index, {path: path for path in args.replicas})


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="clickstrata.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Handler) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a path that doesn't exist yet")
        return subparser.add_argument

    policy = {"type": int, "choices": _POLICIES, "default": quality.STANDARD.version}
    tokenizer = {"help": "a rank file; by default the one in $TOKENIZER_DIR"}
    length = {
        "type": int,
        "default": packing.PackingConstraints.capacity,
        "help": "tokens per sequence",
    }

    add_command("ledger", _ledger)
    add_command("ablations", _ablations)("--policy", **policy)
    add_command("filter", _filter)("--policy", **policy)
    add_arg = add_command("dedup", _dedup)
    add_arg("--shingle-words", type=int, default=SimilarityConfig.shingle_words)
    add_arg("--min-percent", type=int, default=SimilarityConfig.min_percent)
    add_arg("--groups", action="store_true", help="write each document's group instead")
    add_command("fit-detector", _fit_detector)
    add_command("redact", _redact)("--detector", help="a file from fit-detector")
    add_command("index", _index)
    add_command("secrets", _secrets)(
        "--indexed", action="store_true", help="the input is an index"
    )
    add_arg = add_command("score", _score)
    add_arg("--training", help="the documents whose n-grams are counted")
    add_arg("--order", type=int, default=3)
    add_command("fingerprint", _fingerprint)("--by-source", action="store_true")
    add_arg = add_command("mix", _mix)
    add_arg("weights", help="a CSV file with the header source,weight")
    add_arg(
        "--share",
        type=float,
        default=1.0,
        help="size of the mix over that of the corpus",
    )
    add_arg("--max-epochs", type=float, default=4)
    add_arg("--seed", type=int, default=0)
    add_arg = add_command("pack", _pack)
    add_arg("--tokenizer", **tokenizer)
    add_arg("--length", **length)
    add_arg("--max-sources", type=int, default=packing.PackingConstraints.max_sources)
    add_arg(
        "--cluster", help="an integer column whose equal values never share a sequence"
    )
    add_arg = add_command("shard", _shard)
    add_arg("--tokenizer", **tokenizer)
    add_arg("--length", **length)
    add_arg("--key", type=int, default=0, help="chooses the order")
    add_arg = add_command("archive", _archive)
    add_arg("folder")
    add_arg(
        "--captured",
        type=datetime.fromisoformat,
        help="the time of the crawl; by default now",
    )
    add_command("audit", _audit)("replicas", nargs="+", help="two or more folders")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(f"clickstrata.llm {args.command}")
    result = args.handler(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
