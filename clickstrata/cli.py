"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickstrata.analytics import drift, funnels, timings
from clickstrata.analytics import queries as report_queries
from clickstrata.models import queries as model_queries
from clickstrata.operators.ordered import distributed_limit
from clickstrata.plans import (
    bronze,
    compaction,
    gates,
    gold,
    incremental,
    medallion,
    silver,
)
from clickstrata.plans import queries as job_queries
from clickstrata.plans.attribute_repair import copy_with_backfilled_attributes
from clickstrata.plans.daily_sales import DailyBrandSales
from clickstrata.plans.erasure import copy_without_users
from clickstrata.plans.gold_refresh import refresh_gold
from clickstrata.session import build_session
from clickstrata.sources import exports, history
from clickstrata.sources.partitioned import read_days, silver_table
from clickstrata.streaming import backfill, bus, ingestion, replay, sales, visits
from clickstrata.streaming import queries as live_queries

Query = Callable[[SparkSession, str], DataFrame]
Arguments = argparse.Namespace

LIVE_JOBS = {
    "sliding-sales": sales.SlidingSales,
    "top-brands": sales.TopBrands,
    "product-totals": sales.ProductTotals,
    "sessions": visits.LiveSessions,
    "hourly-funnel": visits.HourlyFunnel,
    "abandoned-carts": visits.AbandonedCarts,
    "bronze-landing": ingestion.BronzeLanding,
    "clean-events": ingestion.CleanEvents,
}

# Duration options for streaming jobs. Not every job supports every option.
_LIVE_OPTIONS = [
    f"{name}_seconds" for name in ("window", "slide", "lateness", "gap", "wait")
]


def named_queries() -> dict[str, Query]:
    """Return the queries that run on a directory of input tables, keyed by name."""
    return {
        name: function
        for module in (job_queries, report_queries, live_queries, model_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _bronze(spark: SparkSession, args: Arguments) -> None:
    """Copy a CSV export unchanged into the bronze directory."""
    bronze.land_export(spark, args.source, args.bronze, args.multiline)


def _land_new(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest inbox files that are not yet in the manifest."""
    landing_zone = bronze.LandingZone(spark, args.bronze)
    landing_zone.land_new_files(args.inbox)
    return landing_zone.manifest()


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the rows of a CSV export that fail key validation, with rejection reasons."""
    raw = exports.read_bronze(spark, args.source, args.multiline)
    gates.quarantine_rejected(raw, args.quarantine)


def _gate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a Parquet table of raw deliveries and split it into valid and invalid rows."""
    return gates.validate_deliveries(
        spark.read.parquet(args.deliveries), args.sound, args.violations
    )


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver from bronze and append the step timings to the history."""
    paths = args.bronze, args.silver, args.history
    silver.build_silver(spark, *paths, args.label, args.optimize, args.multiline)


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a newer CSV export to silver."""
    raw = exports.read_bronze(spark, args.source, args.multiline)
    incremental.append_newer(silver_table(spark, args.silver), raw, args.set_aside)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a late-arriving CSV delivery into silver."""
    raw = exports.read_bronze(spark, args.source, args.multiline)
    incremental.merge_late(silver_table(spark, args.silver), raw, args.set_aside)


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Copy silver, excluding the users listed in a Parquet table's user_id column."""
    events = silver_table(spark, args.silver).read()
    copy_without_users(events, spark.read.parquet(args.users), args.target)


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Copy silver, backfilling unknown brands and categories from events for the same product."""
    copy_with_backfilled_attributes(
        silver_table(spark, args.silver).read(), args.target
    )


def _drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure data drift between a CSV export and silver."""
    raw = exports.read_bronze(spark, args.source, args.multiline)
    return drift.export_drift(raw, silver_table(spark, args.silver).read())


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact fragmented silver date partitions into large files."""
    return compaction.compact(silver_table(spark, args.silver), args.target_mb * 2**20)


def _activity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report event, user and session counts for a date range in silver."""
    events = read_days(silver_table(spark, args.silver), args.first, args.last)
    keys = ["event_date", "event_type"]
    return funnels.activity(events, keys).orderBy(keys)


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the gold tables from silver, register them and print the highlights."""
    gold.build_gold(spark, args.silver, args.gold, args.database)
    for title, df in gold.read_highlights(spark, args.gold).items():
        print(title)
        df.show(args.show, truncate=False)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally refresh gold from changed silver partitions and print the funnel step rates."""
    refresh_gold(silver_table(spark, args.silver), args.gold)
    return gold.read_highlights(spark, args.gold)["Step rates"]


def _daily_sales(spark: SparkSession, args: Arguments) -> None:
    """Rebuild daily sales per brand from silver, or upsert a late-arriving CSV delivery."""
    table = DailyBrandSales(silver_table(spark, args.silver).read(), args.gold)
    if args.late:
        table.apply(exports.read_bronze(spark, args.late, args.multiline))
    else:
        table.rebuild()


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Run the bronze, silver and gold pipeline on a CSV export within one data lake directory."""
    lake = medallion.Lake.under(args.lake)
    options = args.database, args.retry_delay_seconds, args.multiline
    medallion.run_daily(spark, args.source, lake, *options)


def _compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the latest step durations of all labels in a timing history."""
    comparison = timings.compare_all_labels(
        history.read_history(spark, args.history, args.multiline)
    )
    return comparison.orderBy("job", "step_order")


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Replay a historical CSV export to ROOT/topic, ordered and timestamped by event time."""
    raw = exports.read_bronze(spark, args.source, args.multiline)
    messages = backfill.export_to_messages(
        raw if args.limit is None else distributed_limit(raw, args.limit)
    )
    print(
        backfill.Backfill(spark, args.root, args.rate).publish(messages),
        "messages sent",
    )


def _forward(spark: SparkSession, args: Arguments) -> None:
    """Publish new CSV exports from a directory to ROOT/topic, using wall-clock time."""
    job = replay.Replay(spark, args.root, args.rate, args.limit)
    job.run(
        replay.read_export(spark, args.source, args.files_per_batch, args.multiline)
    )


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on a topic directory or Kafka topic, storing its tables under ROOT."""
    job_class = LIVE_JOBS[args.job]
    options = {
        name: value
        for name in _LIVE_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - {field.name for field in fields(job_class)}:
        raise SystemExit(f"{args.job} has no setting {', '.join(sorted(unsupported))}")
    job = job_class(spark, args.root, **options)
    if args.kafka:
        messages = bus.read_kafka(spark, args.kafka, args.topic, args.batch_messages)
    else:
        messages = bus.read_topic(spark, args.topic, args.batch_mb * 2**20)
    print(job.run(messages, args.every_seconds), "messages dropped as late")
    return job.result()


def _seed_totals(spark: SparkSession, args: Arguments) -> None:
    """Seed the product-totals streaming job's table from silver."""
    sales.ProductTotals(spark, args.root).seed(silver_table(spark, args.silver).read())


def _library_function(name: str) -> Callable[[DataFrame], DataFrame]:
    try:
        return pkgutil.resolve_name(f"clickstrata.{name}")
    except (AttributeError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"the library has no {name}") from error


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report or model on the silver table, optionally limited to a date range."""
    return args.function(
        read_days(silver_table(spark, args.silver), args.first, args.last)
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return named_queries()[args.name](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="clickstrata", description=__doc__)
    parser.add_argument(
        "--s3-endpoint", help="URL of an S3-compatible store for s3a:// paths"
    )
    parser.add_argument(
        "--metastore", help="URI of the Hive metastore to register tables in"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *path_args: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser.add_argument

    multiline = {
        "action": "store_true",
        "help": "allow line breaks inside quoted values",
    }
    add_command("bronze", _bronze, "source", "bronze")("--multiline", **multiline)
    add_command("land-new", _land_new, "inbox", "bronze")
    add_command("quarantine", _quarantine, "source", "quarantine")(
        "--multiline", **multiline
    )
    add_command("gate", _gate, "deliveries", "sound", "violations")

    add_arg = add_command("silver", _silver, "bronze", "silver", "history")
    add_arg(
        "--label", default=history.BASELINE, help="name of this variant in the history"
    )
    add_arg(
        "--optimize",
        action="store_true",
        help="cache the typed rows and save a shuffle",
    )
    add_arg("--multiline", **multiline)
    add_command("append", _append, "source", "silver", "set_aside")(
        "--multiline", **multiline
    )
    add_command("merge", _merge, "source", "silver", "set_aside")(
        "--multiline", **multiline
    )
    add_command("erase", _erase, "silver", "users", "target")
    add_command("repair", _repair, "silver", "target")
    add_command("drift", _drift, "source", "silver")("--multiline", **multiline)
    add_arg = add_command("compact", _compact, "silver")
    add_arg("--target-mb", type=int, default=compaction.TARGET_FILE_BYTES // 2**20)
    add_arg = add_command("activity", _activity, "silver")
    add_arg("first", type=date.fromisoformat)
    add_arg("last", type=date.fromisoformat)

    add_command("gold", _gold, "silver", "gold")("--database", default=gold.DATABASE)
    add_command("refresh", _refresh, "silver", "gold")
    add_arg = add_command("daily-sales", _daily_sales, "silver", "gold")
    add_arg("--late", help="a late CSV delivery")
    add_arg("--multiline", **multiline)
    add_arg = add_command("daily", _daily, "source", "lake")
    add_arg("--database", default=gold.DATABASE)
    add_arg("--retry-delay-seconds", type=float, default=medallion.RETRY_DELAY_SECONDS)
    add_arg("--multiline", **multiline)
    add_command("compare", _compare, "history")("--multiline", **multiline)

    for name, handler in (("replay", _replay), ("forward", _forward)):
        add_arg = add_command(name, handler, "source", "root")
        add_arg(
            "--rate",
            type=int,
            default=replay.Replay.rows_per_second,
            help="messages a second",
        )
        add_arg("--limit", type=int, help="publish only the first so many rows")
        add_arg("--multiline", **multiline)
    add_arg("--files-per-batch", type=int, default=1)
    add_arg = add_command("stream", _stream)
    add_arg("job", choices=LIVE_JOBS)
    add_arg("topic")
    add_arg("root")
    add_arg(
        "--kafka",
        metavar="SERVERS",
        help="read the topic from these brokers, not a folder",
    )
    add_arg(
        "--every-seconds", type=int, help="keep running; without it, catch up and stop"
    )
    add_arg(
        "--batch-mb",
        type=int,
        default=1024,
        help="the most that a batch takes from a folder",
    )
    add_arg(
        "--batch-messages",
        type=int,
        default=bus.MESSAGES_PER_BATCH,
        help="or from Kafka",
    )
    for name in _LIVE_OPTIONS:
        add_arg(f"--{name.replace('_', '-')}", type=int)
    add_command("seed-totals", _seed_totals, "silver", "root")

    output = {
        "help": "write the result to this new Parquet folder instead of printing it"
    }
    add_arg = add_command("report", _report)
    add_arg(
        "function", type=_library_function, help="such as analytics.sales.daily_trend"
    )
    add_arg("silver")
    add_arg("--first", type=date.fromisoformat, default=date.min)
    add_arg("--last", type=date.fromisoformat, default=date.max)
    add_arg("--output", **output)
    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("data_dir")
    add_arg("--output", **output)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickstrata").setLevel(logging.INFO)
    spark = spark or build_session(
        f"clickstrata {args.command}", args.s3_endpoint, args.metastore
    )
    result = args.handler(spark, args)
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
