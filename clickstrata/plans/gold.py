"""The gold layer: business tables written as Parquet and registered in the catalog."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from clickstrata.analytics import funnels, sales, traffic
from clickstrata.functions.measures import sum_columns
from clickstrata.operators.ranking import top_k
from clickstrata.session import run_concurrently
from clickstrata.sources import files
from clickstrata.sources.catalog import quote_identifier, register_tables, write_table
from clickstrata.sources.partitioned import silver_table

log = logging.getLogger(__name__)

DATABASE = "gold"


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its transformation from silver and its source event count column."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    count_column: str
    order: tuple[str, ...] = ()

    def write(self, events: DataFrame, root: str) -> str:
        """Build the table, overwrite its directory under ``root`` and return the path."""
        return self.store(self.build(events), root)

    def store(self, df: DataFrame, root: str) -> str:
        """Overwrite the table with ``df`` and return its path. Sorted tables use a single file."""
        output_df = (
            df.repartition(1).sortWithinPartitions(*self.order) if self.order else df
        )
        return write_table(output_df, root, self.name)


FUNNEL = GoldTable("gold_funnel", funnels.funnel, "events")
TOP_PRODUCTS = GoldTable("gold_top_products", sales.entity_ranking, "purchases")
TEMPORAL = GoldTable("gold_temporal", traffic.weekly_rhythm, "events", ("dow", "hour"))
TABLES = (FUNNEL, TOP_PRODUCTS, TEMPORAL)


@dataclass(frozen=True)
class GoldRun:
    """The result of a gold run. ``catalog_tables`` is empty if catalog registration failed."""

    silver_rows: int
    folders: dict[str, str]
    catalog_tables: list[str]


def build_gold(
    spark: SparkSession, silver_path: str, gold_root: str, database: str = DATABASE
) -> GoldRun:
    """Rebuild all gold tables from silver and register them.

    Each table scans only the few columns it needs, which is cheaper than caching silver. The
    Parquet files are the primary output, so catalog errors are logged and don't fail the job.
    """
    events = silver_table(spark, silver_path).read()
    write_jobs = [partial(table.write, events, gold_root) for table in TABLES]
    silver_rows, *paths = run_concurrently(spark, [events.count, *write_jobs])
    log.info("%s holds %d rows", silver_path, silver_rows)
    table_paths = {table.name: path for table, path in zip(TABLES, paths, strict=True)}
    try:
        catalog_tables = register_tables(spark, database, table_paths)
        log.info("tables in %s: %s", database, ", ".join(catalog_tables))
    except Exception:
        catalog_tables = []
        log.warning(
            "gold is written to %s but not registered", gold_root, exc_info=True
        )
    return GoldRun(silver_rows, table_paths, catalog_tables)


def read_highlights(
    spark: SparkSession, gold_root: str, k: int = 5
) -> dict[str, DataFrame]:
    """Return the funnel, step conversion rates, top brands and peak hours, reading only gold."""
    funnel, ranking, temporal = (
        spark.read.parquet(files.join(gold_root, t.name)) for t in TABLES
    )
    brands = ranking.filter(col("dimension") == "brand").drop("dimension")
    hourly_counts = temporal.groupBy("hour").agg(*sum_columns("events"))
    return {
        "Funnel": funnel.orderBy(desc("events")),
        "Step rates": funnels.step_rates_from_funnel(funnel),
        "Top brands": top_k(brands, [desc("revenue"), "value"], k),
        "Peak hours": top_k(hourly_counts, [desc("events"), "hour"], k),
    }


def union_gold_tables(spark: SparkSession, gold_root: str) -> DataFrame:
    """Union all written gold tables by column name, filling missing columns with null."""

    def read_with_name(table: GoldTable) -> DataFrame:
        df = spark.read.parquet(files.join(gold_root, table.name))
        return df.withColumn("table_name", lit(table.name))

    keys = "table_name", "event_type", "dimension", "value", "dow", "hour"
    df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_with_name, TABLES),
    )
    return df.select(*keys, *df.drop(*keys).columns)


def describe_published_tables(
    spark: SparkSession, database: str = DATABASE
) -> DataFrame:
    """Return the columns, row count and ``count_column`` sum of each gold table in the catalog."""

    def describe_table(table: GoldTable) -> DataFrame:
        df = spark.table(quote_identifier(database, table.name))
        return df.agg(
            lit(table.name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(table.count_column)).alias("counted"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, TABLES))
