"""Incremental refresh of the gold tables from changed silver partitions.

Each gold table has daily summaries from which it can be rolled up exactly. Users and sessions
span days, so the funnel summary keeps one row per visit.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from clickstrata.analytics import funnels, sales, traffic
from clickstrata.functions.measures import sum_columns
from clickstrata.plans import gold
from clickstrata.session import run_concurrently
from clickstrata.sources import files
from clickstrata.sources.partitioned import PartitionedTable
from clickstrata.sources.summaries import DaySummary

log = logging.getLogger(__name__)


def _daily_entity_totals(events: DataFrame) -> DataFrame:
    by_entity = sales.with_sales_metrics(events).groupBy(
        "event_date", *sales.DIMENSIONS.values()
    )
    return by_entity.agg(*sum_columns("amount", "purchases", "views"))


def _funnel(visits: DataFrame) -> DataFrame:
    return funnels.with_conversion_rate(
        funnels.activity_from_visits(visits, ["event_type"])
    )


# Maps each table to its (daily summary, rollup) functions.
_REFRESH_STEPS = {
    gold.FUNNEL: (
        partial(funnels.count_visits, keys=["event_date", "event_type"]),
        _funnel,
    ),
    gold.TOP_PRODUCTS: (_daily_entity_totals, sales.ranking_of_tallies),
    gold.TEMPORAL: (
        partial(traffic.count_hours, keys=["event_date"]),
        traffic.rhythm_of_hours,
    ),
}


def refresh_gold(silver: PartitionedTable, gold_root: str) -> list[date]:
    """Refresh all gold tables and return the dates of the silver partitions that were read.

    The first run reads every partition. The tables are rewritten even if nothing has changed,
    since the previous run may have failed between updating a summary and writing its table.
    """

    def refresh_table(table: gold.GoldTable) -> list[date]:
        summarise, roll_up = _REFRESH_STEPS[table]
        summary = DaySummary(
            silver, files.join(gold_root, "_days", table.name), summarise
        )
        refreshed_days = summary.refresh()
        table.store(roll_up(summary.read()), gold_root)
        return refreshed_days

    days_per_table = run_concurrently(
        silver.spark, [partial(refresh_table, table) for table in _REFRESH_STEPS]
    )
    refreshed_days = sorted(set().union(*days_per_table))
    rates = gold.read_highlights(silver.spark, gold_root)["Step rates"].first()
    log.info(
        "refreshed %s from %d days: %s", gold_root, len(refreshed_days), rates.asDict()
    )
    return refreshed_days
