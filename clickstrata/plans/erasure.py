"""Removal of users from the silver table, for erasure requests and bot filtering."""

import logging

from pyspark.sql import DataFrame

from clickstrata.operators.joins import lookup_join
from clickstrata.sources import files
from clickstrata.sources.partitioned import PartitionedTable, silver_table

log = logging.getLogger(__name__)


def copy_without_users(
    events: DataFrame, users: DataFrame, target_path: str
) -> PartitionedTable:
    """Write a new silver table that excludes all events for the given ``user_id`` values.

    Sessions never span users, so other users' sessions are unaffected. The source table is left
    intact: deleting it is irreversible and is up to the caller once the copy has been verified.
    """
    spark = events.sparkSession
    if files.names(spark, target_path):
        raise FileExistsError(f"{target_path} isn't empty")
    target_table = silver_table(spark, target_path)
    target_table.append(
        lookup_join(
            events, users.select("user_id").distinct(), ["user_id"], "left_anti"
        )
    )
    log.info("wrote silver without the listed users to %s", target_path)
    return target_table
