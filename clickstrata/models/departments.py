"""Infer the department of products whose category is unknown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from clickstrata.functions.measures import department, sum_columns
from clickstrata.operators.joins import lookup_join
from clickstrata.schema import SESSION_KEY, UNKNOWN
from clickstrata.sources.scratch import keeps_only_result, materialize

# Weight of a brand's vote relative to a session's vote.
BRAND_WEIGHT = 2.0


def known_departments(events: DataFrame) -> DataFrame:
    """Return every product with its most frequent department, or null if it never had one."""
    known_department = when(col("category_code") != UNKNOWN, department()).alias(
        "known_department"
    )
    counts = (
        events.filter(isnotnull("product_id"))
        .groupBy("product_id", known_department)
        .count()
    )
    sort_key = struct(isnull("known_department"), -col("count"), "known_department")
    return counts.groupBy("product_id").agg(
        F.min(sort_key)["known_department"].alias("known_department")
    )


def _department_votes(
    events: DataFrame, group_keys: Sequence[str], products: DataFrame, weight: float
) -> DataFrame:
    """Compute department votes for the unlabelled products in each group, such as a session.

    A vote is the department's squared share of the group's labelled products, so focused sessions
    carry high weight and crawler sessions almost none. No product pairs are generated.
    """
    members = materialize(
        events.select(*group_keys, "product_id").distinct().join(products, "product_id")
    )
    label_counts = (
        members.filter(isnotnull("label")).groupBy(*group_keys, "label").count()
    )
    group_sizes = label_counts.groupBy(*group_keys).agg(F.sum("count").alias("size"))
    vote = weight * F.pow(col("count") / (col("size") + 0.5), 2)
    group_votes = label_counts.join(group_sizes, list(group_keys)).select(
        *group_keys, "label", vote.alias("vote")
    )
    unlabelled = members.filter(isnull("label")).select(*group_keys, "product_id")
    return lookup_join(unlabelled, group_votes, group_keys).select(
        "product_id", "label", "vote"
    )


@keeps_only_result
def infer_departments(events: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict departments from the products that share a session or a brand.

    Products whose id is a multiple of ``hold_out_every`` are held out as unlabelled, so accuracy
    can be measured from the result. ``confidence`` is the predicted department's vote share.
    Products without votes fall back to the most common department, with confidence 0.
    """
    is_training = pmod("product_id", lit(hold_out_every)) != 0
    label = when(is_training, col("known_department"))
    products = materialize(known_departments(events).withColumn("label", label))
    branded_events = events.filter(col("brand") != UNKNOWN)
    predictions = (
        _department_votes(events, SESSION_KEY, products, 1.0)
        .unionByName(
            _department_votes(branded_events, ["brand"], products, BRAND_WEIGHT)
        )
        .groupBy("product_id", "label")
        .agg(*sum_columns("vote"))
        .groupBy("product_id")
        .agg(
            F.min(struct(-F.round("vote", 9), "label"))["label"].alias("winner"),
            (F.max("vote") / F.sum("vote")).alias("confidence"),
        )
    )
    label_counts = products.filter(isnotnull("label")).groupBy("label").count()
    most_common = label_counts.agg(
        F.min(struct(-col("count"), "label"))["label"]
    ).scalar()
    return (
        products.filter(isnull("label"))
        .join(predictions, "product_id", "left")
        .select(
            "product_id",
            "known_department",
            coalesce("winner", most_common).alias("predicted_department"),
            when(most_common.isNotNull(), zeroifnull("confidence")).alias("confidence"),
        )
    )
