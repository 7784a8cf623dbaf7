"""Mixing sources to target weights with exact word budgets, using only built-in Spark functions.

Each source's documents are sorted in a reproducible random order. The mix includes as many full
epochs of the source as its budget allows, then takes documents in that order until the budget is
exhausted, truncating the last document if necessary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    nanvl,
    sequence,
    struct,
    try_divide,
    when,
)

from clickstrata.llm.ordering import find_skewed_keys, random_key, with_offsets
from clickstrata.llm.tasks import staged
from clickstrata.llm.text import first_words, has_word, word_count
from clickstrata.operators.joins import lookup_join
from clickstrata.operators.ordered import (
    with_row_number,
    with_range_chunks,
    with_running_aggregate,
)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = staged(docs.select("source").distinct())
    numbered = with_row_number(sources, [asc_nulls_last("source")], "position")
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _allocate_word_budgets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate word budgets by weight, redistributing any source's shortfall (water-filling).

    Each source gets ``level`` words per unit of weight, capped at ``max_epochs`` times its size.
    Assuming that only the top k sources by size-to-weight ratio are uncapped never overestimates
    the level, and the correct k attains it. The level is thus a maximum over k, with no iteration.
    """
    size = col("source_size")
    weight = col("weight")
    total_words, usable_words = sources.agg(
        F.sum(size), F.sum(when(weight > 0, size))
    ).first()
    level = 0.0
    if usable_words:
        order_by = [desc(try_divide(size, weight)), "source"]
        ranked = with_range_chunks(sources.filter(weight > 0), order_by)
        sum_columns = {"open_size": size, "open_weight": weight}
        remaining_budget = share * total_words - max_epochs * (
            usable_words - col("open_size")
        )
        running_totals = with_running_aggregate(
            ranked, [], col("chunk"), order_by, sum_columns
        )
        level = running_totals.agg(
            F.max(remaining_budget / col("open_weight"))
        ).first()[0]
    return sources.withColumn("target", least(level * weight, float(max_epochs) * size))


def _clamp_to_size(size: Column, requested: Column) -> Column:
    return greatest(least(requested, size), lit(0))


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. ``placed`` holds each document's size, offset and source budget."""

    docs: DataFrame
    placed: DataFrame
    crowded: DataFrame
    seed: int

    def quotas(self) -> DataFrame:
        """Return the number of words ``taken`` from each input row across all epochs."""
        size = col("size")
        sampled_words = col("epochs") * size + _clamp_to_size(
            size, col("rest") - col("offset")
        )
        return self.placed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each document, with all its columns, once per ``epoch`` in which it is sampled.

        Each source's last document is truncated to fit the budget, and documents without words are
        dropped. An existing ``epoch`` column is overwritten. The texts are joined to only one row
        per source, so Spark need not shuffle them unless there are too many sources to broadcast.
        """
        text = col("doc.text")
        key = col("key")
        offset = col("offset")
        cutoff = col("cut")
        cutoffs = staged(
            self.placed.filter(offset + col("size") > col("rest"))
            .groupBy("source", "epochs", "rest")
            .agg(min_by(struct(key, offset, "size"), struct(key, -offset)).alias("cut"))
        )
        keyed = self.docs.filter(has_word(col("text"))).select(
            struct("*").alias("doc"), "source", random_key(self.seed).alias("key")
        )
        joined = lookup_join(keyed, cutoffs, ["source"])

        n_copies = (col("epochs") + (key < cutoff["key"]).cast("int")).cast("int")
        full_docs = joined.filter(n_copies > 0).select(
            "doc", explode(sequence(lit(1), n_copies))
        )
        # Duplicate rows share a sort key, and the cutoff stores the offset of the last duplicate.
        boundary_docs = joined.filter(key == cutoff["key"]).withColumn(
            "size", cutoff["size"]
        )
        word_limit = _clamp_to_size(
            cutoff["size"], col("rest") - (cutoff["offset"] - offset)
        )
        with_limits = with_offsets(boundary_docs, self.crowded, ["source"]).withColumn(
            "words", word_limit
        )
        truncated_docs = with_limits.filter(col("words") > 0).select(
            col("doc").withField("text", first_words(text, col("words"))),
            (col("epochs") + 1).cast("int"),
        )
        mixed = full_docs.union(truncated_docs).toDF("doc", "epoch")
        doc_with_epoch = col("doc").withField("epoch", col("epoch"))
        return mixed.select(doc_with_epoch.alias("doc")).select("doc.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, given a ``weight`` per ``source``.

    No source is used more than ``max_epochs`` times. Any shortfall is redistributed to the other
    sources by weight; if all are capped, the mix is smaller. Each source contributes its target,
    rounded to the nearest word.

    Documents require ``doc_id``, ``text`` and ``source``; other columns do not affect the plan.
    Null is treated as a separate source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Null or empty text has no words. Null ids and
    duplicate rows are treated like any others, and duplicates are adjacent in the sort order.
    Empty input produces an empty mix.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    size = word_count(col("text")).alias("size")
    key = random_key(seed).alias("key")
    doc_sizes = staged(docs.select("doc_id", "source", size, key))
    skewed_keys = find_skewed_keys(doc_sizes)
    ordered = with_offsets(doc_sizes, skewed_keys, ["source"])
    weight = greatest(nanvl(F.sum("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = staged(
        ordered.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), weight.alias("weight"))
        .filter(isnotnull("source_size"))
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    budgets = _allocate_word_budgets(sources, share, max_epochs).withColumns(
        {
            "epochs": call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
    )
    return MixPlan(
        docs, lookup_join(ordered, staged(budgets), ["source"]), skewed_keys, seed
    )
