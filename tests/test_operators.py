"""Skew-resistant operators return the same results as their standard equivalents."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag, lead, struct

from clickstrata.operators.joins import lookup_join, tiled_join
from clickstrata.operators.ordered import (
    with_neighbours,
    with_neighbours_in_chunks,
    with_row_number,
    with_running_aggregate,
)
from clickstrata.operators.quantiles import (
    exact_median,
    order_statistics,
    percentile_rank,
)
from clickstrata.operators.ranking import latest_per_key, top_k_per_group
from tests.builders import table
from tests.compare import assert_rows_equal

RNG = random.Random(0)
VALUES = [
    None,
    0.0,
    -1e9,
    1e-9,
    7.0,
    7.001,
    7.002,
    *(RNG.gauss(0, 50) for _ in range(30)),
]
ROWS = [
    (RNG.choice(["a", "a", "b", None]), time, RNG.choice(VALUES))
    for time in range(0, 900, 3)
]
ROWS.append(("single", 1, 1.0))
GROUPS = {
    key: sorted(
        value for row_key, _, value in ROWS if row_key == key and value is not None
    )
    for key, *_ in ROWS
}


@pytest.fixture
def rows(spark):
    return table(spark, "key string, time bigint, value double", ROWS)


def with_lag_and_lead(df):
    window = Window.partitionBy("key").orderBy("time")
    row_struct = struct("time", "value")
    return df.select("*", lag(row_struct).over(window), lead(row_struct).over(window))


@pytest.mark.parametrize("large", [0, 200, 10_000])
def test_neighbours_match_lag_and_lead_for_any_large_group_threshold(rows, large):
    duplicated_df = rows.union(rows)
    assert_rows_equal(
        with_neighbours(duplicated_df, ["key"], ["time", "value"], large),
        with_lag_and_lead(duplicated_df),
    )


@pytest.mark.parametrize("width", [1, 20, 10_000])
def test_neighbours_match_lag_and_lead_for_any_chunk_width(rows, width):
    chunked_df = rows.withColumn("chunk", floor(col("time") / width))
    neighbours_df = with_neighbours_in_chunks(
        chunked_df, ["key"], "chunk", ["time", "value"]
    )
    assert_rows_equal(neighbours_df, with_lag_and_lead(chunked_df))


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregate_matches_window_function(rows, aggregate):
    value = floor("value")
    chunk = floor(col("time") / 20)
    running_df = with_running_aggregate(
        rows, ["key"], chunk, ["time"], {"so_far": value}, aggregate
    )
    window = Window.partitionBy("key").orderBy("time")
    assert_rows_equal(running_df, rows.select("*", aggregate(value).over(window)))


def test_row_numbers_follow_sort_order(rows):
    numbered_df = with_row_number(rows, [desc("time")], "place").select("place", "time")
    assert_rows_equal(
        numbered_df, enumerate(sorted((row[1] for row in ROWS), reverse=True), 1)
    )


def test_median_is_exact(rows):
    expected = [(key, statistics.median(values)) for key, values in GROUPS.items()]
    assert_rows_equal(exact_median(rows, ["key"], "value", "median"), expected)


def test_percentiles_are_exact(rows):
    percentiles = [1, 50, 99, 100]
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    expected = [
        (
            key,
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, values in GROUPS.items()
    ]
    assert_rows_equal(order_statistics(rows, ["key"], "value", ranks), expected)


def test_tiled_join_matches_inner_join(rows):
    left_df = rows.select("key", "value")
    right_df = rows.filter("time < 60").select("key", "time")
    assert_rows_equal(
        tiled_join(left_df, right_df, ["key"], tile_rows=4),
        left_df.join(right_df, "key"),
    )


def test_lookup_join_is_null_safe(spark, rows):
    lookup_df = table(
        spark, "key string, name string", [(None, "none"), ("a", "first")]
    )
    expected = [(*row, {None: "none", "a": "first"}.get(row[0])) for row in ROWS]
    assert_rows_equal(lookup_join(rows, lookup_df, ["key"], "left"), expected)


def test_latest_per_key_matches_top_row_in_descending_order(rows):
    expected = {row[0]: row for row in ROWS}.values()
    assert_rows_equal(latest_per_key(rows, ["key"], ["time"]), expected)
    assert_rows_equal(
        top_k_per_group(rows, ["key"], [desc("time")], 1).drop("place"), expected
    )
