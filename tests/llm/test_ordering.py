"""Tests for prefix sums in random order on skewed data, where a third of the rows share a key."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from clickstrata.llm import ordering
from tests.compare import assert_rows_equal

N_ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    """Rows with two skewed keys in one range, and regular keys before, between and after them."""
    row_id = col("id")
    key = (
        when(row_id < 10, row_id)
        .when(row_id % 3 == 0, 3)
        .when(row_id % 5 == 0, 6)
        .otherwise(xxhash64(row_id))
    )
    columns = {
        "key": key,
        "size": pmod(key, lit(7)),
        "source": when(row_id % 4 > 0, "web"),
    }
    return spark.range(N_ROWS, numPartitions=6).withColumns(columns).drop("id")


@pytest.fixture(scope="module")
def crowded(rows):
    return ordering.find_skewed_keys(rows)


def test_skewed_keys_are_split_across_cells(rows, crowded):
    cell_counts = ordering.with_cells(rows, crowded).groupBy(*ordering.CELL_KEY).count()
    assert cell_counts.agg(F.max("count")).first()[0] < N_ROWS / 12


def test_offsets_match_reference_prefix_sum(rows, crowded):
    all_rows, expected = rows.collect(), []
    for source in ("web", None):
        sorted_rows = sorted(
            (row.key, row.size) for row in all_rows if row.source == source
        )
        offsets = accumulate((size for _, size in sorted_rows), initial=0)
        expected += [
            (*row, source, offset) for row, offset in zip(sorted_rows, offsets)
        ]
    assert_rows_equal(ordering.with_offsets(rows, crowded, ["source"]), expected)
