"""Tests that sketches and samples stay within their stated error bounds of the exact results."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from clickstrata.analytics import queries, sketches, users
from clickstrata.sources.tables import load
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def events(large_sample_dir):
    return pd.read_parquet(f"{large_sample_dir}/silver_events.parquet")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_funnel_is_within_tolerance(spark, large_sample_dir, events):
    estimates = collect_rows(queries.approx_funnel(spark, large_sample_dir))
    assert sorted(estimates) == [
        (
            event_type,
            len(group),
            approx_count(group.user_id.nunique()),
            approx_count(group.session_id.nunique()),
        )
        for event_type, group in events.groupby("event_type")
    ]


def test_approx_price_quantiles_are_within_rank_error(spark, large_sample_dir, events):
    price_groups = (
        events[np.isfinite(events.price)].groupby(["category_code", "event_type"]).price
    )
    estimates = collect_rows(queries.approx_price_quantiles(spark, large_sample_dir))
    assert len(estimates) == price_groups.ngroups
    for category, event_type, count, *quantiles in estimates:
        prices = np.sort(price_groups.get_group((category, event_type)))
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            ranks = np.flatnonzero(prices == price) + 1
            assert np.abs(ranks - probability * count).min() <= 0.01 * count + 1


def test_reach_is_estimated_from_stored_sketches_only(
    spark, large_sample_dir, events, tmp_path
):
    sketches.write_daily_user_sketches(
        load(spark, large_sample_dir, "silver_events"), str(tmp_path)
    )
    sketches_df = spark.read.parquet(str(tmp_path))

    def compute_expected_reach(pdf, group_keys):
        counts = pdf.groupby(group_keys).agg(
            days=("event_date", "nunique"),
            events=("price", "size"),
            users=("user_id", "nunique"),
        )
        return [
            (*row[:-1], approx_count(row[-1]))
            for row in counts.reset_index().itertuples(index=False)
        ]

    with_week_pdf = events.assign(
        week=pd.to_datetime(events.event_date).dt.to_period("W").dt.start_time
    )
    expected_weekly = compute_expected_reach(
        with_week_pdf.assign(week=with_week_pdf.week.dt.date), ["week", "brand"]
    )
    assert sorted(collect_rows(sketches.weekly_reach(sketches_df))) == expected_weekly
    date_range = date(2025, 9, 10), date(2025, 10, 20)
    expected_in_range = compute_expected_reach(
        events[events.event_date.between(*date_range)], ["brand"]
    )
    assert (
        sorted(collect_rows(sketches.reach_between(sketches_df, *date_range)))
        == expected_in_range
    )


def test_approx_heavy_hitters_are_within_tolerance(spark, large_sample_dir):
    raw_pdf = pd.read_parquet(f"{large_sample_dir}/raw_events.parquet")
    heavy_hitters = collect_rows(queries.approx_heavy_hitters(spark, large_sample_dir))
    assert {row[-1] for row in heavy_hitters} == {len(raw_pdf)}
    for column in ("user_id", "product_id", "brand"):
        exact_shares = raw_pdf[column].value_counts().drop("", errors="ignore") / len(
            raw_pdf
        )
        estimated_shares = {
            value: count / len(raw_pdf)
            for name, value, count, _ in heavy_hitters
            if name == column
        }
        assert set(exact_shares[exact_shares >= 0.01].index) <= estimated_shares.keys()
        for value, share in estimated_shares.items():
            assert exact_shares[value] >= 0.005 and share == pytest.approx(
                exact_shares[value], abs=0.005
            )


def test_user_sample_keeps_all_events_per_user_and_is_subset_of_larger_sample(
    spark, large_sample_dir, events
):
    silver_df = load(spark, large_sample_dir, "silver_events")
    events_per_user = events.user_id.value_counts()
    counts_10pct = dict(
        collect_rows(
            queries.user_sample(spark, large_sample_dir).groupBy("user_id").count()
        )
    )
    counts_20pct = dict(
        collect_rows(
            users.sample(silver_df.repartition(3), 0.2).groupBy("user_id").count()
        )
    )
    assert (
        abs(len(counts_10pct) - 0.1 * len(events_per_user))
        <= 1.2 * math.sqrt(len(events_per_user)) + 1
    )
    assert (
        counts_10pct.items()
        <= counts_20pct.items()
        <= events_per_user.to_dict().items()
    )
