"""Tests for raw event cleaning: type casting, null handling and deduplication."""

import math

import pytest

from clickstrata.analytics import quality
from clickstrata.operators import cleaning
from clickstrata.operators.cleaning import NullPolicy
from clickstrata.sources.tables import load
from tests.builders import make_event_fields, make_raw_events, table
from tests.compare import assert_rows_equal, collect_rows

NAN = float("nan")


def make_typed_events(spark, *events):
    return cleaning.cast_events(make_raw_events(spark, *events))


def test_drops_only_rows_with_invalid_keys(spark):
    invalid_events = [
        make_event_fields(event_time="soon"),
        make_event_fields(user_id="guest"),
        make_event_fields(user_session=""),
    ]
    events_df = make_typed_events(
        spark,
        *invalid_events,
        make_event_fields(event_type=None),
        make_event_fields(price="12,50", product_id="x")
    )
    assert_rows_equal(
        cleaning.drop_null_keys(events_df).select("price", "product_id"), [(None, None)]
    )


def test_fills_missing_dimensions_with_unknown(spark):
    events_df = make_typed_events(
        spark,
        make_event_fields(brand="", category_code=None),
        make_event_fields(brand=" "),
    )
    filled_df = cleaning.fill_unknown(events_df).select("brand", "category_code")
    assert_rows_equal(filled_df, [("unknown", "unknown"), (" ", "garden.tools")])


def test_removes_duplicates_after_casting(spark):
    duplicates = [
        make_event_fields(user_id=user_id, price="NaN", product_id=None)
        for user_id in ("1", " 01", "+1")
    ]
    assert (
        cleaning.drop_duplicate_events(
            make_typed_events(spark, *duplicates, make_event_fields(brand="Acme"))
        ).count()
        == 2
    )


def test_existing_events_match_on_null_nan_and_signed_zero(spark):
    existing_df = make_typed_events(
        spark,
        make_event_fields(price="NaN"),
        make_event_fields(product_id=None),
        make_event_fields(price="0"),
    )
    redelivered = [
        make_event_fields(price="NaN"),
        make_event_fields(product_id=""),
        make_event_fields(price="-0.0"),
    ]
    new_df = cleaning.exclude_existing_events(
        make_typed_events(spark, *redelivered, make_event_fields(price="9")),
        existing_df,
    )
    assert_rows_equal(new_df.select("price"), [(9.0,)])


@pytest.mark.parametrize(
    ("before", "action", "after"),
    [
        ([], "keep", []),
        ([1.0, NAN], "keep", [1.0, NAN]),
        ([None, NAN] + [1.0] * 19, "drop", [NAN] + [1.0] * 19),
        ([None, NAN] + [1.0] * 18, "fill", [1.0] * 20),
        ([None, NAN, NAN, NAN, 1.0, 2.0, 9.0], "fill", [2.0] * 5 + [1.0, 9.0]),
        ([None, NAN], "fill", [None, NAN]),
    ],
)
def test_null_policy_switches_at_five_percent(spark, before, action, after):
    prices_df = table(spark, "price double", zip(before))
    policy = NullPolicy.measure(prices_df)
    assert policy.action == action
    assert_rows_equal(policy.apply(prices_df), zip(after))


def test_imputes_missing_prices_with_approximate_median(spark, large_sample_dir):
    effect_df = quality.price_policy_effect(
        load(spark, large_sample_dir, "late_events")
    )
    rows = collect_rows(effect_df.select("price_before", "price", "action"))
    observed_prices = sorted(
        before for before, *_ in rows if before is not None and not math.isnan(before)
    )
    (imputed_price,) = {after for before, after, _ in rows if before != after}
    assert {action for *_, action in rows} == {"fill"}
    assert sum(before == after for before, after, _ in rows) == len(observed_prices)
    assert (
        abs(observed_prices.index(imputed_price) - len(observed_prices) / 2)
        <= 0.01 * len(observed_prices) + 1
    )
