"""Test sessionization against a sequential scan of each user's sorted events."""

import random
from collections import Counter

import pytest

from clickstrata.operators.sessions import Sessionizer, sessionize
from tests.builders import at, table
from tests.compare import assert_rows_equal, collect_rows

EVENTS_SCHEMA = "user_id bigint, event_time timestamp"


def make_events_df(spark, events):
    return table(spark, EVENTS_SCHEMA, [(user, at(second)) for user, second in events])


def compute_reference_sessions(events, gap):
    session_numbers = Counter()
    last_seen = {}
    rows = []
    for user, second in sorted(events):
        session_numbers[user] += user not in last_seen or second - last_seen[user] > gap
        last_seen[user] = second
        rows.append((user, at(second), f"{user}_{session_numbers[user]}"))
    return rows


def generate_random_events(gap):
    rng = random.Random(gap)
    elapsed_seconds = Counter()
    events = []
    for _ in range(500):
        user = rng.choice([-1, -1, 2, 2**40])
        elapsed_seconds[user] += rng.choice(
            [0, 1, gap // 2, gap, gap, gap + 1, 3 * gap]
        )
        events.append((user, elapsed_seconds[user]))
    return rng.sample(events, len(events))


@pytest.mark.parametrize(
    ("seconds", "numbers"),
    [
        ([0, 1200, 5400], [1, 1, 2]),
        ([0, 1800, 3601], [1, 1, 2]),
        ([0.1, 1800.9], [1, 1]),
        ([43199, 43199, 43200], [1, 1, 1]),
    ],
    ids=["long pause", "exactly the gap", "whole seconds", "ties and midnight"],
)
def test_session_boundaries(spark, seconds, numbers):
    sessionized_df = sessionize(
        make_events_df(spark, [(7, second) for second in seconds])
    )
    assert [row[-1] for row in sorted(collect_rows(sessionized_df))] == [
        f"7_{number}" for number in numbers
    ]


@pytest.mark.parametrize("gap", [0, 7, 1800])
def test_time_bucketed_sessionization_matches_reference(spark, gap):
    events = generate_random_events(gap)
    assert_rows_equal(
        Sessionizer(gap).assign(make_events_df(spark, events)),
        compute_reference_sessions(events, gap),
    )


@pytest.mark.parametrize("crowded", [0, 4, 1000])
def test_assign_distinct_matches_reference_for_any_skew_threshold(spark, crowded):
    events = generate_random_events(1800)
    sessionized_df = Sessionizer().assign_distinct(
        make_events_df(spark, events), crowded=crowded
    )
    assert_rows_equal(sessionized_df, compute_reference_sessions(set(events), 1800))


def test_assign_distinct_handles_over_a_thousand_hot_buckets(spark):
    events = [(user, 0) for user in range(1100)]
    sessionized_df = Sessionizer().assign_distinct(
        make_events_df(spark, events * 2), crowded=1
    )
    assert_rows_equal(sessionized_df, compute_reference_sessions(events, 1800))


def test_session_numbering_continues_from_previous_state(spark):
    rows = compute_reference_sessions(generate_random_events(1800), 1800)
    cutoff = at(100_000)
    sessionizer = Sessionizer()
    history_df = table(
        spark,
        f"{EVENTS_SCHEMA}, session_id string",
        [row for row in rows if row[1] <= cutoff],
    )
    expected = [row for row in rows if row[1] > cutoff]
    new_events_df = table(spark, EVENTS_SCHEMA, [row[:2] for row in expected])
    assert_rows_equal(
        sessionizer.assign(new_events_df, sessionizer.standing(history_df)), expected
    )


def test_events_with_null_user_or_time_get_null_session_id(spark):
    events_df = table(
        spark, "who string, seen timestamp", [(None, at(0)), ("a", None), ("a", at(0))]
    )
    sessionized_df = Sessionizer(user="who", time="seen").assign(events_df)
    assert_rows_equal(sessionized_df.select("session_id"), [(None,), (None,), ("a_1",)])


def test_rejects_negative_gap():
    with pytest.raises(ValueError, match="negative"):
        Sessionizer(-1)
