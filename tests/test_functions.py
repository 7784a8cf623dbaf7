"""Tests for parsers, payloads and UTC date functions against plain Python, on synthetic input."""

import json
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, explode, inline

from clickstrata.functions import utc
from clickstrata.functions.parsing import parse_id, parse_number, parse_time
from clickstrata.functions.payloads import decode_payload, encode_payload
from clickstrata.schema import EVENT_COLUMNS
from clickstrata.session import settings
from tests.builders import make_event_fields, make_raw_events, table
from tests.compare import assert_rows_equal, collect_rows


def expected_time(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)(?: UTC)?", text, re.ASCII
    )
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def expected_id(text):
    is_valid = re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_valid else None


def expected_number(text):
    trimmed = text.strip(" ")
    if trimmed not in ("NaN", "Infinity", "+Infinity", "-Infinity") and trimmed.strip(
        "0123456789+-.eE"
    ):
        return None
    try:
        return float(trimmed)
    except ValueError:
        return None


def fuzz_strings(seeds, count=8000):
    """Return the seeds plus variants with up to three characters replaced, inserted or deleted."""
    rng, texts = random.Random(0), set(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            replacement = rng.choice([*"0019 ::--+..,TZexfdp\t\n\x7f٣", "", "", "", ""])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        texts.add(text)
    return sorted(texts)


TIMES = ["2024-02-29 23:59:59 UTC", "2025-11-11 11:11:11 UTC", "1969-12-31 00:00:01"]
MALFORMED_TIMES = [
    "2025-11-01 1:2:3.45 UTC",
    "12025-1-01 10:00:00 UTC",
    "2025-11-01 10:00:0Z UTC",
]
IDS = ["9223372036854775807", "-9223372036854775808", " 007 ", "12", "1.0"]
NUMBERS = ["12.50", "1e3", " -.5 ", "0x1p3", "NaN", "Infinity", "1e999"]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "expected", "seeds"),
    [
        (parse_time, expected_time, TIMES + MALFORMED_TIMES),
        (parse_id, expected_id, IDS),
        (parse_number, expected_number, NUMBERS),
    ],
)
def test_parser_matches_reference_on_fuzzed_input(spark, parse, expected, seeds, ansi):
    texts = fuzz_strings(seeds)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = table(spark, "text string", zip(texts)).select(
            "text", parse(col("text"))
        )
        assert_rows_equal(parsed_df, [(text, expected(text)) for text in texts])


def test_payload_round_trip_preserves_all_values(spark):
    all_null_event = dict.fromkeys(EVENT_COLUMNS)
    events_df = make_raw_events(
        spark,
        make_event_fields(brand=' "é" \\ \n🌿', price=None),
        make_event_fields(user_id=""),
        all_null_event,
    )
    decoded_df = events_df.select(inline(decode_payload(encode_payload())))
    assert_rows_equal(decoded_df.select(*EVENT_COLUMNS), events_df)


def test_decode_payload_accepts_only_single_json_object(spark):
    valid_payloads = [
        "{}",
        ' {"brand": "a"}\n',
        json.dumps({"more": {"brand": [1]}, "seal": "x"}),
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        "[{}]",
        "{},{}",
        "{}]",
        "{} x",
        "{",
        "{'a': 1}",
    ]
    payloads_df = table(spark, "payload string", zip(valid_payloads + invalid_payloads))
    decoded_df = payloads_df.select("payload", explode(decode_payload(col("payload"))))
    assert_rows_equal(decoded_df.select("payload"), zip(valid_payloads))


def test_date_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 20) + timedelta(seconds=50_399 * step) for step in range(50)
    ]
    day = utc.day_of("time")
    date_parts = day, utc.hour_of("time"), utc.weekday_name(day), utc.week_start(day)
    assert collect_rows(
        table(spark, "time timestamp", zip(timestamps)).select(*date_parts)
    ) == [
        (ts.date(), ts.hour, ts.ctime()[:3], ts.date() - timedelta(ts.weekday()))
        for ts in timestamps
    ]
