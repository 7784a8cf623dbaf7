"""Small input tables covering edge cases that can occur in real data.

All data is synthetic, including the deliberately corrupted values. One hot user accounts for a
third of the rows, timestamps include ties and boundary values, and prices include infinity and NaN.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickstrata.schema import EVENT_COLUMNS
from clickstrata.sources.tables import SCHEMAS

START = datetime(2025, 9, 26, 22, tzinfo=UTC)
HOT_USER = -7

EVENT_TYPES = (
    ["view"] * 6 + ["cart"] * 3 + ["purchase"] * 3 + ["View", "cart ", "uncart"]
)
BRANDS = [
    "acme",
    "Acme",
    " acme ",
    "unknown",
    'a "b", c',
    "d\\n\\",
    "é",
    "e\u0301",
    "🌿",
    "ﬁ",
    '"',
]
CATEGORIES = [
    "a",
    "a.b",
    "a.b.c",
    "a..d",
    "A.b",
    "b.",
    ".c",
    "unknown",
    "é.x",
    "z.y.x.w.v",
]
PRICES = [1.1, 1.1, 2.5, 2.5, 19.99, 250.0, 0.0, -3.25] * 6 + [
    float("nan"),
    float("inf"),
]
EVENT_GAPS_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    300,
    900,
    1799,
    1800,
    1800,
    1801,
    3599,
    3600,
    7200,
    86400,
    604800,
]
DIRTY_VALUES = {
    "event_time": [
        "2025-02-30 10:00:00",
        "2025-11-01T10:00:00",
        "2025-11-01 24:00:00 UTC",
        "soon",
    ],
    "event_type": [" ", "null"],
    "product_id": [" 007 ", "+3", "1.0", "9223372036854775808", "\t4"],
    "category_id": ["-9223372036854775808", "1e3"],
    "category_code": [" "],
    "brand": ["null", "#hash", "x" * 5000],
    "price": ["12,50", "1e1", " .5 ", "3f", "0x1p3", "-Infinity"],
    "user_id": ["guest", " 0003", "4 "],
    "user_session": ["  "],
}


def _events(rng: random.Random, start: datetime, users: int, each: int) -> list[tuple]:
    events = []
    for user_id in [HOT_USER, *range(users)]:
        event_time = start + timedelta(days=rng.choice([0, 0, 9, 30]))
        session_number = 1
        is_hot_user = user_id == HOT_USER
        event_types = (
            [event_type for event_type in EVENT_TYPES if event_type != "purchase"]
            if user_id == 0
            else EVENT_TYPES
        )
        event_count = (
            users * each // 2
            if is_hot_user
            else 120 if user_id == 0 else rng.randint(1, 2 * each)
        )
        for _ in range(event_count):
            gap_seconds = rng.choice(
                EVENT_GAPS_SECONDS[:10] if user_id <= 0 else EVENT_GAPS_SECONDS
            )
            event_time = event_time + timedelta(seconds=gap_seconds)
            session_number = session_number + (gap_seconds > 1800)
            product_id = rng.choice([None, *range(1, 40 if is_hot_user else 12)])
            category_id = rng.choice([None, 2**60 + (product_id or 0) % 3])
            user_session = f"token-{user_id + (rng.random() < 0.03)}-{session_number + (rng.random() < 0.1)}"
            # Simulate a faulty load: user 1's sessions overlap and their IDs collide with user 2's.
            session_id = (
                f"2_{rng.randint(1, 9)}"
                if user_id == 1
                else f"{user_id}_{session_number}"
            )
            product_attrs = (
                rng.choice(CATEGORIES),
                rng.choice(BRANDS),
                rng.choice(PRICES),
            )
            event_type = rng.choice(event_types)
            events.append(
                (
                    event_time,
                    event_type,
                    product_id,
                    category_id,
                    *product_attrs,
                    user_id,
                    user_session,
                    session_id,
                )
            )
    return list({repr(event[:9]): event for event in events}.values())


def _format_raw_event(event: tuple) -> list[str | None]:
    event_time, *rest = event[:9]
    replacements = {"nan": "NaN", "inf": "Infinity", "None": None, "unknown": None}
    return [
        f"{event_time:%Y-%m-%d %H:%M:%S} UTC",
        *(replacements.get(text, text) for text in map(str, rest)),
    ]


def _generate_dirty_rows(
    rng: random.Random, events: list[tuple]
) -> list[list[str | None]]:
    rows = [[None] * 9, [""] * 9, list(EVENT_COLUMNS)]
    for event in events:
        row = _format_raw_event(event)
        if rng.random() < 0.1:
            rows += [list(row), [row[0].removesuffix(" UTC"), *row[1:]]]
        if rng.random() < 0.25:
            column_index = rng.randrange(9)
            row[column_index] = rng.choice(
                [None, "", *DIRTY_VALUES[EVENT_COLUMNS[column_index]]]
            )
        rows.append(row)
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    invalid_payloads = [
        None,
        "",
        "[]",
        "null",
        "ping",
        "{}",
        '{"event_type":"view"} tail',
        '[{"a":"b"}]',
    ]
    messages = [(START, payload) for payload in invalid_payloads]
    for event in _events(rng, START, users=12, each=20):
        for row in _generate_dirty_rows(rng, [event])[3:]:
            fields = dict(rng.sample(list(zip(EVENT_COLUMNS, row, strict=True)), 9))
            payload = json.dumps({"client": {"price": "hidden"}, **fields})
            delay = rng.choice(
                [0, 0.25, 2.000001, 45, 599, 600, 600, 600.001, 90000, -0.5, -90000]
            )
            truncate_at = -5 if rng.random() < 0.03 else None
            messages.append(
                (event[0] + timedelta(seconds=delay), payload[:truncate_at])
            )
    offsets = rng.sample(range(10 * len(messages)), len(messages))
    return [
        (offset, *message) for offset, message in zip(offsets, messages, strict=True)
    ]


def _generate_timings(rng: random.Random) -> list[tuple]:
    return [
        (
            f"2025-10-{rng.randint(1, 6):02d} 03:00:00",
            rng.choice(["load", "Load", 'say "hi", twice']),
            rng.choice(
                [
                    "baseline",
                    "baseline",
                    "optimized",
                    "optimized",
                    "Baseline",
                    "v.2",
                    None,
                ]
            ),
            rng.choice(["TOTAL", "read", "Write", "écrire", " pad "]),
            rng.choice(
                [
                    None,
                    "n/a",
                    "0.0",
                    " 2.50 ",
                    "NaN",
                    *[f"{rng.uniform(1, 99):.2f}"] * 5,
                ]
            ),
        )
        for _ in range(400)
    ]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet; tables missing from `tables` are written empty."""
    for name, declared_schema in SCHEMAS.items():
        schema = (
            StructType.fromDDL(declared_schema)
            if isinstance(declared_schema, str)
            else declared_schema
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
