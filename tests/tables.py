"""Test input tables. All values, including the corrupted text, are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INTEGER = pa.int64()
NUMBER = pa.float64()
_IDS = {"id1": TEXT, "id2": INTEGER, "id3": TEXT, "id4": TEXT, "id5": TEXT, "id6": TEXT}
_FEATURES = {
    "f1": NUMBER,
    "f2": NUMBER,
    "f3": INTEGER,
    "f4": TEXT,
    "f5": TEXT,
    "f6": TEXT,
}
SCHEMAS = {
    "train_data": {**_IDS, "y": TEXT, **_FEATURES},
    "test_data": {**_IDS, **_FEATURES},
    "add_event": dict(
        id2=INTEGER, id3=TEXT, id4=TEXT, id6=TEXT, id7=TEXT, logged_ms=INTEGER
    ),
    "add_trans": dict(
        id2=INTEGER, f367=NUMBER, f368=TEXT, f370=TEXT, id8=TEXT, posted_s=INTEGER
    ),
    "offer_metadata": dict(
        id3=TEXT, f376=NUMBER, id10=TEXT, terms=TEXT, starts_s=NUMBER, edited_us=INTEGER
    ),
    "submission_template": dict(id1=TEXT, id5=TEXT),
    "data_dictionary": dict(column_name=TEXT, description=TEXT, declared_type=TEXT),
}

NAN = float("nan")
INFINITY = float("inf")
EDGE_CASE_KEYS = [
    "x",
    "",
    "7.0",
    "9223372036854775808",
    "\t7",
    "7\n",
    "٧",
    "-3",
    "9223372036854775807",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "n/a",
    "2024",
    "2024-02-30",
    "2024-03-09 24:00:00",
    "2024-03-09 10:00:60",
    "2024-03-09 10:00",
    "2024-03-09 10:00:00Z",
    "2024-03-09 10:00:00.1234567",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59.999999",
    "9999-12-31 23:59:59.999999",
    " 2024-03-10 ",
    "2024-03-10T02:30:00.5",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "x",
    "NaN",
    "inf",
    "1d",
    "1,5",
    "0x1F",
    "1e999",
    " 1e3 ",
    "1.",
    ".5",
    "-0",
]
EDGE_CASE_SCORES = [None, NAN, INFINITY, -0.0, 0.07, 0.5, -2.0, 3.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "007",
    "null",
    "#comment",
    'a,"b"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    " padded ",
    "tab\t",
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\n",
    "﻿mark",
    "naïve 😀",
    "column_name",
    "long " * 5000,
]
CATEGORY_NAMES = ["Food", "food", "Food ", "", "Unknown", "10", "9", "ｚ", "😀", None]
PLACEMENTS = [
    "home",
    "HOME",
    "home#",
    "in app",
    "a.b",
    "tick`s",
    "${slot}",
    "",
    "Unknown",
    None,
]


def make_rows(columns: str, *rows: Sequence, **common_values: object) -> list[dict]:
    """Build row dicts for :func:`write_tables`, keyed by the space-separated ``columns``."""
    return [
        dict(zip(columns.split(), row, strict=True), **common_values) for row in rows
    ]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all seven tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with nulls, malformed values, duplicates and skewed keys.

    One customer and one offer each appear in about a third of the rows. Timestamps fall on a
    coarse grid around a daylight saving transition, producing many ties and many gaps of exactly
    thirty minutes, one day and one week.
    """
    rng = random.Random(seed)

    def generate_customer_id() -> int:
        return (
            999999
            if rng.random() < 0.35
            else rng.choice([*range(-1, 14), 2**40, 2**63 - 1])
        )

    def generate_offer_id() -> str:
        hot_key = rng.choice(["7", "007", " 7 ", "+7"])
        edge_case_key = rng.choice(EDGE_CASE_KEYS)
        return rng.choices(
            [hot_key, edge_case_key, str(rng.randrange(14))], [35, 10, 55]
        )[0]

    def generate_timestamp() -> str | None:
        if rng.random() < 0.12:
            return rng.choice(EDGE_CASE_TIMES)
        offset = timedelta(days=rng.choice([0, 1, 7, 8]), minutes=30 * rng.randrange(9))
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        return str(datetime(2024, 3, 2, 23) + offset + jitter)

    def generate_candidate(index: int, extra_placement: str) -> dict:
        return {
            "id1": rng.choice(["{}", "0{}", "é{}", "ｚ{}", "😀{}", ' {},"q"']).format(
                index
            ),
            "id2": generate_customer_id(),
            "id3": generate_offer_id(),
            "id4": generate_timestamp(),
            "id6": rng.choice([*PLACEMENTS, extra_placement]),
            "y": rng.choice(
                ["0"] * 9 + ["1", "1.0", " 2 ", "0.5", "-1.5", "1e30", "x", "", None]
            ),
            "f1": rng.choice([*EDGE_CASE_SCORES, *[rng.random()] * 6]),
            "f2": rng.choice([None, 1e9 + rng.randrange(1000)]),
            "f3": rng.choice([None, *range(5)]),
            "f4": rng.choice([*EDGE_CASE_NUMBERS, *[str(rng.randrange(50))] * 9]),
            "f5": "0.1",
        }

    def generate_event() -> dict:
        return {
            "id2": rng.choice([None, *[generate_customer_id()] * 12]),
            "id3": rng.choice([None, "55", *[generate_offer_id()] * 20]),
            "id4": generate_timestamp(),
            "id6": rng.choice(PLACEMENTS),
            "id7": generate_timestamp() if rng.random() < 0.3 else None,
            "logged_ms": rng.choice(
                [None, *[1_709_000_000_000 + rng.randrange(10**9)] * 9]
            ),
        }

    def generate_transaction() -> dict:
        return {
            "id2": rng.choice([None, 77, *[generate_customer_id()] * 20]),
            "f367": rng.choice(
                [None, NAN, INFINITY, 0.0, *[rng.randrange(-500, 9000) / 100] * 9]
            ),
            "f368": rng.choice(CATEGORY_NAMES),
            "f370": generate_timestamp(),
            "id8": rng.choice(CATEGORY_NAMES),
            "posted_s": rng.choice([None, *[1_709_000_000 + rng.randrange(10**6)] * 9]),
        }

    def generate_catalog_row(key: str) -> dict:
        return {
            "id3": key,
            "f376": rng.choice([None, NAN, 5.0, 10.0, 12.5]),
            "id10": rng.choice(CATEGORY_NAMES),
            "starts_s": rng.choice([None, NAN, 1.7e9 + rng.random() * 1e6]),
            "edited_us": rng.choice([None, 17 * 10**14, 17 * 10**14 + 1]),
        }

    test = [generate_candidate(index, "only in test") for index in range(150)]
    events = [generate_event() for _ in range(700)]
    transactions = [
        row
        for row in (generate_transaction() for _ in range(400))
        if row["id2"] not in (3, 4)
    ]
    click_without_impression = {"id2": 88, "id3": "40", "id7": ""}
    catalog_keys = [*map(str, range(11)), "007", "7", "2", "2", "x", "x", "40"]
    return {
        "train_data": [
            generate_candidate(index, "only in train") for index in range(300)
        ],
        "test_data": test,
        "add_event": [
            *events,
            *events[:40],
            *[events[0]] * 60,
            click_without_impression,
        ],
        "add_trans": [*transactions, *transactions[:20], {"id2": 4}],
        "offer_metadata": [generate_catalog_row(key) for key in catalog_keys],
        "submission_template": [
            *test[20:],
            *[test[30]] * 50,
            {"id1": "unknown"},
            {"id1": ""},
            {},
        ],
        "data_dictionary": [
            {"column_name": text, "description": description, "declared_type": text}
            for text, description in [
                *zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS)),
                (None, None),
                (None, None),
            ]
        ],
    }
