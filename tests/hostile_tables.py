"""Generate a deliberately corrupted copy of the sample tables for testing.

A hot key accounts for a third of each table and one row is heavily duplicated. Values include NaN,
infinities, integers above 2^53, nulls in every nullable column, and exact boundary timestamps.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from featureloom.plans import customers, deliveries, listings
from tests.support import at

_MICROSECOND = timedelta(microseconds=1)
_TIME_BOUNDARIES = [
    "2024-01-02",
    "2024-01-17",
    "2024-01-23",
    "2024-01-29",
    "2024-01-29 15:00",
    "2024-01-30",
]
_EDGE_CASE_TIMESTAMPS = [
    at(boundary) + offset
    for boundary in _TIME_BOUNDARIES
    for offset in (-_MICROSECOND, timedelta(), _MICROSECOND)
]
_EDGE_CASE_DOUBLES = [math.nan, math.inf, -math.inf, 0.0, -1.5, 1e-7]
_EDGE_CASE_VALUES = {
    "rent": [0, -1, 2**53 + 1, 2**53],
    "area_m2": _EDGE_CASE_DOUBLES,
    "ctr": _EDGE_CASE_DOUBLES,
    "inquiry_rate": _EDGE_CASE_DOUBLES,
    "popularity_score": _EDGE_CASE_DOUBLES,
    "rank": [-1, 0, 10**6],
    "user_id": ["", " "],
    "action": ["", "Inquiry", "favorite "],
    "timestamp": _EDGE_CASE_TIMESTAMPS,
    "feature_timestamp": _EDGE_CASE_TIMESTAMPS,
    "requested_at": _EDGE_CASE_TIMESTAMPS,
    "fetched_at": _EDGE_CASE_TIMESTAMPS,
}
_EDGE_CASE_IDS = [
    "",
    " padded ",
    "#1",
    'a "b", c',
    "back\\slash",
    "two\nlines",
    "\U0001f3e0",
    "NULL",
]

# Per table, the column groups that are set to a hot value in about a third of the rows.
_SKEWED_COLUMNS = {
    listings.MASTER: [
        ("property_id",),
        ("city", "ward", "layout", "walk_min", "age_years"),
    ],
    listings.SEARCH_LOG: [("property_id",), ("search_id",)],
    listings.PV_LOG: [("property_id",), ("user_id",)],
    listings.FAVORITE_LOG: [("property_id",), ("user_id",)],
    listings.HISTORY: [("property_id",)],
    listings.PRECOMPUTED: [("property_id",)],
    listings.LOOKUP_RESPONSES: [("property_id",)],
    listings.ONLINE_STORE: [],
    listings.EVENT_PLANS: [],
    listings.LOOKUP_REQUESTS: [],
}
_TABLES_WITH_DUPLICATES = (
    *listings.LISTINGS.raw_tables,
    listings.HISTORY,
    listings.PRECOMPUTED,
)
_UNCHANGED_TABLES = (
    deliveries.EXPORT_FILES,
    deliveries.LANDED_RECORDS,
    *customers.CUSTOMERS.raw_tables,
)


def write_corrupted_tables(source_dir: Path, target_dir: Path) -> None:
    """Write corrupted copies of the tables in `source_dir` to `target_dir`."""
    rng = random.Random(7)
    online_store = pq.read_table(source_dir / "online_store.parquet")
    hot_keys = {
        "property_id": online_store["property_id"][0].as_py(),
        "user_id": "crawler",
    }
    for table in (*_SKEWED_COLUMNS, *_UNCHANGED_TABLES):
        original = pq.read_table(source_dir / f"{table.name}.parquet")
        rows = original.to_pylist()
        if table in _SKEWED_COLUMNS:
            _corrupt(rows, table, {**rows[0], **hot_keys}, rng)
        rng.shuffle(rows)
        corrupted = pa.Table.from_pylist(rows, original.schema)
        pq.write_table(corrupted, target_dir / f"{table.name}.parquet")


def _corrupt(rows: list[dict], table, hot_values: dict, rng: random.Random) -> None:
    for row in rows:
        for columns in _SKEWED_COLUMNS[table]:
            if rng.random() < 1 / 3:
                row.update({name: hot_values[name] for name in columns})
        for field in table.fields:
            if field.name in _EDGE_CASE_VALUES and rng.random() < 0.08:
                row[field.name] = rng.choice(_EDGE_CASE_VALUES[field.name])
            elif not field.required and rng.random() < 0.04:
                row[field.name] = None
    if table in _TABLES_WITH_DUPLICATES:
        sampled_rows = rng.sample(rows, len(rows) // 40)
        rows += [
            {**row, "property_id": key}
            for row in sampled_rows
            for key in _EDGE_CASE_IDS
        ]
        rows += [rows[1]] * (len(rows) // 4)
