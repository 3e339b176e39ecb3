"""A small synthetic test dataset covering the edge cases found in real data.

Keys are skewed: a third of the rows share one file, call id, agent or phone. Times tie, overlap and
cross a daylight-saving gap, text needs escaping, and many payloads are deliberately malformed.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from dialtone.schema import CALL_FIELDS
from tests.support import ABSENT, ALL_TABLES, make_arrow_table, call

_EDGE_CASE_TEXTS = [
    " ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "५५",
    "}]{[",
    "😀",
    "～",
    "#x",
]
_EDGE_CASE_VALUES = [
    None,
    ABSENT,
    "",
    " ",
    0,
    7,
    -2.5,
    True,
    "true",
    "500",
    " hindi ",
    "ptp",
    [1, "é"],
]
_EDGE_CASE_VALUES += [
    {"z": 1, "a": None},
    "a: b; c",
    "2026-02-30T10:00:00",
    "2026-03-08T24:00",
    "2026",
]
_NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    '[{"call_id": "C1"}]',
    '{"call_id": "C1"} x',
]
_NON_OBJECT_PAYLOADS += [
    '{"call_id": "C1"',
    "{'call_id': 'C1'}",
    '{"call_id": "C1"}{"call_id": "C2"}',
]
_UNLOADABLE_OVERRIDES = [
    {"amount_promised": float("nan")},
    {"end_time": "?", "call_date": "?"},
]


def write_empty_dataset(output_dir: Path) -> str:
    for name, columns in ALL_TABLES.items():
        pq.write_table(make_arrow_table([], columns), output_dir / f"{name}.parquet")
    return str(output_dir)
