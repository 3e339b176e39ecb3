"""Tests for parsing and formatting ISO-8601 timestamps."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dialtone.functions.times import (
    floor_timestamp,
    format_iso_timestamp,
    written_clock,
    written_date,
    written_offset,
)
from dialtone.synthetic.damage import MALFORMED_TIMESTAMPS
from tests.support import frame, collect_tuples


def apply_to_values(spark, column_fn, values, data_type="string") -> dict:
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_tuples(df.select("value", column_fn(F.col("value")))))


def test_valid_timestamps_preserve_wall_clock_time(spark):
    expected = {
        "2026-07-18": datetime(2026, 7, 18),
        "2026-07-18T10": datetime(2026, 7, 18, 10),
        "2026-07-18T10Z": datetime(2026, 7, 18, 10),
        "2026-07-18T10:05+05:30": datetime(2026, 7, 18, 10, 5),
        "2026-07-18 10:05:06-23:59": datetime(2026, 7, 18, 10, 5, 6),
        "2026-07-18T10:05:06.9999999999": datetime(2026, 7, 18, 10, 5, 6, 999_999),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime.min,
    }
    assert apply_to_values(spark, written_clock, expected) == expected


def test_malformed_timestamps_parse_to_null(spark):
    lenient_formats = [
        "2026",
        "2026-07",
        "2026-7-8",
        "0000-01-01",
        " 2026-07-18",
        "2026-07-18T10:00\n",
    ]
    out_of_range = [
        "2026-02-29",
        "2026-07-18T24:00:00",
        "2026-07-18T10:00:60",
        "2026-07-18T10+24:00",
    ]
    unsupported = [
        "20260718T100000",
        "2026-W29-6",
        "२०२६-07-18",
        "2026-07-18Z",
        "2026-07-18T10:00:00.",
    ]
    values = [
        *MALFORMED_TIMESTAMPS,
        *lenient_formats,
        *out_of_range,
        *unsupported,
        "2026-07-18T10:00:00 UTC",
        None,
    ]
    assert apply_to_values(spark, written_clock, values) == dict.fromkeys(values)


def test_date_parsing_requires_valid_date_only_string(spark):
    actual = apply_to_values(
        spark, written_date, ["2026-07-18", "2026-07-18T10", "2026-7-18", "2026-02-30"]
    )
    assert [text for text, parsed_date in actual.items() if parsed_date] == [
        "2026-07-18"
    ]


def test_parses_utc_offsets(spark):
    expected = {
        "2026-07-18": timedelta(0),
        "2026-07-18T10:00": timedelta(0),
        "2026-07-18T10:00:00Z": timedelta(0),
        "2026-07-18T10+05:30": timedelta(minutes=330),
        "2026-07-18T10:00:00.5-00:45": timedelta(minutes=-45),
    }
    assert apply_to_values(spark, written_offset, expected) == expected


def test_iso_format_includes_fractional_seconds_only_when_nonzero(spark):
    timestamps = [datetime(2026, 3, 8, 2, 30, 0, micros) for micros in (0, 1, 900_000)]
    timestamps.append(datetime.min)
    actual = apply_to_values(
        spark,
        lambda col: format_iso_timestamp(col, "+05:30"),
        timestamps,
        "timestamp_ntz",
    )
    assert actual == {ts: ts.isoformat() + "+05:30" for ts in timestamps}


def test_floor_timestamp_ignores_session_time_zone(spark):
    expected = {
        datetime(2026, 3, 8, 2, 59, 59, 999_999): datetime(2026, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 29, 59, 500_000): datetime(1969, 12, 31, 23, 0),
    }
    actual = apply_to_values(
        spark, lambda col: floor_timestamp(col, 30), expected, "timestamp_ntz"
    )
    assert actual == expected
