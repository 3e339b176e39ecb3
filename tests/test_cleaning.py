"""Tests for derived column boundaries and call deduplication."""

from dialtone.cleaning.stage import count_buckets, summarise_cleaning
from dialtone.cleaning.versions import (
    find_conflicting_versions,
    get_latest_versions,
    cluster_resent_calls,
)
from dialtone.schema import VALID_RECORDS
from tests.support import frame, record, collect_tuples

# Raw start and end in 2026, then expected IST start, duration (s), bucket, hour and weekend flag.
BOUNDARY_CASES = [
    ("07-03T18:29:59", "07-03T18:30:58", "07-03T23:59:59", 59, "short", 23, False),
    ("07-03T18:30:00", "07-03T18:31:00", "07-04T00:00:00", 60, "medium", 0, True),
    ("07-05T18:29:00", "07-05T18:34:00", "07-05T23:59:00", 300, "medium", 23, True),
    ("07-05T18:30:00", "07-05T18:35:01", "07-06T00:00:00", 301, "long", 0, False),
    ("07-01T10:00:00", "07-01T10:05:00.500", "07-01T15:30:00", 300, "long", 15, False),
    (
        "07-01T10:00:00.900",
        "07-01T10:01:00.100",
        "07-01T15:30:00.900000",
        59,
        "short",
        15,
        False,
    ),
    (
        "07-01T10:00:00+05:30",
        "07-01T05:00:00.5Z",
        "07-01T15:30:00",
        -17999,
        "short",
        15,
        False,
    ),
    ("03-07T21:00:00", "03-07T21:02:00", "03-08T02:30:00", 120, "medium", 2, True),
    ("03-07T21:28:00", "03-07T21:33:00.500", "03-08T02:58:00", 300, "long", 2, True),
]


def make_valid_df(spark, records):
    return frame(
        spark, [row | {"seq": seq} for seq, row in enumerate(records)], VALID_RECORDS
    )


def test_deduplication_keeps_latest_start_and_breaks_ties_by_lowest_seq(spark):
    start_times = [
        "2026-07-01T08:00",
        "2026-07-01T09:00+05:30",
        "2026-07-01 09:00:00.0000001",
    ]
    records = [record(start_time=start) for start in start_times]
    records.append(record(start_time="2026-07-01T09:30", end_time="broken"))
    latest_df = get_latest_versions(make_valid_df(spark, records), count_as="versions")
    assert collect_tuples(latest_df.select("seq", "start_time", "versions")) == [
        (1, start_times[1], 3)
    ]
    assert collect_tuples(get_latest_versions(latest_df)) == collect_tuples(latest_df)


def test_summary_and_histogram_count_deduplicated_calls(spark):
    long_duration = {"end_time": "2026-07-01T11:00:00"}
    records = [
        record(call_id="A", amount_promised=None, start_time="2026-07-01T09:00:00"),
        record(call_id="A", **long_duration),
        record(call_id="B", amount_promised=None, **long_duration),
    ]
    assert collect_tuples(summarise_cleaning(make_valid_df(spark, records))) == [
        (3, 2, 1, 1)
    ]
    histogram = collect_tuples(count_buckets(make_valid_df(spark, records)))
    assert histogram == [("short", 1, 0), ("medium", 2, 0), ("long", 3, 2)]


def test_conflict_detection_is_null_safe_and_ignores_notes(spark):
    records = [record(), record(amount_promised=None, language="Marathi"), record()]
    records += [
        record(call_id="B", amount_promised=None, notes=notes) for notes in ("x", "y")
    ]
    conflicts = collect_tuples(find_conflicting_versions(make_valid_df(spark, records)))
    assert conflicts == [("C1", 3, 2, "language,amount_promised", 0, 2)]


def test_resent_calls_cluster_transitively_across_corrections(spark):
    versions = [("C9", "08:00"), ("C5", "08:00:00Z"), ("C5", "09:00"), ("C10", "09:00")]
    versions += [("D", "07:00"), ("E", "broken"), ("F", "broken")]
    records = [
        record(call_id=call_id, start_time=f"2026-07-01T{start}")
        for call_id, start in versions
    ]
    assert sorted(
        collect_tuples(cluster_resent_calls(make_valid_df(spark, records)))
    ) == [
        *[(call_id, "C10", 3) for call_id in ("C10", "C5", "C9")],
        *[(call_id, call_id, 1) for call_id in "DEF"],
    ]
