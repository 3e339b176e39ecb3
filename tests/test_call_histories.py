"""Tests for customer and call history analyses, using synthetic calls and hand-computed results."""

import pytest

from dialtone import schema
from dialtone.analytics import customers
from dialtone.cleaning.checks import find_utc_offset_errors
from dialtone.loading.changes import build_change_log
from tests.support import (
    call,
    make_calls_df,
    make_clean_record,
    frame,
    record,
    collect_tuples,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def history(spark):
    missed = {
        "call_outcome": "no_answer",
        "disposition_code": "BUSY",
        "amount_promised": 0.0,
    }
    missed |= {"is_amount_imputed": True}
    calls = [
        call("A", 0),
        call(
            "B",
            MINUTES_PER_DAY,
            **missed | {"disposition_code": "DNC", "retry_flag": True}
        ),
        call("C", MINUTES_PER_DAY, **missed | {"retry_flag": True}),
        call("D", 3 * MINUTES_PER_DAY, **missed),
    ]
    return make_calls_df(spark, calls)


def test_only_calls_strictly_after_opt_out_are_violations(history):
    violations_df = customers.find_calls_after_opt_out(history).select(
        "call_id", "dnc_call_id", "days_after"
    )
    assert collect_tuples(violations_df) == [("D", "B", 2)]


def test_customer_status_uses_latest_non_imputed_promise(history):
    status_df = customers.get_customer_status(history).drop(
        "first_call_at", "last_call_at"
    )
    assert collect_tuples(status_df.drop("customer_phone")) == [
        (4, "no_answer", "BUSY", 1500.0, 3, True)
    ]


def test_call_limit_window_excludes_lower_bound(history):
    over_limit_df = customers.find_calls_over_limit(history, limit=1, days=2)
    assert sorted(
        collect_tuples(over_limit_df.select("call_id", "calls_in_window"))
    ) == [("B", 2), ("C", 3)]


def test_call_after_failed_call_counts_as_redial(history):
    assert collect_tuples(customers.count_retry_flag_errors(history)) == [
        ("AGT_001", 4, 2, 1, 1, 50.0)
    ]


def test_change_log_compares_each_row_with_previous_version(spark):
    incoming_calls = [call("A"), call("A", language="English"), call("B")]
    records_df = frame(
        spark,
        [make_clean_record(*pair) for pair in enumerate(incoming_calls)],
        schema.CLEAN_RECORDS,
    )
    change_log_df = build_change_log(make_calls_df(spark, [call("A")]), records_df)
    assert sorted(
        collect_tuples(
            change_log_df.select("seq", "action", "changed_columns", "is_final")
        )
    ) == [
        (0, "unchanged", "", False),
        (1, "update", "language", True),
        (2, "insert", "", True),
    ]


def test_dropped_utc_offset_can_change_date_and_duration_bucket(spark):
    offset_record = record(
        start_time="2026-07-01T20:00:00+05:30", end_time="2026-07-01T14:32:00Z"
    )
    rows = [offset_record | {"seq": 1}, record(call_id="in UTC") | {"seq": 2}]
    errors_df = find_utc_offset_errors(frame(spark, rows, schema.VALID_RECORDS))
    assert collect_tuples(errors_df.drop("stored_start", "true_start")) == [
        ("C1", -19680, 120, True, True)
    ]
