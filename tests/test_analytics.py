"""Tests for analytics edge cases and approximation error bounds."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from dialtone.analytics import agents, customers, results, traffic
from tests.support import MONDAY, call, make_calls_df, collect_tuples


@pytest.fixture(params=["medium_data", "awkward_data"])
def dataset(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, pq.read_table(f"{data_dir}/calls.parquet").to_pylist()


def test_follow_up_starts_strictly_after_callback_request_ends(spark):
    request = {"call_outcome": "callback_requested"}
    calls = [
        call("R1", 0, 600, **request),
        call("during", 5),
        call("at the end", 10),
        call("N2", 11),
        call("N1", 11, agent_id="other"),
        call("R2", 20, -3600, **request),
    ]
    follow_ups = customers.match_callback_follow_ups(make_calls_df(spark, calls)).drop(
        "customer_phone"
    )
    assert sorted(collect_tuples(follow_ups)) == [
        ("R1", "N1", "connected", 60, False),
        ("R2", None, None, None, None),
    ]


def test_attempt_number_is_unbounded_and_resets_after_connected_call(
    spark, like_a_cluster
):
    outcomes = ["dropped"] * 149 + ["connected"] + ["dropped"] * 50
    calls = [
        call(f"C{n}", n, call_outcome=outcome) for n, outcome in enumerate(outcomes)
    ]
    rates = customers.compute_attempt_connect_rates(make_calls_df(spark, calls))
    assert sorted(
        collect_tuples(rates.select("attempt_no", "total_calls", "connected_calls"))
    ) == [(n, 2 if n <= 50 else 1, int(n == 150)) for n in range(1, 151)]


def test_adjacent_calls_do_not_overlap(spark):
    calls = [
        call("A", 0, 600),
        call("inside", 2, 60),
        call("next", 10, 60.5),
        call("empty", 3, 0),
    ]
    busy_time = agents.compute_busy_time(make_calls_df(spark, calls)).drop(
        "agent_id", "call_date"
    )
    assert collect_tuples(busy_time) == [(3, 720.5, 660.5, 2)]


def test_long_running_call_counts_toward_later_peak_concurrency(spark):
    calls = [
        call("hung", 0, 90_000),
        call("A", 1440, 60),
        call("B", 1441, 60),
        call("C", 3000),
    ]
    hours = [MONDAY + timedelta(minutes=minutes) for minutes in (0, 1440, 3000)]
    assert sorted(
        collect_tuples(traffic.compute_peak_concurrency(make_calls_df(spark, calls)))
    ) == [
        (hours[0], 1, 1, hours[0]),
        (hours[1], 2, 2, hours[1]),
        (hours[2], 1, 1, hours[2]),
    ]


def test_median_is_exact_for_odd_counts_even_counts_and_duplicates(spark):
    amounts = {
        "Hindi": [1, 2, 900],
        "English": [1, 1, 4, 900],
        "Marathi": [1, 5, 5, 5, None],
    }
    calls = [
        call("C", language=language, amount_promised=amount)
        for language, values in amounts.items()
        for amount in values
    ]
    stats = results.compute_promise_stats(make_calls_df(spark, calls))
    medians = stats.select("language", "promised_median")
    assert dict(collect_tuples(medians)) == {"Hindi": 2, "English": 2.5, "Marathi": 5}
