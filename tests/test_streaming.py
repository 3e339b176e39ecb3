"""Tests for crash recovery, batch replay and out-of-order data in streaming jobs."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dialtone.loading.sql import LOADED_CALLS
from dialtone.schema import CALL_LOGS, CALLS
from dialtone.sources.dataset import read_table
from dialtone.streaming import sql
from dialtone.streaming.live_reports import (
    AgentSessions,
    FaultMonitor,
    HourlyRates,
    OpenCallbacks,
)
from dialtone.streaming.stages import StreamingIngest
from tests.support import MONDAY, call, frame, make_raw_rows, record, collect_tuples


class StreamingJobHarness:
    """Feed batches to a streaming job, recreating it on each start so only persisted state is used."""

    def __init__(self, spark, base_dir, job_class, columns):
        self.spark = spark
        self.columns = columns
        self.inbox = str(base_dir / "inbox")
        self.new_job = lambda: job_class(spark, str(base_dir / "job"))

    def deliver(self, rows, crash_after_storing=False) -> list[tuple]:
        frame(self.spark, rows, self.columns).write.mode("append").parquet(self.inbox)
        stream_df = self.spark.readStream.schema(self.columns).parquet(self.inbox)
        if crash_after_storing:
            failing_job = self.new_job()

            def store_then_crash(batch_df, batch_id):
                self.new_job().store(batch_df, batch_id)
                raise RuntimeError("power cut")

            failing_job.store = store_then_crash
            with pytest.raises(StreamingQueryException, match="power cut"):
                failing_job.start(stream_df).awaitTermination()
        self.new_job().start(stream_df).awaitTermination()
        return sorted(collect_tuples(self.new_job().result()))


def test_ingest_detects_duplicate_ids_across_files_and_crashes(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, StreamingIngest, CALL_LOGS)
    harness.deliver(make_raw_rows([record(), record(call_id="B", agent_id="")], "a"))
    second_batch = make_raw_rows(
        [record(agent_id=""), record(call_id="B"), record(call_id="B")], "b", 3
    )
    assert harness.deliver(second_batch, crash_after_storing=True) == [
        (1, "a", "C1", True, ""),
        (2, "a", "B", False, "missing field: agent_id"),
        (3, "b", "C1", False, "missing field: agent_id; duplicate call_id: C1"),
        (4, "b", "B", True, ""),
        (5, "b", "B", False, "duplicate call_id: B"),
    ]
    logs_df = harness.new_job().output.read_logs()
    counts_df = logs_df.select("batch", "total_records", "valid_count", "invalid_count")
    assert sorted(collect_tuples(counts_df)) == [(0, 2, 1, 1), (1, 3, 1, 2)]


def test_hourly_rates_count_each_call_once_regardless_of_lateness(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, HourlyRates, CALL_LOGS)
    next_year = {"start_time": "2027-07-01T11:00:00", "end_time": "2027-07-01T11:05:00"}
    first_batch = [
        record(),
        record(call_outcome="dropped"),
        record(call_id="B", **next_year),
    ]
    harness.deliver(make_raw_rows(first_batch))
    harness.deliver(make_raw_rows([record(call_id="B")], first_seq=4))
    late_batch = make_raw_rows(
        [record(), record(call_id="C", call_outcome="callback_requested")], first_seq=5
    )
    assert [
        row[1:] for row in harness.deliver(late_batch, crash_after_storing=True)
    ] == [
        (15, "Hindi", 2, 1, 1, 50.0, 50.0),
        (16, "Hindi", 1, 1, 0, 100.0, 0.0),
    ]


def test_hourly_rates_include_out_of_order_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, HourlyRates, CALL_LOGS)
    harness.deliver(make_raw_rows([record()], first_seq=10))
    earlier_batch = make_raw_rows([record(call_id="A"), record(call_id="B"), record()])
    assert [
        row[3] for row in harness.deliver(earlier_batch, crash_after_storing=True)
    ] == [3]


def test_fault_monitor_counts_each_record_in_four_sliding_windows_after_crash(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, FaultMonitor, CALL_LOGS)
    harness.deliver(make_raw_rows([record(), record()]))
    invalid_batch = make_raw_rows([None, record(language="")], first_seq=3)
    assert harness.deliver(invalid_batch, crash_after_storing=True) == [
        (MONDAY - timedelta(minutes=offset), 4, 2, 1, 50.0)
        for offset in (45, 30, 15, 0)
    ]


def test_late_call_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, AgentSessions, CALLS)
    just_past_gap = MONDAY + timedelta(minutes=90, microseconds=1)
    assert (
        len(harness.deliver([call("A", 0), call("C", 60), call("D", just_past_gap)]))
        == 3
    )
    assert harness.deliver(
        [call("B", 30, call_outcome="dropped")], crash_after_storing=True
    ) == [
        ("AGT_001", MONDAY, MONDAY + timedelta(hours=1), 3, 2),
        ("AGT_001", just_past_gap, just_past_gap, 1, 1),
    ]


def test_open_callbacks_are_closed_by_later_connected_call(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, OpenCallbacks, CALLS)
    requests = [call(f"R{m}", m, call_outcome="callback_requested") for m in (1, 5, 9)]
    assert [row[1:4] for row in harness.deliver([*requests[1:], call("A", 9)])] == [
        (1, MONDAY + timedelta(minutes=9), "R9")
    ]
    assert harness.deliver([call("B", 10)], crash_after_storing=True) == []
    assert harness.deliver(requests[:1]) == []
