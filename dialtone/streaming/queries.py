"""Queries that run streaming jobs on a dataset. Each takes a SparkSession and the dataset path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.times import to_ordinal_seconds
from dialtone.session import scratch_folder
from dialtone.sources.dataset import read_call_logs, read_calls, read_table
from dialtone.sources.warehouse import Warehouse
from dialtone.streaming.job import StreamingJob
from dialtone.streaming.live_reports import (
    AgentSessions,
    FaultMonitor,
    HourlyRates,
    OpenCallbacks,
)
from dialtone.streaming.replay import replay
from dialtone.streaming.stages import StreamingIngest, StreamingLoad


def _replay_raw_records(job: StreamingJob, data_dir: str) -> DataFrame:
    return replay(job, read_call_logs(job.spark, data_dir), F.col("seq"))


def _replay_calls(job: StreamingJob, data_dir: str) -> DataFrame:
    """Replay calls in end-time order.

    A call is reported when it ends, so long calls arrive after others that started later.
    """
    calls = read_calls(job.spark, data_dir).select(
        "call_id",
        "agent_id",
        "customer_phone",
        "start_time",
        "end_time",
        "call_outcome",
    )
    return replay(job, calls, to_ordinal_seconds(F.col("end_time")))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of raw records, deduplicating call IDs across batches and restarts."""
    return _replay_raw_records(
        StreamingIngest(spark, scratch_folder(spark, "ingest")), data_dir
    )


def stream_load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert clean records in load-date order into a copy of the calls table and return it."""
    job = StreamingLoad(spark, Warehouse(spark, data_dir).scratch_copy("calls").root)
    records = read_table(spark, data_dir, "clean_records").drop("notes")
    return replay(job, records, F.unix_date("load_date"))


def stream_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute connect and callback rates per hour and language from raw records."""
    return _replay_raw_records(
        HourlyRates(spark, scratch_folder(spark, "rates")), data_dir
    )


def stream_fault_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of invalid records in sliding one-hour windows of arrival time."""
    return _replay_raw_records(
        FaultMonitor(spark, scratch_folder(spark, "faults")), data_dir
    )


def stream_agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the call stream per agent, splitting on start-time gaps of over 30 minutes."""
    return _replay_calls(
        AgentSessions(spark, scratch_folder(spark, "sessions")), data_dir
    )


def stream_open_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track customers who requested a callback and have not been reached since."""
    return _replay_calls(
        OpenCallbacks(spark, scratch_folder(spark, "callbacks")), data_dir
    )
