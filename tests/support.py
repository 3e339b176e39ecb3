"""Test data builders and assertion helpers. All calls and phone numbers are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialtone import schema
from dialtone.sources.dataset import TABLE_SCHEMAS

ALL_TABLES = {
    **TABLE_SCHEMAS,
    "calls": schema.CALLS,
    "ingestion_log": schema.INGESTION_LOG,
}
ABSENT = object()
MONDAY = datetime(2026, 3, 2, 10, 0)


def record(**overrides) -> dict:
    """Build a raw record from valid defaults and overrides. Pass ``ABSENT`` to omit a field."""
    defaults = {
        "call_id": "C1",
        "agent_id": "AGT_001",
        "customer_phone": "+910000000001",
        "start_time": "2026-07-01T10:00:00",
        "end_time": "2026-07-01T10:02:00",
        "call_outcome": "connected",
        "language": "Hindi",
        "disposition_code": "PTP",
        "amount_promised": 1500,
        "retry_flag": False,
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def call(
    call_id: str, start: datetime | float = 0, seconds: float = 120, **overrides
) -> dict:
    """Build a ``calls`` row. A numeric ``start`` is an offset in minutes from ``MONDAY``."""
    start = start if isinstance(start, datetime) else MONDAY + timedelta(minutes=start)
    derived = {
        "start_time": start,
        "end_time": start + timedelta(seconds=seconds),
        "amount_promised": 1500.0,
        "call_duration_seconds": int(seconds),
        "call_hour": start.hour,
        "call_date": start.date(),
        "is_weekend": start.weekday() > 4,
        "duration_bucket": (
            "short" if seconds < 60 else "long" if seconds > 300 else "medium"
        ),
        "is_amount_imputed": False,
    }
    return record(call_id=call_id) | derived | overrides


def make_clean_record(seq: int, call_row: dict) -> dict:
    """Convert a ``calls`` row to the staging format used before loading."""
    timestamps = {
        name: call_row[name].isoformat() + "+05:30" for name in schema.TIME_FIELDS
    }
    return (
        call_row
        | timestamps
        | {"seq": seq, "call_date": call_row["call_date"].isoformat()}
    )


def make_raw_rows(
    payloads, input_file: str = "a.json", first_seq: int = 1
) -> list[dict]:
    """Build ``call_logs`` rows. Dicts are serialized to JSON; strings and None are unchanged."""
    return [
        {
            "seq": seq,
            "input_file": input_file,
            "received_at": MONDAY,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for seq, payload in enumerate(payloads, start=first_seq)
    ]


def make_arrow_table(rows, spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spark_schema))


def frame(spark, rows, spark_schema: StructType | str):
    """Create a DataFrame from dicts or tuples."""
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, spark_schema), spark_schema)


def make_raw_df(spark, payloads, input_file: str = "a.json"):
    return frame(spark, make_raw_rows(payloads, input_file), schema.CALL_LOGS)


def make_calls_df(spark, calls):
    return frame(spark, calls, schema.CALLS)


def collect_tuples(df) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def collect_by_key(df, key: str) -> dict:
    """Collect rows as dicts indexed by the ``key`` column, which must be unique."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def read_output_text(path) -> str:
    """Read a file, or concatenate a directory's part files in order, preserving line endings."""
    parts = [Path(path)] if Path(path).is_file() else sorted(Path(path).glob("part-*"))
    return "".join(part.read_bytes().decode() for part in parts)


def read_output_jsonl(path) -> list:
    return [json.loads(line) for line in read_output_text(path).split("\n") if line]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, action) -> int:
    """Run ``action`` and return the total shuffle bytes written by its Spark jobs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty(30_000)
    previous_jobs = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty(30_000)
    jobs = set(tracker.getJobIdsForGroup()) - previous_jobs
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    assert stages
    return sum(
        context.statusStore().lastStageAttempt(n).shuffleWriteBytes() for n in stages
    )


@contextmanager
def session_settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
