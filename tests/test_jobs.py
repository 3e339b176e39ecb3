"""End-to-end job tests covering outputs, reruns, failures and restarts."""

import json
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from dialtone.cli import main
from dialtone.loading.changes import DailySummary
from dialtone.plans import full_run
from dialtone.plans.clean import run_clean
from dialtone.plans.generate import run_generate
from dialtone.plans.ingest import run_ingest
from dialtone.plans.load import load_clean_records, run_load
from dialtone.plans.repair import run_repair
from dialtone.schema import CALL_COLUMNS, CALL_LOGS, CALLS, CLEAN_RECORDS
from dialtone.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    collect_by_key,
    call,
    make_calls_df,
    make_clean_record,
    frame,
    make_raw_rows,
    record,
    read_output_jsonl,
    read_output_text,
    collect_tuples,
)

UNKNOWN_FIELDS = {
    "notes": 'नमस्ते\n"x"',
    "device": {"line": 3, "tags": [None]},
    "campaign": None,
}
VALID_RECORD = record(call_id="A", amount_promised=None, **UNKNOWN_FIELDS)
INVALID_RECORD = record(
    call_id="B", language="hindi", retry_flag="true", **UNKNOWN_FIELDS
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def deliver(path, content) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(json.dumps(content, indent=2, ensure_ascii=False), encoding="utf-8")
    return str(path)


def test_empty_input_is_logged_and_can_be_cleaned(spark, tmp_path):
    output = run_ingest(
        spark, deliver(tmp_path / "in" / "sunday.json", []), str(tmp_path)
    )
    assert collect_tuples(output.read_logs().drop("run_timestamp")) == [
        ("sunday.json", 0, 0, 0, {})
    ]
    assert run_clean(spark, output.valid_path, str(tmp_path)).records_in == 0


def test_load_falls_back_to_row_order_without_seq(spark, tmp_path, warehouse):
    make_calls_df(spark, [call("A", 5), call("A")]).coalesce(1).write.parquet(
        str(tmp_path / "in")
    )
    load_clean_records(str(tmp_path / "in"), warehouse)
    assert collect_by_key(warehouse.calls.read(), "call_id") == {"A": call("A")}


def test_clean_reads_json_and_preserves_unknown_fields(spark, tmp_path):
    duplicate = VALID_RECORD | {"notes": "same start, so it loses"}
    records = [
        VALID_RECORD,
        duplicate,
        record(call_id=7, amount_promised=True, call_hour="from the sender"),
    ]
    output = run_clean(spark, deliver(tmp_path / "valid.json", records), str(tmp_path))
    assert (output.records_in, output.records_out) == (3, 2)
    assert (output.duplicates_removed, output.amounts_imputed) == (1, 1)
    assert output.bucket_counts == {"short": 0, "medium": 2, "long": 0}

    cleaned = {row["call_id"]: row for row in read_output_jsonl(output.path)}
    assert (
        list(cleaned["7"]) == list(CALL_COLUMNS)
        and cleaned["7"]["amount_promised"] == 1
    )
    assert cleaned["7"]["call_hour"] == 15
    assert cleaned["A"] == VALID_RECORD | {
        "start_time": "2026-07-01T15:30:00+05:30",
        "end_time": "2026-07-01T15:32:00+05:30",
        "amount_promised": 0,
        "call_duration_seconds": 120,
        "call_hour": 15,
        "call_date": "2026-07-01",
        "is_weekend": False,
        "duration_bucket": "medium",
        "is_amount_imputed": True,
    }


def test_recovered_records_can_be_cleaned_and_rejects_are_quarantined_unchanged(
    spark, tmp_path
):
    unrepairable = INVALID_RECORD | {"call_id": "C", "agent_id": None}
    source = deliver(
        tmp_path / "day.json",
        [VALID_RECORD, INVALID_RECORD, INVALID_RECORD, unrepairable],
    )
    output = run_repair(spark, source, str(tmp_path))
    [cleaned] = read_output_jsonl(
        run_clean(spark, output.recovered_path, str(tmp_path)).path
    )
    repaired = {
        "call_id": "B",
        "language": "Hindi",
        "retry_flag": True,
        **UNKNOWN_FIELDS,
    }
    assert cleaned.items() >= repaired.items()
    quarantined = sorted(
        read_output_jsonl(output.quarantine_path), key=lambda row: row["seq"]
    )
    assert [
        (json.loads(row["payload"]), row["validation_errors"]) for row in quarantined
    ] == [
        (INVALID_RECORD, ["duplicate call_id: B"]),
        (unrepairable, ["missing field: agent_id"]),
    ]


def test_load_conforms_json_to_schema_and_upserts_last_record_as_full_row(
    spark, tmp_path, warehouse
):
    warehouse.calls.upsert(make_calls_df(spark, [call("A"), call("B")]))
    older = {
        "call_id": "B",
        "start_time": "2020-01-01T00:00+05:30",
        "call_date": "?",
        "extra": 1,
    }
    records = [
        older | {"agent_id": "superseded"},
        older | {"amount_promised": float("nan")},
    ]
    load_clean_records(deliver(tmp_path / "clean.json", records), warehouse)
    assert collect_by_key(warehouse.calls.read(), "call_id") == {
        "A": call("A"),
        "B": dict.fromkeys(CALL_COLUMNS)
        | {"call_id": "B", "start_time": datetime(2020, 1, 1)},
    }


def test_log_load_is_idempotent_and_appends_new_runs(tmp_path, warehouse):
    records_path = deliver(
        tmp_path / "clean.json", [{"call_id": "A"}, {"call_id": "A"}]
    )
    for second, expected_log_rows in [("01", 1), ("01.000", 1), ("02", 2)]:
        log = {
            "run_timestamp": f"2026-07-01T10:00:{second}",
            "input_file": "a",
            "invalid_count": 4,
        }
        summary_df = run_load(
            records_path, deliver(tmp_path / "log.json", log), warehouse
        )
        assert collect_tuples(summary_df) == [(2, 1, expected_log_rows)]
    stored_df = warehouse.ingestion_log.read().drop("run_timestamp")
    assert set(collect_tuples(stored_df)) == {("a", None, None, 4)}


def test_invalid_record_aborts_load_without_writing_calls_or_audit_log(
    tmp_path, warehouse
):
    records_path = deliver(
        tmp_path / "clean.json", [{"call_id": "A"}, {"agent_id": "no id"}]
    )
    logs_path = deliver(tmp_path / "log.json", {"run_timestamp": "2026-07-01T10:00:00"})
    with pytest.raises(Exception, match="has no call_id"):
        run_load(records_path, logs_path, warehouse)
    assert all(table.read().isEmpty() for table in warehouse.tables.values())


def test_daily_summary_stays_consistent_after_loads_and_direct_upserts(
    spark, warehouse
):
    warehouse.calls.upsert(make_calls_df(spark, [call("A")]))
    summary = DailySummary(spark, warehouse.folder("summary"), warehouse.calls)
    updates_df = frame(
        spark,
        [make_clean_record(1, call("A", 1440, call_outcome="dropped"))],
        CLEAN_RECORDS,
    )
    for _ in range(2):
        summary.load(updates_df)
        assert collect_tuples(summary.read()) == [(date(2026, 3, 3), "Hindi", 1, 0)]
    warehouse.calls.upsert(make_calls_df(spark, [call("B", 1440)]))
    assert collect_tuples(summary.read()) == [(date(2026, 3, 3), "Hindi", 2, 1)]


def test_full_rerun_leaves_calls_unchanged_and_appends_to_audit_log(
    spark, tmp_path, warehouse
):
    earlier = VALID_RECORD | {"start_time": "2026-07-01T09:00:00"}
    deliver(tmp_path / "in" / "a.json", [VALID_RECORD, INVALID_RECORD])
    deliver(tmp_path / "in" / "b.json", [earlier, VALID_RECORD])
    for run_count in (1, 2):
        full_run.run_all(str(tmp_path / "in"), warehouse, str(tmp_path))
        stored_df = warehouse.calls.read().select("call_id", "start_time")
        assert collect_tuples(stored_df) == [("A", datetime(2026, 7, 1, 14, 30))]
        audit_counts = Counter(
            collect_tuples(warehouse.ingestion_log.read().drop("run_timestamp"))
        )
        assert audit_counts == {
            ("a.json", 2, 1, 1): run_count,
            ("b.json", 2, 1, 1): run_count,
        }
        assert len(read_output_jsonl(tmp_path / "quarantine")) == 2


def test_generated_feed_has_requested_size_and_is_saved_in_order(spark, tmp_path):
    feed = run_generate(spark, str(tmp_path), 519)
    assert collect_tuples(feed.summary) == [(519, 494, 25)]
    saved = read_output_jsonl(feed.path)
    assert [line["seq"] for line in saved] == list(range(1, 520))
    assert all(len(line["record"]) == 10 for line in saved)


def test_staged_full_and_catch_up_runs_produce_same_reports(spark, tmp_path, capsys):
    for command in [
        "generate --output {0} --records 500 --array",
        "ingest --input {0}/delivery/call_logs.json --output {0}",
        "clean --input {0}/valid_records --output {0}",
        "load --input {0}/clean_records --logs {0}/run_logs --warehouse {0}/staged",
        "report --warehouse {0}/staged --output {0}/staged/reports",
        "run --input {0}/call_logs --warehouse {0}/whole --output {0}/whole",
        "catch-up --input {0}/call_logs --warehouse {0}/caught",
        "report --warehouse {0}/caught --output {0}/caught/reports",
        "export --warehouse {0}/whole --output {0}",
        "query agent_scorecard --data {0}/whole --save-to {0}/scorecard",
    ]:
        assert main([arg.format(tmp_path) for arg in command.split()]) == 0
    staged_reports, full_reports, catch_up_reports = (
        {
            report.name: read_output_text(report)
            for report in (tmp_path / mode / "reports").iterdir()
        }
        for mode in ("staged", "whole", "caught")
    )
    assert staged_reports == full_reports == catch_up_reports and len(full_reports) == 6
    assert "connect_rate_pct" in capsys.readouterr().out


def test_streaming_ingest_output_can_be_cleaned_loaded_and_queried(spark, tmp_path):
    frame(
        spark, make_raw_rows([VALID_RECORD, INVALID_RECORD, VALID_RECORD]), CALL_LOGS
    ).write.parquet(str(tmp_path / "inbox"))
    for command in [
        "stream ingest --input {0}/inbox --output {0}",
        "clean --input {0}/valid_records --output {0}",
        "load --input {0}/clean_records --logs {0}/run_logs --warehouse {0}",
    ]:
        assert main([arg.format(tmp_path) for arg in command.split()]) == 0
    statement = (
        "SELECT call_id, (SELECT sum(rejected_count) FROM ingestion_log) FROM calls"
    )
    assert collect_tuples(Warehouse(spark, str(tmp_path)).sql(statement)) == [("A", 2)]


@pytest.mark.parametrize(
    "command",
    [
        "ingest --input {0}/nothing --output {0}",
        "clean --input {0}/nothing --output {0}",
        "load --input {0}/nothing --logs {0}/nothing --warehouse {0}",
        "report --warehouse {0}/nothing --output {0}",
        "sql VALUES(1) --warehouse {0}/nothing",
        "stream ingest --input {0}/nothing --output {0}",
    ],
)
def test_missing_input_reports_path_and_writes_nothing(
    spark, tmp_path, capsys, command
):
    assert main([arg.format(tmp_path) for arg in command.split()]) == 1
    assert f"at {tmp_path}/nothing" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_malformed_file_reports_single_line_error(spark, tmp_path, capsys):
    (tmp_path / "cut.json").write_text('[{"call_id": ')
    assert (
        main(
            ["ingest", "--input", str(tmp_path / "cut.json"), "--output", str(tmp_path)]
        )
        == 1
    )
    last_line = capsys.readouterr().err.splitlines()[-1]
    assert last_line == f"dialtone: Not a JSON array: file:{tmp_path}/cut.json"


def test_rejects_tables_with_incompatible_schema_or_layout(spark, tmp_path):
    pq.write_table(make_arrow_table([call("A")], CALLS), tmp_path / "calls.parquet")
    with pytest.raises(ValueError, match="Not a table of raw records"):
        run_ingest(spark, str(tmp_path / "calls.parquet"), str(tmp_path))
    with pytest.raises(ValueError, match="single-file table"):
        Warehouse(spark, str(tmp_path)).calls.upsert(make_calls_df(spark, [call("B")]))
    assert [path.name for path in tmp_path.iterdir()] == ["calls.parquet"]
