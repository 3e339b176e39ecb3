"""Tests that input folders load fully or fail with the file name. All test data is synthetic."""

import csv
import json

import pytest
from dialtone.plans.ingest import run_ingest
from dialtone.plans.repair import run_repair
from dialtone.reports.business import REPORTS
from dialtone.reports.export import save_reports
from dialtone.schema import CALL_LOGS
from dialtone.sources.array_reader import WHOLE_FILE_BYTES, read_json_arrays
from dialtone.validation.profile import profile_record_shapes
from tests.support import (
    call,
    make_calls_df,
    frame,
    record,
    read_output_jsonl,
    collect_tuples,
)


def deliver(folder, contents_by_name: dict[str, str]) -> str:
    for name, text in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 0], ids=["whole", "split"]
)
def test_reads_deeply_nested_records(spark, tmp_path, whole_file_bytes):
    elements = [{"z": 1, "a": 2}, "{}", None, json.loads('{"a":[' * 50 + "]}" * 50), 7]
    source = deliver(tmp_path, {"deep.json": json.dumps(elements)})
    rows = read_json_arrays(spark, source, whole_file_bytes).collect()
    assert [json.loads(row.payload) for row in sorted(rows)] == elements


def test_record_shapes_preserve_json_types(spark, tmp_path):
    text = '[{"call_id": 7, "amount_promised": "5"}, {"retry_flag": null}]'
    shapes_df = profile_record_shapes(
        read_json_arrays(spark, deliver(tmp_path, {"a.json": text}))
    )
    assert sorted(collect_tuples(shapes_df)) == [
        ("a.json", 0, "7", 2, "string", "absent"),
        ("a.json", 1, None, 1, "absent", "null"),
    ]


def test_same_file_name_in_different_folders_logs_separate_runs(spark, tmp_path):
    names = ["day=1/call_logs.json", "day=2/call_logs.json"]
    source = deliver(tmp_path / "in", dict.fromkeys(names, json.dumps([record()])))
    logs_df = run_ingest(spark, source, str(tmp_path)).read_logs()
    assert sorted(collect_tuples(logs_df.drop("run_timestamp"))) == [
        (name, 1, 1, 0, {}) for name in names
    ]


def test_reprocessing_quarantine_recovers_each_call_once(spark, tmp_path):
    repairable = record(call_id="B", language="hindi")
    records = [
        record(),
        record(),
        record(call_id="D"),
        record(call_id="D", language="hindi"),
    ]
    source = deliver(
        tmp_path / "in", {"a.json": json.dumps([*records, repairable, repairable])}
    )
    quarantine_path = run_ingest(spark, source, str(tmp_path)).quarantine_path
    for expected in ([("B", "Hindi")], []):
        recovered_df = spark.read.parquet(
            run_repair(spark, quarantine_path, str(tmp_path)).recovered_path
        )
        assert collect_tuples(recovered_df.select("call_id", "language")) == expected
        assert sorted(row["call_id"] for row in read_output_jsonl(quarantine_path)) == [
            "B",
            "C1",
            "D",
        ]


def test_each_report_is_saved_as_single_csv_file(spark, tmp_path):
    save_reports(make_calls_df(spark, [call("A")]), str(tmp_path))
    assert {file.name for file in tmp_path.iterdir()} == {
        f"{name}.csv" for name in REPORTS
    }
    with open(tmp_path / "call_volume_by_date.csv", newline="") as report:
        assert list(csv.reader(report)) == [["call_date", "calls"], ["2026-03-02", "1"]]
