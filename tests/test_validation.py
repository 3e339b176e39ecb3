"""Tests for each validation rule. The invalid records are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F

from dialtone.schema import CALL_LOGS, REQUIRED_FIELDS, RUN_LOGS
from dialtone.validation.repair import repair_records
from dialtone.validation.rules import Rule, call_rules
from dialtone.validation.verdicts import (
    get_accepted_calls,
    find_duplicate_records,
    validate,
)
from tests.support import (
    ABSENT,
    collect_by_key,
    frame,
    get_physical_plan,
    make_raw_df,
    make_raw_rows,
    record,
    collect_tuples,
)

RETRY_FLAG_TYPE_ERROR = "retry_flag is not a boolean"
AMOUNT_TYPE_ERROR = "amount_promised is not a number"
TIME_ORDER_ERROR = "end_time is not after start_time"

# (Overrides to a valid record, expected errors), validated in this order as a single input file.
CASES = [
    ({}, []),
    ({"amount_promised": None}, []),
    ({"amount_promised": ABSENT}, []),
    (
        {"agent_id": None, "language": ABSENT},
        ["missing field: agent_id", "missing field: language"],
    ),
    ({"agent_id": " ", "customer_phone": 0, "note": "unknown key"}, []),
    (
        {"agent_id": ABSENT, "Agent_ID": "A", "device": {"agent_id": "A"}},
        ["missing field: agent_id"],
    ),
    ({"language": ""}, ["missing field: language", "invalid language: "]),
    ({"start_time": ""}, ["missing field: start_time", "malformed start_time: "]),
    ({"retry_flag": ""}, ["missing field: retry_flag", RETRY_FLAG_TYPE_ERROR]),
    ({"retry_flag": None}, ["missing field: retry_flag"]),
    (
        {"retry_flag": "true", "amount_promised": "500"},
        [RETRY_FLAG_TYPE_ERROR, AMOUNT_TYPE_ERROR],
    ),
    ({"retry_flag": 0}, [RETRY_FLAG_TYPE_ERROR]),
    ({"retry_flag": []}, [RETRY_FLAG_TYPE_ERROR]),
    ({"amount_promised": ""}, [AMOUNT_TYPE_ERROR]),
    ({"amount_promised": True}, []),
    ({"amount_promised": -2.5}, []),
    ({"amount_promised": float("nan")}, []),
    (
        {"call_outcome": "Connected", "disposition_code": "XX"},
        ["invalid call_outcome: Connected", "invalid disposition_code: XX"],
    ),
    (
        {"language": {"z": [1, True], "a": "é"}},
        ['invalid language: {"z":[1,true],"a":"é"}'],
    ),
    ({"end_time": 20260701}, ["malformed end_time: 20260701"]),
    ({"end_time": "2026-07-01T10:00:00"}, [TIME_ORDER_ERROR]),
    ({"end_time": "2026-07-01T10:00:00.0000009"}, [TIME_ORDER_ERROR]),
    ({"end_time": "2026-07-01T11:00:00+05:30"}, [TIME_ORDER_ERROR]),
    (
        {"start_time": "2026-07-01T10:00:00+05:30", "end_time": "2026-07-01T05:00:00"},
        [],
    ),
    ({"call_id": "D", "agent_id": None}, ["missing field: agent_id"]),
    ({"call_id": "D"}, []),
    ({"call_id": "D"}, ["duplicate call_id: D"]),
    (
        {"call_id": "D", "agent_id": None},
        ["missing field: agent_id", "duplicate call_id: D"],
    ),
    ({"call_id": "d"}, []),
    ({"call_id": "E", "end_time": None}, ["missing field: end_time"]),
    ({"call_id": "E", "end_time": None}, ["missing field: end_time"]),
    ({"call_id": 7}, []),
    ({"call_id": "7"}, ["duplicate call_id: 7"]),
    ({"call_id": None}, ["missing field: call_id"]),
    ({"call_id": None}, ["missing field: call_id"]),
]


@pytest.fixture(scope="module")
def cases(spark):
    payloads = [
        record(**{"call_id": f"C{n}"} | overrides)
        for n, (overrides, _) in enumerate(CASES)
    ]
    return make_raw_df(spark, payloads)


def collect_validation_errors(validated_df) -> list[list[str]]:
    return [row.validation_errors for row in validated_df.orderBy("seq").collect()]


def test_each_case_reports_expected_errors_in_order(cases):
    assert collect_validation_errors(validate(cases.repartition(5))) == [
        errors for _, errors in CASES
    ]


def test_payload_other_than_single_json_object_reports_all_fields_missing(spark):
    valid_json = json.dumps(record())
    payloads = [None, "", "null", "[]", f"[{valid_json}]", repr(record())]
    payloads += [valid_json[:-1], valid_json + "}", valid_json + valid_json]
    payloads += [
        f"{valid_json},{valid_json}",
        json.dumps(valid_json),
        valid_json.replace("Hindi", "Hin\\qdi"),
    ]
    payloads += [
        valid_json + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk', ',"x":{}', "}} x")
    ]
    payloads += [valid_json + '},"sealed":{"x":' + valid_json]
    expected_errors = [f"missing field: {field}" for field in REQUIRED_FIELDS]
    assert collect_validation_errors(validate(make_raw_df(spark, payloads))) == [
        expected_errors
    ] * len(payloads)


def test_number_in_string_field_preserves_digits(spark):
    phones = [919876543210.0, "9.1E11", 7.5]
    raw_df = make_raw_df(
        spark, [record(call_id=n, customer_phone=p) for n, p in enumerate(phones)]
    )
    assert {row.customer_phone for row in get_accepted_calls(raw_df).collect()} == set(
        map(str, phones)
    )
    epoch_time_df = make_raw_df(spark, [record(start_time=1772445600.5)])
    assert collect_validation_errors(validate(epoch_time_df)) == [
        ["malformed start_time: 1772445600.5"]
    ]


def test_json_escapes_are_decoded_before_validation(spark):
    payload = json.dumps(record(), indent=2).replace("Hindi", "\\u0048indi")
    assert collect_validation_errors(
        validate(make_raw_df(spark, [f"  {payload}\n"]))
    ) == [[]]


def test_filtered_validation_plan_parses_and_shuffles_once(spark, small_data):
    validated_df = validate(spark.read.parquet(f"{small_data}/call_logs.parquet"))
    plan = get_physical_plan(
        validated_df.filter("is_valid AND call_id > 'C' AND language = 'Hindi'")
    )
    assert plan.count("from_json(") == plan.count("Exchange") == 1


def test_duplicates_are_detected_per_input_file(spark):
    rows = make_raw_rows([record()], "a.json", 1) + make_raw_rows(
        [record(), record()], "b.json", 2
    )
    assert collect_validation_errors(validate(frame(spark, rows, CALL_LOGS))) == [
        [],
        [],
        ["duplicate call_id: C1"],
    ]


def test_validate_applies_custom_rule(spark):
    amount = F.col("amount_promised").try_cast("double")
    rules = [*call_rules(), Rule("amount_promised", "negative amount", amount < 0)]
    raw_df = make_raw_df(spark, [record(amount_promised=-1), record()])
    assert collect_validation_errors(validate(raw_df, rules)) == [
        ["negative amount"],
        [],
    ]


def test_get_accepted_calls_returns_typed_valid_records(spark, cases):
    valid_seqs = {row.seq for row in validate(cases).filter("is_valid").collect()}
    assert set(collect_by_key(get_accepted_calls(cases), "seq")) == valid_seqs

    amounts = {"a": True, "b": False, "c": None, "d": 2399.99, "e": 10**30}
    raw_df = make_raw_df(
        spark, [record(call_id=i, amount_promised=a) for i, a in amounts.items()]
    )
    typed_amounts = dict(
        collect_tuples(get_accepted_calls(raw_df).select("call_id", "amount_promised"))
    )
    assert typed_amounts == {"a": 1.0, "b": 0.0, "c": None, "d": 2399.99, "e": 1e30}


def test_duplicates_reference_first_valid_record(spark):
    invalid, valid = record(agent_id=None), record()
    raw_df = make_raw_df(spark, [invalid, valid, valid, invalid])
    duplicates_df = find_duplicate_records(raw_df).drop("input_file", "call_id")
    assert sorted(collect_tuples(duplicates_df)) == [
        (3, 2, False, True),
        (4, 2, True, False),
    ]


def test_recovers_only_first_repaired_record_of_call_with_no_valid_record(spark):
    payloads = [
        record(
            call_id="A", language=" hINDI ", amount_promised="0500", retry_flag="true"
        ),
        record(call_id="A", retry_flag="false"),
        record(call_id="B", call_outcome="CONNECTED"),
        record(call_id="B"),
        record(
            call_id="C",
            disposition_code="ptp",
            amount_promised="5.5",
            retry_flag="True",
        ),
        record(call_id="D", call_outcome="callbac\N{KELVIN SIGN}_requested"),
    ]
    repaired = collect_by_key(repair_records(make_raw_df(spark, payloads)), "seq")
    assert {
        seq: (row["repaired_fields"], row["recovered"]) for seq, row in repaired.items()
    } == {
        1: ("language,amount_promised,retry_flag", True),
        2: ("retry_flag", False),
        3: ("call_outcome", False),
        5: ("disposition_code", False),
        6: ("", False),
    }
    assert (
        repaired[1].items()
        >= record(call_id="A", amount_promised=500, retry_flag=True).items()
    )
    assert repaired[5]["faults"] == [RETRY_FLAG_TYPE_ERROR, AMOUNT_TYPE_ERROR]
