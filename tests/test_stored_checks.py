"""Tests that each data quality check on stored calls flags a deliberately corrupted row."""

from datetime import date

from dialtone.cleaning.checks import run_quality_checks
from tests.support import call, make_calls_df, collect_tuples

CORRUPTION_CASES = {
    "does not end after its start": {"seconds": 0},
    "lasts over a day": {"seconds": 86_401},
    "amount is null": {"amount_promised": None},
    "amount is negative": {"amount_promised": -1.0},
    "imputed amount is not 0": {"is_amount_imputed": True},
    "call_duration_seconds disagrees with the times": {"call_duration_seconds": 1},
    "duration_bucket disagrees with the times": {"duration_bucket": "long"},
    "call_hour disagrees with the times": {"call_hour": 3},
    "call_date disagrees with the times": {"call_date": date(2020, 1, 1)},
    "is_weekend disagrees with the times": {"is_weekend": True},
}


def test_each_quality_check_flags_only_its_corrupted_row(spark):
    calls = [
        call("sound"),
        *[
            call(check_name, **overrides)
            for check_name, overrides in CORRUPTION_CASES.items()
        ],
    ]
    violations_df = run_quality_checks(make_calls_df(spark, calls))
    assert collect_tuples(violations_df) == [
        (check_name, 1, check_name) for check_name in CORRUPTION_CASES
    ]
