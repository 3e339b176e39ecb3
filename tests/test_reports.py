"""Tests for rounding, tie-breaking and row ordering in the business reports."""

import re
from datetime import date

import pytest

from dialtone.reports import business, queries, sql
from dialtone.reports.export import save_reports
from dialtone.sources.dataset import read_calls
from tests.support import (
    call,
    make_calls_df,
    get_physical_plan,
    run_duckdb,
    read_output_text,
    session_settings,
    collect_tuples,
)


def test_connect_rates_round_half_up_and_break_ties_by_language(spark):
    calls = [
        call(
            f"{language}{n}",
            language=language,
            call_outcome="dropped" if n else "connected",
        )
        for language, count in [("Marathi", 32), ("Hindi", 32), ("English", 40)]
        for n in range(count)
    ]
    assert collect_tuples(
        business.language_connect_rates(make_calls_df(spark, calls))
    ) == [
        ("Hindi", 32, 1, 3.13),
        ("Marathi", 32, 1, 3.13),
        ("English", 40, 1, 2.5),
    ]


def test_peak_callback_hour_ignores_volume_and_breaks_ties_by_earliest_hour(spark):
    calls = [
        call(f"C{m}", m, call_outcome="callback_requested") for m in (60, 120, 121)
    ]
    calls.append(call("D"))
    assert collect_tuples(business.peak_callback_hour(make_calls_df(spark, calls))) == [
        (11, 100.0)
    ]


def test_long_call_average_includes_imputed_zeros_and_excludes_nulls(spark):
    long_calls = [call(f"C{a}", 0, 400, amount_promised=a) for a in (1000.0, 0.0, None)]
    short_calls = [call("S", 0, 10, amount_promised=9000.0)]
    for calls, expected in [
        (long_calls + short_calls, (75.0, 500.0)),
        (short_calls, (0.0, None)),
        ([], (None, None)),
        ([call("N", 0, 400, amount_promised=-1.005)], (100.0, -1.01)),
    ]:
        assert collect_tuples(
            business.long_call_figures(make_calls_df(spark, calls))
        ) == [expected]


def test_agent_reports_break_third_place_ties_consistently(spark):
    calls = [call(f"C{n}", agent_id=agent) for n, agent in enumerate("DCBBZZ")]
    calls = make_calls_df(
        spark, [*calls, call("X", agent_id="Z", call_outcome="callback_requested")]
    )
    assert collect_tuples(business.busiest_agents(calls)) == [
        ("Z", 3),
        ("B", 2),
        ("C", 1),
    ]
    assert collect_tuples(business.busiest_agent_outcomes(calls)) == [
        ("B", "connected", 2),
        ("C", "connected", 1),
        ("Z", "connected", 2),
        ("Z", "callback_requested", 1),
    ]


def test_daily_volume_omits_dates_without_calls(spark):
    volume_df = business.daily_volume(
        make_calls_df(spark, [call("A", 2880), call("B")])
    )
    assert collect_tuples(volume_df) == [(date(2026, 3, 2), 1), (date(2026, 3, 4), 1)]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_saved_reports_are_single_ordered_csv_files(
    spark, small_data, tmp_path, adaptive
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        save_reports(read_calls(spark, small_data), str(tmp_path / "new"))
    assert {p.name for p in (tmp_path / "new").iterdir()} == {
        f"{n}.csv" for n in business.REPORTS
    }

    expected = run_duckdb(small_data, sql.HOURLY_CALLBACK_RATES)
    lines = [expected.column_names, *[row.values() for row in expected.to_pylist()]]
    assert read_output_text(tmp_path / "new" / "callback_rate_by_hour.csv") == "".join(
        ",".join(map(str, line)) + "\r\n" for line in lines
    )


def test_ad_hoc_sql_matches_duckdb_and_reports_missing_table(
    spark, small_data, tmp_path
):
    statement = "SELECT count(*) AS n FROM calls WHERE NOT is_amount_imputed"
    result_df = queries.sql_over_tables(spark, small_data, statement)
    assert (
        result_df.toArrow().to_pylist() == run_duckdb(small_data, statement).to_pylist()
    )
    with pytest.raises(FileNotFoundError, match="calls"):
        queries.sql_over_tables(spark, str(tmp_path), statement)


@pytest.mark.parametrize("report", business.REPORTS.values(), ids=business.REPORTS)
def test_report_scans_at_most_two_columns(spark, small_data, report):
    scans = re.findall(
        r"ReadSchema: struct<(.*?)>",
        get_physical_plan(report(read_calls(spark, small_data))),
    )
    assert scans and all(len(columns.split(",")) <= 2 for columns in scans)
