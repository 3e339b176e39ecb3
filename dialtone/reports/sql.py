"""Independent DuckDB reference queries used by the tests to verify the standard reports."""


def rate_pct(condition: str) -> str:
    """Build SQL for the percentage of group rows matching ``condition`` (exact half-up rounding)."""
    return f"(20000 * count(*) FILTER ({condition}) + count(*)) // nullif(2 * count(*), 0) / 100"


CONNECTED = "call_outcome = 'connected'"
CALLBACK = "call_outcome = 'callback_requested'"
LONG = "duration_bucket = 'long'"

LANGUAGE_CONNECT_RATES = f"""
    SELECT language, count(*) AS total_calls, count(*) FILTER ({CONNECTED}) AS connected_calls,
           {rate_pct(CONNECTED)} AS connect_rate_pct
    FROM calls GROUP BY ALL ORDER BY 4 DESC, 1
"""

HOURLY_CALLBACK_RATES = f"""
    SELECT call_hour, count(*) AS total_calls, count(*) FILTER ({CALLBACK}) AS callback_calls,
           {rate_pct(CALLBACK)} AS callback_rate_pct
    FROM calls GROUP BY ALL ORDER BY 4 DESC, 1
"""

PEAK_CALLBACK_HOUR = (
    f"SELECT call_hour, callback_rate_pct FROM ({HOURLY_CALLBACK_RATES} LIMIT 1)"
)

LONG_CALL_FIGURES = f"""
    SELECT {rate_pct(LONG)} AS long_call_pct,
           round((avg(amount_promised) FILTER ({LONG}))::DECIMAL(38, 10), 2)::DOUBLE
               AS avg_amount_promised_long
    FROM calls
"""

BUSIEST_AGENTS = """
    SELECT agent_id, count(*) AS total_calls FROM calls GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 3
"""

CALLS_OF_BUSIEST_AGENTS = (
    f"SELECT * FROM calls SEMI JOIN ({BUSIEST_AGENTS}) USING (agent_id)"
)

BUSIEST_AGENT_OUTCOMES = f"""
    SELECT agent_id, call_outcome, count(*) AS calls
    FROM ({CALLS_OF_BUSIEST_AGENTS}) GROUP BY ALL ORDER BY 1, 3 DESC, 2
"""

DAILY_VOLUME = "SELECT call_date, count(*) AS calls FROM calls GROUP BY ALL ORDER BY 1"

CALLS_AND_RUNS_BY_DATE = """
    SELECT report_date, coalesce(calls, 0) AS calls, coalesce(runs, 0) AS runs,
           records_processed, rejected_count
    FROM (SELECT call_date AS report_date, count(*) AS calls FROM calls GROUP BY ALL)
    FULL JOIN (
        SELECT run_timestamp::DATE AS report_date, count(*) AS runs,
               sum(records_processed)::BIGINT AS records_processed,
               sum(rejected_count)::BIGINT AS rejected_count
        FROM ingestion_log GROUP BY ALL
    ) USING (report_date)
"""


def _cells(report_name: str, query: str, order_by: str) -> str:
    return f"""
        SELECT '{report_name}' AS report, row_no::INT AS row_no, column_name,
               if(column_name IN ('language', 'agent_id', 'call_outcome', 'call_date'), cell, NULL)
                   AS text_value,
               if(text_value IS NULL, try_cast(cell AS DOUBLE), NULL) AS number_value
        FROM (
            SELECT COLUMNS(*)::VARCHAR
            FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS row_no FROM ({query}))
        ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    """


REPORT_CELLS = " UNION ALL ".join(
    [
        _cells(
            "connect_rate_by_language",
            LANGUAGE_CONNECT_RATES,
            "connect_rate_pct DESC, language",
        ),
        _cells(
            "callback_rate_by_hour",
            HOURLY_CALLBACK_RATES,
            "callback_rate_pct DESC, call_hour",
        ),
        _cells("long_calls_stats", LONG_CALL_FIGURES, "long_call_pct"),
        _cells(
            "top3_agents_outcomes",
            BUSIEST_AGENT_OUTCOMES,
            "agent_id, calls DESC, call_outcome",
        ),
        _cells("top3_agents_totals", BUSIEST_AGENTS, "total_calls DESC, agent_id"),
        _cells("call_volume_by_date", DAILY_VOLUME, "call_date"),
    ]
)
