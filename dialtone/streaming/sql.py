"""Batch DuckDB queries that define the expected final output of the streaming jobs in tests."""

from dialtone.cleaning.sql import build_enrichment_sql
from dialtone.reports.sql import CALLBACK, CONNECTED, rate_pct
from dialtone.validation.sql import TYPED_FIELDS, VALIDATION_RESULTS

_SINGLE_RUN = f"""
    SELECT *, min(seq) FILTER (len(faults) = 0) OVER (PARTITION BY call_id) AS first_seq
    FROM ({VALIDATION_RESULTS})
"""

SINGLE_RUN_VERDICTS = f"""
    SELECT seq, input_file, call_id, coalesce(seq = first_seq, false) AS is_valid,
           coalesce(array_to_string(
               faults || if(seq > first_seq, ['duplicate call_id: ' || call_id], []), '; '
           ), '') AS validation_errors
    FROM ({_SINGLE_RUN})
"""

HOURLY_RATES = f"""
    SELECT call_date, call_hour, language, count(*) AS total_calls,
           count(*) FILTER ({CONNECTED}) AS connected_calls,
           count(*) FILTER ({CALLBACK}) AS callback_calls,
           {rate_pct(CONNECTED)} AS connect_rate_pct, {rate_pct(CALLBACK)} AS callback_rate_pct
    FROM ({build_enrichment_sql(f"SELECT {TYPED_FIELDS} FROM ({_SINGLE_RUN}) WHERE seq = first_seq")})
    GROUP BY call_date, call_hour, language
"""

FAULTS_BY_WINDOW = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start,
           count(*) AS records, count(*) FILTER (len(faults) > 0) AS faulty,
           count(*) FILTER (doc IS NULL) AS unreadable, 100 * faulty / records AS faulty_pct
    FROM ({VALIDATION_RESULTS}), (VALUES (0), (15), (30), (45)) shifts(back)
    GROUP BY 1
"""

AGENT_SESSIONS = f"""
    WITH marked AS (
        SELECT *, start_time > lag(start_time) OVER (PARTITION BY agent_id ORDER BY start_time)
                      + INTERVAL 30 MINUTE AS after_pause
        FROM calls
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY agent_id ORDER BY start_time)
                      AS session
        FROM marked
    )
    SELECT agent_id, min(start_time) AS session_start, max(start_time) AS last_start,
           count(*) AS calls, count(*) FILTER ({CONNECTED}) AS connected_calls
    FROM numbered GROUP BY agent_id, session
"""

OPEN_CALLBACKS = f"""
    WITH requests AS (
        SELECT * FROM calls
        QUALIFY {CALLBACK} AND coalesce(
            max(start_time) FILTER ({CONNECTED}) OVER (PARTITION BY customer_phone) <= start_time,
            true)
    )
    SELECT customer_phone, count(*) AS open_requests, min(start_time) AS open_since,
           first(call_id ORDER BY start_time, call_id) AS call_id,
           first(agent_id ORDER BY start_time, call_id) AS agent_id
    FROM requests GROUP BY customer_phone
"""
