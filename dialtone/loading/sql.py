"""Independent DuckDB reference queries that the tests use to verify load results."""

from dialtone.schema import CALL_COLUMNS
from dialtone.validation.sql import LATEST_RUN_LOGS, parse_local_timestamp

_CONFORMED = f"""
    SELECT DISTINCT * EXCLUDE (load_date, notes) REPLACE (
        {parse_local_timestamp("start_time")} AS start_time,
        {parse_local_timestamp("end_time")} AS end_time,
        if(length(call_date) = 10, {parse_local_timestamp("call_date")}, NULL)::DATE AS call_date,
        if(amount_promised::VARCHAR LIKE '%nan', NULL, amount_promised) AS amount_promised)
    FROM clean_records
"""


def upsert_sql(table: str, key: str, source_query: str) -> str:
    """Build a query for ``table`` after upserting ``source_query``, which is unique on ``key``."""
    return f"""
        WITH incoming AS ({source_query})
        SELECT * FROM {table} ANTI JOIN incoming USING ({key})
        UNION ALL BY NAME SELECT * FROM incoming
    """


LOADED_CALLS = upsert_sql(
    "calls",
    "call_id",
    f"""SELECT * EXCLUDE (seq) FROM ({_CONFORMED})
        QUALIFY seq = max(seq) OVER (PARTITION BY call_id)""",
)

LOADED_AUDIT_ROWS = upsert_sql(
    "ingestion_log",
    "run_timestamp",
    f"""SELECT run_timestamp, input_file, total_records AS records_processed, valid_count,
               invalid_count AS rejected_count
        FROM ({LATEST_RUN_LOGS})""",
)

_CHANGED_COLUMNS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER history, '{name}', NULL)"
    for name in CALL_COLUMNS
)

CHANGE_LOG = f"""
    SELECT seq, call_id,
           CASE WHEN is_first THEN 'insert' WHEN changed = '' THEN 'unchanged'
                ELSE 'update' END AS action,
           if(is_first, '', changed) AS changed_columns, previous_call_date, is_final
    FROM (
        SELECT seq, call_id, row_number() OVER history = 1 AS is_first,
               concat_ws(',', {_CHANGED_COLUMNS}) AS changed,
               lag(call_date) OVER history AS previous_call_date,
               lead(seq) OVER history IS NULL AS is_final
        FROM (SELECT * FROM ({_CONFORMED}) UNION ALL BY NAME SELECT * FROM calls)
        WINDOW history AS (PARTITION BY call_id ORDER BY seq NULLS FIRST)
    )
    WHERE seq IS NOT NULL
"""

DAILY_SUMMARY_CHANGE = f"""
    SELECT call_date, language,
           count(*) FILTER (NOT loaded) AS calls_before,
           count(*) FILTER (NOT loaded AND call_outcome = 'connected') AS connected_before,
           count(*) FILTER (loaded) AS calls_after,
           count(*) FILTER (loaded AND call_outcome = 'connected') AS connected_after
    FROM (SELECT *, false AS loaded FROM calls UNION ALL SELECT *, true FROM ({LOADED_CALLS}))
    GROUP BY ALL
"""

WITHDRAWN_CALLS = f"""
    WITH withdrawn AS MATERIALIZED (
        SELECT seq, call_id FROM clean_records WHERE load_date = (
            SELECT load_date FROM clean_records GROUP BY load_date
            ORDER BY count(DISTINCT seq) DESC, load_date LIMIT 1)
    ), remaining AS (
        SELECT * FROM (
            SELECT * FROM ({_CONFORMED}) ANTI JOIN withdrawn USING (seq)
            UNION ALL BY NAME SELECT * FROM calls
        ) QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY seq DESC NULLS LAST) = 1
    )
    SELECT CASE WHEN remaining.call_id IS NULL THEN 'removed' WHEN seq > last_seq THEN 'kept'
                ELSE 'restored' END AS action,
           seq AS source_seq, {", ".join(CALL_COLUMNS)}
    FROM (SELECT call_id, max(seq) AS last_seq FROM withdrawn GROUP BY call_id)
    LEFT JOIN remaining USING (call_id)
"""

_MONITORED_COLUMNS = """agent_id, call_outcome, language, disposition_code, retry_flag::VARCHAR AS retry_flag,
    call_hour::VARCHAR AS call_hour, duration_bucket,
    is_amount_imputed::VARCHAR AS is_amount_imputed"""

VALUE_DRIFT = f"""
    WITH sides AS (
        SELECT load_date, true AS is_new, {_MONITORED_COLUMNS} FROM clean_records
        QUALIFY row_number() OVER (PARTITION BY load_date, call_id ORDER BY seq DESC) = 1
        UNION ALL
        SELECT load_date, false, {_MONITORED_COLUMNS}
        FROM calls, (SELECT DISTINCT load_date FROM clean_records)
    ), counts AS (
        SELECT load_date, column_name, text, count(*) FILTER (is_new) AS brought,
               count(*) FILTER (NOT is_new) AS held
        FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (load_date, is_new))
              INTO NAME column_name VALUE text)
        GROUP BY ALL
    ), totals AS (
        SELECT *, sum(brought) OVER batch AS batch_size, sum(held) OVER batch AS table_size
        FROM counts WINDOW batch AS (PARTITION BY load_date, column_name)
    ), shifts AS (
        SELECT *, (brought * table_size - held * batch_size) / (batch_size * table_size) AS shift
        FROM totals WHERE table_size > 0
    )
    SELECT load_date, column_name, max(batch_size)::BIGINT AS batch_calls,
           sum(abs(shift)) / 2 AS distance, count(*) FILTER (held = 0) AS new_values,
           first(text ORDER BY shift DESC, text) AS top_value, max(shift) AS top_shift
    FROM shifts GROUP BY load_date, column_name
"""
