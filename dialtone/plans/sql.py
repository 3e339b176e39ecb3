"""Independent DuckDB reference queries used by the tests to verify job outputs."""

from dialtone.cleaning.sql import CLEAN_CALLS, LATEST_VERSIONS, build_enrichment_sql
from dialtone.loading.sql import LOADED_AUDIT_ROWS, LOADED_CALLS, upsert_sql
from dialtone.reports.sql import REPORT_CELLS
from dialtone.validation.sql import ACCEPTED_RECORDS, VALIDATION_RESULTS

VERDICT_LISTING = f"SELECT seq, input_file, call_id, is_valid, validation_errors FROM ({VALIDATION_RESULTS})"

QUARANTINED_RECORDS = f"""
    SELECT seq, input_file, payload, len(errors)::INT AS error_count, validation_errors
    FROM ({VALIDATION_RESULTS}) WHERE NOT is_valid
"""


def _format_ist(column: str) -> str:
    return f"replace(strftime({column}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+05:30'"


EXPORTED_CLEAN_CALLS = f"""
    SELECT call_id, customer_phone, {_format_ist("start_time")} AS start_time,
           {_format_ist("end_time")} AS end_time, call_date::VARCHAR AS call_date,
           amount_promised, is_amount_imputed, notes
    FROM ({CLEAN_CALLS}) JOIN (
        SELECT call_id, notes FROM valid_records SEMI JOIN ({LATEST_VERSIONS}) USING (seq)
    ) USING (call_id)
"""

SIZES_AFTER_TWO_LOADS = f"""
    SELECT load_no, (SELECT count(*) FROM clean_records) AS records_submitted,
           (SELECT count(*) FROM ({LOADED_CALLS})) AS calls_rows,
           (SELECT count(*) FROM ({LOADED_AUDIT_ROWS})) AS log_rows
    FROM (VALUES (1), (2)) loads(load_no)
"""

_LATEST_ACCEPTED = f"""
    SELECT * FROM ({ACCEPTED_RECORDS}) QUALIFY seq = max(seq) OVER (PARTITION BY call_id)
"""

CALLS_AFTER_FULL_RUN = upsert_sql(
    "calls", "call_id", build_enrichment_sql(_LATEST_ACCEPTED)
)

REBUILT_REPORT_CELLS = f"WITH calls AS MATERIALIZED ({build_enrichment_sql(_LATEST_ACCEPTED)}) {REPORT_CELLS}"

AUDIT_ROWS_AND_KEPT_CALLS = f"""
    SELECT input_file, count(*) AS records_processed, count(*) FILTER (is_valid) AS valid_count,
           count(*) FILTER (NOT is_valid) AS rejected_count,
           count(*) FILTER (seq IN (SELECT seq FROM ({_LATEST_ACCEPTED}))) AS calls_kept
    FROM ({VALIDATION_RESULTS}) GROUP BY input_file
"""

CONTROL_TOTALS = r"""
    SELECT call_date, count(*) AS calls,
           sum(length(call_id) + length(agent_id) + length(customer_phone))::BIGINT AS text_chars,
           count(*) FILTER (regexp_matches(call_id || agent_id || customer_phone, '[,"\r\n]'))
               AS special_calls,
           count(*) - count(amount_promised) AS null_amounts,
           coalesce(sum(amount_promised), 0) AS amount_total, max(end_time) AS last_end
    FROM calls GROUP BY call_date
"""
