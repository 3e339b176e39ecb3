"""Independent DuckDB SQL reference implementations of the validation queries, used by the tests."""

# Every raw record with its payload parsed as `doc`, which is null unless it is a JSON object.
PARSED_RECORDS = """
    SELECT *, CASE WHEN json_valid(payload) THEN
                  CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM call_logs
"""


def parse_local_timestamp(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp, ignoring its offset; null if invalid."""
    iso_pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
        r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
    )
    time_part = rf"left(regexp_extract({text}, '^.{{11}}([\d:.]+)', 1), 15)"
    padded_time = f"{time_part} || substr('00:00:00.000000', length({time_part}) + 1)"
    return f"""CASE WHEN regexp_full_match({text}, '{iso_pattern}') AND left({text}, 4) <> '0000'
                    THEN try_cast(left({text}, 10) || ' ' || {padded_time} AS TIMESTAMP) END"""


def parse_utc_timestamp(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp and converts it to UTC using its offset."""
    offset = rf"regexp_extract({text}, '[+-]\d\d:\d\d$')"
    offset_minutes = (
        f"try_cast({offset}[2:3] AS INT) * 60 + try_cast({offset}[5:6] AS INT)"
    )
    return f"{parse_local_timestamp(text)} - to_minutes(coalesce(({offset_minutes}) * if({offset}[1] = '-', -1, 1), 0))"


def get_json_type(value: str) -> str:
    """Return SQL for the JSON type of ``value``."""
    return f"""CASE coalesce(json_type({value}), '')
        WHEN '' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END"""


_ALLOWED_VALUES = """(VALUES
    (20, 'call_outcome', ['connected', 'no_answer', 'dropped', 'callback_requested']),
    (21, 'language', ['Hindi', 'English', 'Marathi']),
    (22, 'disposition_code', ['PTP', 'RTP', 'WN', 'NI', 'DNC', 'BUSY', 'SWITCHED_OFF'])
) allowed(place, field, options)"""


def _build_violations_sql(source_sql: str) -> str:
    """Return SQL with one row per rule violation in ``source_sql``; ``place`` is its sort key."""
    return f"""
        WITH source AS ({source_sql})
        SELECT seq, place, field, NULL AS json_type, 'missing field: ' || field AS reason
        FROM source, (VALUES (1, 'call_id'), (2, 'agent_id'), (3, 'customer_phone'),
                             (4, 'start_time'), (5, 'end_time'), (6, 'call_outcome'),
                             (7, 'language'), (8, 'disposition_code'), (9, 'retry_flag')
                     ) required(place, field)
        WHERE coalesce(doc ->> field, '') = ''
        UNION ALL
        SELECT seq, place, field, {get_json_type("doc -> field")} AS kind, field || complaint
        FROM source, (VALUES (10, 'retry_flag', ' is not a boolean', 'boolean'),
                             (11, 'amount_promised', ' is not a number', 'number')
                     ) typed(place, field, complaint, wanted)
        WHERE kind NOT IN ('absent', 'null', 'boolean', wanted)
        UNION ALL
        SELECT seq, place, field, NULL, 'invalid ' || field || ': ' || (doc ->> field)
        FROM source, {_ALLOWED_VALUES}
        WHERE NOT list_contains(options, doc ->> field)
        UNION ALL
        SELECT seq, place, field, NULL, 'malformed ' || field || ': ' || (doc ->> field)
        FROM source, (VALUES (30, 'start_time'), (31, 'end_time')) times(place, field)
        WHERE (doc ->> field) IS NOT NULL AND {parse_local_timestamp("(doc ->> field)")} IS NULL
        UNION ALL
        SELECT seq, 32, 'order', NULL, 'end_time is not after start_time'
        FROM source
        WHERE {parse_utc_timestamp("(doc ->> 'end_time')")} <= {parse_utc_timestamp("(doc ->> 'start_time')")}
    """


_RULE_VIOLATIONS = _build_violations_sql(PARSED_RECORDS)

MISSING_FIELDS = f"SELECT seq, field, reason FROM ({_RULE_VIOLATIONS}) WHERE place < 10"
MISTYPED_FIELDS = f"SELECT seq, field, json_type, reason FROM ({_RULE_VIOLATIONS}) WHERE place IN (10, 11)"
DISALLOWED_VALUES = (
    f"SELECT seq, field, reason FROM ({_RULE_VIOLATIONS}) WHERE place BETWEEN 20 AND 29"
)
INVALID_CALL_TIMES = (
    f"SELECT seq, field AS rule, reason FROM ({_RULE_VIOLATIONS}) WHERE place >= 30"
)

# Every raw record with its rule violations, the accepted seq for its file and id, and all errors.
VALIDATION_RESULTS = f"""
    WITH checked AS (
        SELECT objects.*, doc ->> 'call_id' AS call_id, coalesce(found, []) AS faults
        FROM ({PARSED_RECORDS}) objects
        LEFT JOIN (SELECT seq, list(reason ORDER BY place) AS found FROM ({_RULE_VIOLATIONS}) GROUP BY seq)
            USING (seq)
    ), ranked AS (
        SELECT *, min(seq) FILTER (len(faults) = 0)
                      OVER (PARTITION BY input_file, call_id) AS accepted_seq
        FROM checked
    )
    SELECT *,
           faults || if(seq > accepted_seq, ['duplicate call_id: ' || call_id], []) AS errors,
           len(errors) = 0 AS is_valid,
           coalesce(array_to_string(errors, '; '), '') AS validation_errors
    FROM ranked
"""

# One row per record and rejection reason.
REJECTION_REASONS = f"SELECT *, split_part(unnest(errors), ':', 1) AS category FROM ({VALIDATION_RESULTS})"

DUPLICATE_RECORDS = f"""
    SELECT copy.seq, copy.input_file, call_id, accepted_seq, len(faults) > 0 AS has_own_faults,
           copy.payload = accepted.payload AS is_exact_copy
    FROM ({VALIDATION_RESULTS}) copy JOIN call_logs accepted ON accepted.seq = accepted_seq
    WHERE copy.seq > accepted_seq
"""

# The ten typed call fields of a record with no rule violations.
TYPED_FIELDS = """
    call_id, doc ->> 'agent_id' AS agent_id, doc ->> 'customer_phone' AS customer_phone,
    doc ->> 'start_time' AS start_time, doc ->> 'end_time' AS end_time,
    doc ->> 'call_outcome' AS call_outcome, doc ->> 'language' AS language,
    doc ->> 'disposition_code' AS disposition_code,
    CASE doc ->> 'amount_promised' WHEN 'true' THEN 1 WHEN 'false' THEN 0
        ELSE try_cast(doc ->> 'amount_promised' AS DOUBLE) END AS amount_promised,
    (doc ->> 'retry_flag') = 'true' AS retry_flag
"""

ACCEPTED_RECORDS = (
    f"SELECT seq, input_file, {TYPED_FIELDS} FROM ({VALIDATION_RESULTS}) WHERE is_valid"
)

REASONS_BY_CATEGORY = f"""
    SELECT category, count(*) AS reasons, count(DISTINCT seq) AS records
    FROM ({REJECTION_REASONS}) GROUP BY category ORDER BY category
"""

REJECTS_BY_AGENT = f"""
    WITH commonest AS (
        SELECT coalesce(doc ->> 'agent_id', '') AS agent_id, category AS top_category
        FROM ({REJECTION_REASONS}) GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY count(*) DESC, category) = 1
    ), counted AS (
        SELECT coalesce(doc ->> 'agent_id', '') AS agent_id, count(*) AS records,
               count(*) FILTER (NOT is_valid) AS rejected
        FROM ({VALIDATION_RESULTS}) GROUP BY 1
    )
    SELECT agent_id, records, rejected, 100::DOUBLE * rejected / records AS reject_pct, top_category
    FROM counted LEFT JOIN commonest USING (agent_id)
"""

LOST_CALLS = f"""
    SELECT call_id, count(*) AS records, count(DISTINCT input_file) AS files, max(seq) AS last_seq,
           arg_max(validation_errors, seq) AS last_errors
    FROM ({VALIDATION_RESULTS})
    WHERE call_id <> '' AND call_id NOT IN (SELECT call_id FROM calls)
    GROUP BY call_id HAVING NOT bool_or(is_valid)
"""

ARRIVAL_DELAYS = f"""
    WITH firsts AS (
        SELECT ({parse_local_timestamp("(doc ->> 'start_time')")} + INTERVAL 330 MINUTE)::DATE AS call_date,
               ((received_at + INTERVAL 330 MINUTE)::DATE - call_date)::INT AS days_late
        FROM ({VALIDATION_RESULTS}) WHERE is_valid
        QUALIFY seq = min(seq) OVER (PARTITION BY call_id)
    )
    SELECT call_date, days_late, count(*) AS calls,
           100::DOUBLE * sum(count(*)) OVER (PARTITION BY call_date ORDER BY days_late)
               / sum(count(*)) OVER (PARTITION BY call_date) AS arrived_pct
    FROM firsts GROUP BY call_date, days_late
"""

CALL_ID_COUNTS = f"""
    SELECT count(*) AS total_records, count(DISTINCT [doc ->> 'call_id']) AS unique_call_ids,
           total_records - unique_call_ids AS duplicate_rows
    FROM ({PARSED_RECORDS})
"""

PAYLOAD_KEYS = f"""
    SELECT entry.key AS field, {get_json_type("entry.value")} AS json_type,
           entry.key IN ('call_id', 'agent_id', 'customer_phone', 'start_time', 'end_time',
                         'call_outcome', 'language', 'disposition_code', 'amount_promised',
                         'retry_flag') AS is_known,
           count(*) AS records, count(DISTINCT input_file) AS files,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM ({PARSED_RECORDS}) objects, json_each(doc) entry
    GROUP BY 1, 2, 3
"""


def _extract_if_type(value: str, type_suffix: str) -> str:
    return (
        f"CASE WHEN json_type({value}) LIKE '%{type_suffix}' THEN {value} ->> '$' END"
    )


# Distinct run logs with typed columns and the failure breakdown as a list of entries.
_RUN_LOGS = f"""
    WITH logs AS (
        SELECT DISTINCT seq, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc
        FROM run_logs
    ), entries AS (
        SELECT seq, list({{'category': entry.key, 'reasons': try_cast(entry.value AS BIGINT)}}
                         ORDER BY entry.key) AS found
        FROM logs, json_each(doc -> 'failure_breakdown') entry
        WHERE json_type(entry.value) LIKE '%BIGINT' GROUP BY seq
    )
    SELECT seq,
           {parse_local_timestamp(_extract_if_type("(doc -> 'run_timestamp')", "VARCHAR"))} AS run_timestamp,
           {_extract_if_type("(doc -> 'input_file')", "VARCHAR")} AS input_file,
           try_cast({_extract_if_type("(doc -> 'total_records')", "BIGINT")} AS BIGINT) AS total_records,
           try_cast({_extract_if_type("(doc -> 'valid_count')", "BIGINT")} AS BIGINT) AS valid_count,
           try_cast({_extract_if_type("(doc -> 'invalid_count')", "BIGINT")} AS BIGINT) AS invalid_count,
           CASE WHEN json_type(doc -> 'failure_breakdown') = 'OBJECT'
                THEN coalesce(found, []) END AS breakdown
    FROM logs LEFT JOIN entries USING (seq)
"""

TYPED_RUN_LOGS = f"""
    SELECT * EXCLUDE (breakdown),
           CASE WHEN breakdown IS NOT NULL THEN coalesce(
               array_to_string([e.category || '=' || e.reasons FOR e IN breakdown], '; '), ''
           ) END AS failure_breakdown
    FROM ({_RUN_LOGS})
"""

# The latest log for each run.
LATEST_RUN_LOGS = f"""
    SELECT * FROM ({_RUN_LOGS}) WHERE run_timestamp IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY run_timestamp)
"""

QUALITY_TREND = f"""
    WITH runs AS (SELECT *, run_timestamp::DATE AS run_date FROM ({LATEST_RUN_LOGS})),
    days AS (
        SELECT run_date, coalesce(sum(total_records), 0)::BIGINT AS day_records FROM runs GROUP BY 1
    )
    SELECT run_date, category, sum(reasons)::BIGINT AS reasons, count(*) AS runs_affected,
           day_records, 1000::DOUBLE * sum(reasons) / nullif(day_records, 0) AS reasons_per_1000
    FROM (SELECT run_date, unnest(breakdown, recursive := true) FROM runs)
    JOIN days USING (run_date)
    GROUP BY run_date, category, day_records
"""

# Records with rule violations, after any applicable repairs.
_REPAIRED = f"""
    WITH faulty AS (SELECT seq, call_id, doc FROM ({VALIDATION_RESULTS}) WHERE len(faults) > 0),
    repairs AS (
        SELECT seq, place, field, to_json(option) AS fixed
        FROM faulty, (SELECT place, field, unnest(options) AS option FROM {_ALLOWED_VALUES})
        WHERE (doc ->> field) <> option AND lower(trim(doc ->> field, ' ')) = lower(option)
          AND regexp_full_match(doc ->> field, '[ -~]*')
        UNION ALL
        SELECT seq, 23, 'amount_promised', to_json(try_cast(doc ->> 'amount_promised' AS DOUBLE))
        FROM faulty WHERE regexp_full_match(doc -> 'amount_promised', '"[0-9]+"')
        UNION ALL
        SELECT seq, 24, 'retry_flag', to_json((doc ->> 'retry_flag') = 'true')
        FROM faulty WHERE regexp_full_match(doc -> 'retry_flag', '"(true|false)"')
    )
    SELECT seq, call_id, coalesce(fields, '') AS repaired_fields,
           json_merge_patch(doc, coalesce(patch, '{{}}')) AS doc
    FROM faulty LEFT JOIN (
        SELECT seq, string_agg(field, ',' ORDER BY place) AS fields,
               json_group_object(field, fixed) AS patch
        FROM repairs GROUP BY seq
    ) USING (seq)
"""

REPAIR_REPORT = f"""
    WITH repaired AS ({_REPAIRED}), remaining AS (
        SELECT seq, string_agg(reason, '; ' ORDER BY place) AS errors
        FROM ({_build_violations_sql("SELECT * FROM repaired")}) GROUP BY seq
    )
    SELECT seq, call_id, repaired_fields, coalesce(errors, '') AS remaining_errors,
           errors IS NULL
               AND call_id NOT IN (SELECT call_id FROM ({VALIDATION_RESULTS}) WHERE is_valid)
               AND seq = min(seq) FILTER (errors IS NULL) OVER (PARTITION BY call_id) AS recovered
    FROM repaired LEFT JOIN remaining USING (seq)
"""
