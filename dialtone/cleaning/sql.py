"""DuckDB reference SQL that the tests use to independently verify the cleaning queries."""

from dialtone.schema import CALL_FIELDS
from dialtone.validation.sql import parse_local_timestamp, parse_utc_timestamp

LATEST_VERSIONS = f"""
    SELECT * EXCLUDE (notes), count(*) OVER (PARTITION BY call_id) AS versions
    FROM valid_records
    WHERE {parse_local_timestamp("start_time")} IS NOT NULL AND {parse_local_timestamp("end_time")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY {parse_local_timestamp("start_time")} DESC, seq) = 1
"""


def build_enrichment_sql(records_sql: str) -> str:
    """Build SQL that derives the 16 calls table columns from a query of valid records."""
    return f"""
        SELECT call_id, agent_id, customer_phone, began AS start_time, ended AS end_time,
               call_outcome, language, disposition_code,
               coalesce(amount, 0) AS amount_promised, retry_flag,
               micros // 1000000 AS call_duration_seconds, hour(began)::INT AS call_hour,
               began::DATE AS call_date, isodow(began) > 5 AS is_weekend,
               CASE WHEN micros < 60000000 THEN 'short' WHEN micros > 300000000 THEN 'long'
                    ELSE 'medium' END AS duration_bucket,
               amount IS NULL AS is_amount_imputed
        FROM (
            SELECT *, amount_promised AS amount,
                   {parse_local_timestamp("start_time")} + INTERVAL 330 MINUTE AS began,
                   {parse_local_timestamp("end_time")} + INTERVAL 330 MINUTE AS ended,
                   epoch_us(ended) - epoch_us(began) AS micros
            FROM ({records_sql})
        )
    """


CLEAN_CALLS = build_enrichment_sql(LATEST_VERSIONS)

CLEANING_SUMMARY = f"""
    SELECT records_in, records_out, records_in - records_out AS duplicates_removed, amounts_imputed
    FROM (
        SELECT (SELECT count(*) FROM valid_records) AS records_in, count(*) AS records_out,
               count(*) FILTER (is_amount_imputed) AS amounts_imputed
        FROM ({CLEAN_CALLS})
    )
"""

BUCKET_COUNTS = f"""
    SELECT duration_bucket, position, count(call_id) AS calls
    FROM (VALUES ('short', 1), ('medium', 2), ('long', 3)) buckets(duration_bucket, position)
    LEFT JOIN ({CLEAN_CALLS}) USING (duration_bucket)
    GROUP BY ALL ORDER BY position
"""

_VALUE_FIELDS = CALL_FIELDS[1:]
_CONFLICTING_FIELD_EXPRS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _VALUE_FIELDS
)

CONFLICTING_VERSIONS = f"""
    SELECT call_id, count(*) AS records, count(DISTINCT row({", ".join(_VALUE_FIELDS)})) AS versions,
           concat_ws(',', {_CONFLICTING_FIELD_EXPRS}) AS differing_fields,
           min(seq) AS first_seq, max(seq) AS last_seq
    FROM valid_records GROUP BY call_id HAVING versions > 1
"""

RESENT_CALL_CLUSTERS = f"""
    WITH RECURSIVE sightings AS (
        SELECT call_id, min(call_id) OVER (PARTITION BY agent_id, customer_phone, began) AS hub
        FROM (SELECT *, {parse_local_timestamp("start_time")} AS began FROM valid_records) WHERE began IS NOT NULL
    ), links AS (
        SELECT call_id AS source, hub AS target FROM sightings
        UNION SELECT hub, call_id FROM sightings
    ), reach(call_id, label) AS (
        SELECT DISTINCT call_id, call_id FROM valid_records
        UNION
        SELECT target, label FROM reach JOIN links ON source = call_id WHERE label < target
    )
    SELECT call_id, min(label) AS cluster_id,
           count(*) OVER (PARTITION BY min(label)) AS cluster_size
    FROM reach GROUP BY call_id
"""

UTC_OFFSET_ERRORS = f"""
    SELECT call_id, stored_start, true_start, stored_micros // 1000000 AS stored_seconds,
           true_micros // 1000000 AS true_seconds,
           stored_start::DATE <> true_start::DATE AS wrong_date,
           (stored_micros < 60e6) <> (true_micros < 60e6)
               OR (stored_micros > 300e6) <> (true_micros > 300e6) AS wrong_bucket
    FROM (
        SELECT call_id, {parse_local_timestamp("start_time")} + INTERVAL 330 MINUTE AS stored_start,
               {parse_utc_timestamp("start_time")} + INTERVAL 330 MINUTE AS true_start,
               epoch_us({parse_local_timestamp("end_time")}) - epoch_us({parse_local_timestamp("start_time")}) AS stored_micros,
               epoch_us({parse_utc_timestamp("end_time")}) - epoch_us({parse_utc_timestamp("start_time")}) AS true_micros
        FROM ({LATEST_VERSIONS})
    )
    WHERE stored_start <> true_start OR stored_micros <> true_micros
"""

_DURATION_MICROS = "(epoch_us(end_time) - epoch_us(start_time))"
_CHECK_CONDITIONS = {
    "does not end after its start": "end_time <= start_time",
    "lasts over a day": "end_time > start_time + INTERVAL 1 DAY",
    "amount is null": "amount_promised IS NULL",
    "amount is negative": "amount_promised < 0",
    "imputed amount is not 0": "is_amount_imputed AND amount_promised <> 0",
    "call_duration_seconds disagrees with the times": (
        f"call_duration_seconds <> {_DURATION_MICROS} // 1000000"
    ),
    "duration_bucket disagrees with the times": (
        f"duration_bucket <> if({_DURATION_MICROS} < 60e6, 'short', if({_DURATION_MICROS} > 300e6, 'long', 'medium'))"
    ),
    "call_hour disagrees with the times": "call_hour <> hour(start_time)",
    "call_date disagrees with the times": "call_date <> start_time::DATE",
    "is_weekend disagrees with the times": "is_weekend <> (isodow(start_time) > 5)",
}

QUALITY_CHECKS = " UNION ALL ".join(
    f"""SELECT '{finding}' AS finding, count(*) AS calls, min(call_id) AS first_call_id
        FROM calls WHERE {failure_condition}"""
    for finding, failure_condition in _CHECK_CONDITIONS.items()
)
