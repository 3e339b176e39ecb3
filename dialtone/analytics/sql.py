"""Independent DuckDB SQL reference queries for testing the exact (non-approximate) analytics."""

from dialtone.reports.sql import CALLBACK, CONNECTED, LONG, rate_pct

_REPORTED_PROMISE_AMOUNT = "if(is_amount_imputed, NULL, amount_promised)"

AGENT_SCORECARDS = f"""
    SELECT agent_id, count(*) AS total_calls, count(DISTINCT customer_phone) AS customers,
           count(*) FILTER ({CONNECTED}) AS connected,
           count(*) FILTER (call_outcome = 'no_answer') AS no_answer,
           count(*) FILTER (call_outcome = 'dropped') AS dropped,
           count(*) FILTER ({CALLBACK}) AS callback_requested,
           count(*) FILTER (retry_flag) AS retries,
           coalesce(sum(call_duration_seconds) FILTER ({CONNECTED} AND call_duration_seconds > 0),
                    0)::BIGINT AS talk_seconds,
           count({_REPORTED_PROMISE_AMOUNT}) AS promises, coalesce(sum({_REPORTED_PROMISE_AMOUNT}), 0) AS promised_total,
           rank() OVER (ORDER BY count(*) DESC) AS volume_rank
    FROM calls GROUP BY agent_id
"""

DAILY_TOP_AGENTS = f"""
    SELECT call_date, language,
           row_number() OVER (
               PARTITION BY call_date, language ORDER BY count(*) DESC, agent_id)::INT
               AS place,
           agent_id, count(*) AS total_calls, count(*) FILTER ({CONNECTED}) AS connected_calls
    FROM calls GROUP BY call_date, language, agent_id QUALIFY place <= 3
"""

BUSY_TIME = """
    WITH spans AS (
        SELECT *, coalesce(start_time >= max(end_time) OVER (
                      PARTITION BY agent_id, call_date ORDER BY start_time, call_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
        FROM calls WHERE end_time > start_time
    ), stretches AS (
        SELECT agent_id, call_date, stretch, count(*) AS members,
               sum(epoch_us(end_time) - epoch_us(start_time)) AS summed,
               epoch_us(max(end_time)) - epoch_us(min(start_time)) AS busy
        FROM (
            SELECT *, sum(opens::INT) OVER (
                          PARTITION BY agent_id, call_date ORDER BY start_time, call_id) AS stretch
            FROM spans
        ) GROUP BY ALL
    )
    SELECT agent_id, call_date, sum(members)::BIGINT AS calls, sum(summed) / 1e6 AS summed_seconds,
           sum(busy) / 1e6 AS busy_seconds,
           sum(if(members > 1, members, 0))::BIGINT AS overlapping_calls
    FROM stretches GROUP BY ALL
"""

CALLBACK_FOLLOW_UPS = f"""
    WITH first_at_each_start AS (
        SELECT * FROM calls
        QUALIFY call_id = min(call_id) OVER (PARTITION BY customer_phone, start_time)
    ), requests AS (
        SELECT *, greatest(start_time, end_time) AS over_at FROM calls WHERE {CALLBACK}
    )
    SELECT r.call_id, r.customer_phone, n.call_id AS next_call_id, n.call_outcome AS next_outcome,
           (epoch_us(n.start_time) - epoch_us(r.end_time)) // 1000000 AS wait_seconds,
           n.agent_id = r.agent_id AS same_agent
    FROM requests r ASOF LEFT JOIN first_at_each_start n
        ON r.customer_phone = n.customer_phone AND r.over_at < n.start_time
"""

ATTEMPT_CONNECT_RATES = f"""
    WITH streaks AS (
        SELECT *, count(*) FILTER ({CONNECTED}) OVER (
                      PARTITION BY customer_phone ORDER BY start_time, call_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS streak
        FROM calls
    ), attempts AS (
        SELECT *, row_number() OVER (
                      PARTITION BY customer_phone, streak ORDER BY start_time, call_id
                  ) AS attempt_no
        FROM streaks
    )
    SELECT attempt_no, count(*) AS total_calls, count(*) FILTER ({CONNECTED}) AS connected_calls,
           count(*) FILTER (retry_flag) AS flagged_retries,
           {rate_pct(CONNECTED)} AS connect_rate_pct
    FROM attempts GROUP BY attempt_no
"""

CALLS_AFTER_OPT_OUT = """
    WITH opt_outs AS (
        SELECT * FROM calls WHERE disposition_code = 'DNC'
        QUALIFY row_number() OVER (PARTITION BY customer_phone ORDER BY start_time, call_id) = 1
    )
    SELECT c.call_id, c.agent_id, customer_phone, c.start_time, o.call_id AS dnc_call_id,
           (c.call_date - o.call_date)::INT AS days_after
    FROM calls c JOIN opt_outs o USING (customer_phone) WHERE c.start_time > o.start_time
"""

CUSTOMER_STATUS = f"""
    SELECT customer_phone, count(*) AS total_calls,
           min(start_time) AS first_call_at, max(start_time) AS last_call_at,
           arg_max(call_outcome, place) AS last_outcome,
           arg_max(disposition_code, place) AS last_disposition,
           arg_max({_REPORTED_PROMISE_AMOUNT}, place) AS last_promise,
           count(*) - coalesce(max(place) FILTER ({CONNECTED}), 0) AS calls_since_connect,
           bool_or(disposition_code = 'DNC') AS do_not_call
    FROM (
        SELECT *, row_number() OVER (
                      PARTITION BY customer_phone ORDER BY start_time, call_id) AS place
        FROM calls
    ) GROUP BY customer_phone
"""

CALLS_OVER_LIMIT = """
    SELECT c.call_id, c.agent_id, customer_phone, c.start_time, count(*) AS calls_in_window
    FROM calls c JOIN calls earlier USING (customer_phone)
    WHERE earlier.start_time > c.start_time - INTERVAL 7 DAY
      AND (earlier.start_time, earlier.call_id) <= (c.start_time, c.call_id)
    GROUP BY ALL HAVING count(*) > 7
"""

RETRY_FLAG_ERRORS = f"""
    SELECT agent_id, count(*) AS total_calls, count(*) FILTER (is_redial) AS redials,
           count(*) FILTER (is_redial > retry_flag) AS unflagged_redials,
           count(*) FILTER (is_redial < retry_flag) AS false_flags,
           {rate_pct("is_redial = retry_flag")} AS agreement_pct
    FROM (
        SELECT *, lag(call_outcome <> 'connected', 1, false) OVER (
                      PARTITION BY customer_phone ORDER BY start_time, call_id) AS is_redial
        FROM calls
    ) GROUP BY agent_id
"""

VOLUME_TREND = """
    WITH dates AS (
        SELECT unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY))::DATE
                   AS call_date
        FROM calls
    ), daily AS (
        SELECT language, call_date, count(call_id) AS calls
        FROM (SELECT * FROM (SELECT DISTINCT language FROM calls), dates)
        LEFT JOIN calls USING (language, call_date) GROUP BY ALL
    )
    SELECT *, avg(calls) OVER (by_date ROWS 6 PRECEDING) AS avg_7d,
           calls - lag(calls, 7) OVER by_date AS change_vs_week_ago,
           (sum(calls) OVER by_date)::BIGINT AS running_calls
    FROM daily WINDOW by_date AS (PARTITION BY language ORDER BY call_date)
"""

PEAK_CONCURRENCY = """
    WITH events AS (
        SELECT unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS change
        FROM calls WHERE end_time > start_time
    ), starts AS (
        SELECT moment, (sum(change) OVER (ORDER BY moment))::BIGINT AS lines
        FROM events QUALIFY change = 1
    )
    SELECT date_trunc('hour', moment) AS hour_start, count(*) AS calls_started,
           max(lines) AS peak_calls, first(moment ORDER BY lines DESC, moment) AS peak_at
    FROM starts GROUP BY 1
"""

HEAVILY_DIALLED_PHONES = """
    SELECT customer_phone, count(*) AS approx_calls FROM calls
    GROUP BY ALL HAVING 500 * count(*) >= (SELECT count(*) FROM calls)
"""

RATES_CUBE = f"""
    SELECT concat_ws(',', if(grouping(language) = 0, 'language', NULL),
                          if(grouping(call_hour) = 0, 'call_hour', NULL),
                          if(grouping(is_weekend) = 0, 'is_weekend', NULL),
                          if(grouping(retry_flag) = 0, 'retry_flag', NULL)) AS grouped_by,
           language, call_hour, is_weekend, retry_flag, count(*) AS total_calls,
           {rate_pct(CONNECTED)} AS connect_rate_pct, {rate_pct(CALLBACK)} AS callback_rate_pct,
           {rate_pct(LONG)} AS long_call_pct
    FROM calls GROUP BY CUBE (language, call_hour, is_weekend, retry_flag) HAVING count(*) > 0
"""

OUTCOMES_BY_DISPOSITION = f"""
    SELECT call_outcome, disposition_code, count(*) AS calls,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY call_outcome) AS pct_of_outcome,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY disposition_code)
               AS pct_of_disposition,
           count({_REPORTED_PROMISE_AMOUNT}) AS with_amount
    FROM calls GROUP BY call_outcome, disposition_code
"""

PROMISE_STATS = f"""
    SELECT language, duration_bucket, count(*) AS calls, count({_REPORTED_PROMISE_AMOUNT}) AS promises,
           sum({_REPORTED_PROMISE_AMOUNT}) AS promised_total, avg({_REPORTED_PROMISE_AMOUNT}) AS promised_avg,
           median({_REPORTED_PROMISE_AMOUNT}) AS promised_median, avg(amount_promised) AS avg_with_imputed
    FROM calls GROUP BY ALL
"""

WEEKLY_COHORTS = """
    WITH dated AS (
        SELECT *, date_trunc('week', call_date)::DATE AS week,
               min(date_trunc('week', call_date)::DATE) OVER (PARTITION BY customer_phone)
                   AS cohort_week
        FROM calls
    )
    SELECT cohort_week, week_start, ((week_start - cohort_week) // 7)::INT AS weeks_since,
           count(DISTINCT customer_phone) AS customers, count(*) AS calls,
           count(DISTINCT customer_phone) FILTER (call_outcome = 'connected') AS reached,
           count(DISTINCT customer_phone) FILTER (disposition_code = 'PTP') AS promised,
           100 * promised / customers AS promised_pct
    FROM dated JOIN (SELECT DISTINCT week AS week_start FROM dated) ON week <= week_start
    GROUP BY cohort_week, week_start
"""
