"""Analytics on each customer's ordered call history.

A placeholder phone number can account for a large share of all calls, so these queries use
:mod:`dialtone.operators.ordered`, which splits skewed keys across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.calls import (
    is_callback,
    is_connected,
    is_do_not_call,
    rate_pct,
    reported_promise_amount,
)
from dialtone.functions.times import minutes, whole_seconds
from dialtone.operators.ordered import (
    OrderedGroups,
    closest,
    greatest,
    least,
    ordered_groups,
    total,
)

_CALL_ORDER = ("start_time", "call_id")


def group_calls_by_customer(calls: DataFrame) -> OrderedGroups:
    """Group calls by phone number and order them by start time, breaking ties by call id."""
    return ordered_groups(calls, ["customer_phone"], _CALL_ORDER)


def match_callback_follow_ups(calls: DataFrame) -> DataFrame:
    """Match each callback request to the next call to that customer and compute the wait time.

    This as-of join needs a single sort: each request adds a marker row to its phone's timeline at
    the time it ends, and is matched to the first call after that marker.
    """
    call_event = F.struct(
        F.col("start_time").alias("moment"), F.lit(False).alias("is_marker")
    )
    ended_at = F.greatest("start_time", "end_time")
    marker_event = F.struct(ended_at.alias("moment"), F.lit(True).alias("is_marker"))
    events = F.when(is_callback(), F.array(call_event, marker_event)).otherwise(
        F.array(call_event)
    )
    timeline = calls.select(
        "call_id",
        "customer_phone",
        "agent_id",
        "call_outcome",
        "end_time",
        F.inline(events),
    )

    # Markers sort after calls with the same timestamp, so only strictly later calls can match.
    sort_keys = ["moment", "is_marker", "call_id"]
    call = F.when(
        ~F.col("is_marker"), F.struct("call_id", "call_outcome", "moment", "agent_id")
    )
    return (
        ordered_groups(
            timeline, ["customer_phone"], sort_keys, total_rows=calls.count()
        )
        .after(next=closest(call))
        .rows.filter("is_marker")
        .select(
            "call_id",
            "customer_phone",
            F.col("next.call_id").alias("next_call_id"),
            F.col("next.call_outcome").alias("next_outcome"),
            whole_seconds(F.col("next.moment") - F.col("end_time")).alias(
                "wait_seconds"
            ),
            (F.col("next.agent_id") == F.col("agent_id")).alias("same_agent"),
        )
    )


def compute_attempt_connect_rates(calls: DataFrame) -> DataFrame:
    """Return the connect rate by number of attempts since the customer was last reached."""
    attempt_no = F.col("earlier") + 1 - F.zeroifnull("reached_at")
    return (
        group_calls_by_customer(calls)
        .before(earlier=total(F.lit(1)))
        .before(reached_at=greatest(F.when(is_connected(), F.col("earlier") + 1)))
        .rows.groupBy(attempt_no.alias("attempt_no"))
        .agg(
            F.count("*").alias("total_calls"),
            F.count_if(is_connected()).alias("connected_calls"),
            F.count_if("retry_flag").alias("flagged_retries"),
        )
        .withColumn("connect_rate_pct", rate_pct("connected_calls", "total_calls"))
    )


def find_calls_after_opt_out(calls: DataFrame) -> DataFrame:
    """Return calls made after the customer's first do-not-call disposition, which never expires."""
    opt_out = F.when(is_do_not_call(), F.struct(*_CALL_ORDER, "call_date"))
    return (
        group_calls_by_customer(calls)
        .before(opt_out=least(opt_out))
        .rows.filter(F.col("start_time") > F.col("opt_out.start_time"))
        .select(
            "call_id",
            "agent_id",
            "customer_phone",
            "start_time",
            F.col("opt_out.call_id").alias("dnc_call_id"),
            F.datediff("call_date", "opt_out.call_date").alias("days_after"),
        )
    )


def get_customer_status(calls: DataFrame) -> DataFrame:
    """Return each customer's latest status for the next dialling list."""
    sort_key = F.struct(*_CALL_ORDER)
    promise_sort_key = F.when(reported_promise_amount().isNotNull(), sort_key)
    still_unreached = ~is_connected() & F.col("reached_later").isNull()
    return (
        group_calls_by_customer(calls)
        .after(reached_later=closest(F.when(is_connected(), True)))
        .rows.groupBy("customer_phone")
        .agg(
            F.count("*").alias("total_calls"),
            F.min("start_time").alias("first_call_at"),
            F.max("start_time").alias("last_call_at"),
            F.max_by("call_outcome", sort_key).alias("last_outcome"),
            F.max_by("disposition_code", sort_key).alias("last_disposition"),
            F.max_by("amount_promised", promise_sort_key).alias("last_promise"),
            F.count_if(still_unreached).alias("calls_since_connect"),
            F.bool_or(is_do_not_call()).alias("do_not_call"),
        )
    )


def find_calls_over_limit(calls: DataFrame, limit: int = 7, days: int = 7) -> DataFrame:
    """Return calls that exceed ``limit`` calls per customer in the ``days`` ending at their start.

    A sliding window would buffer a hot key's entire frame in memory. Instead, each call emits +1
    when it starts and -1 when it leaves the window, turning the count into a running sum.
    """
    start = F.col("start_time")
    events = F.array(
        F.struct(start.alias("moment"), F.lit(1).alias("change")),
        F.struct(
            (start + minutes(days * 24 * 60)).alias("moment"), F.lit(-1).alias("change")
        ),
    )
    timeline = calls.select("call_id", "agent_id", "customer_phone", F.inline(events))
    sort_keys = ["moment", "change", "call_id"]
    return (
        ordered_groups(
            timeline, ["customer_phone"], sort_keys, total_rows=2 * calls.count()
        )
        .before(recent=total(F.col("change")))
        .rows.filter((F.col("change") > 0) & (F.col("recent") >= limit))
        .select(
            "call_id",
            "agent_id",
            "customer_phone",
            F.col("moment").alias("start_time"),
            (F.col("recent") + 1).alias("calls_in_window"),
        )
    )


def count_retry_flag_errors(calls: DataFrame) -> DataFrame:
    """Count mismatches between ``retry_flag`` and actual redials for each agent.

    A call is a redial if the previous call to the same customer did not connect.
    """
    is_redial = F.col("last_connected").eqNullSafe(False)
    is_flagged = F.col("retry_flag")
    return (
        group_calls_by_customer(calls)
        .before(last_connected=closest(is_connected()))
        .rows.groupBy("agent_id")
        .agg(
            F.count("*").alias("total_calls"),
            F.count_if(is_redial).alias("redials"),
            F.count_if(is_redial & ~is_flagged).alias("unflagged_redials"),
            F.count_if(is_flagged & ~is_redial).alias("false_flags"),
            rate_pct(F.count_if(is_flagged == is_redial), F.count("*")).alias(
                "agreement_pct"
            ),
        )
    )
