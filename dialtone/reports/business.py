"""The six standard reports. Each reads one or two columns and shuffles only partial aggregates.

Ties are broken by the grouping key, so the output is deterministic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.calls import is_callback, is_connected, is_long, rate_pct

TOP_AGENT_COUNT = 3


def rate_by(
    calls: DataFrame, key: str, condition: Column, count_col: str, rate_col: str
) -> DataFrame:
    """Return total calls, matching calls and the rounded match rate per ``key``, highest first."""
    return (
        calls.groupBy(key)
        .agg(F.count("*").alias("total_calls"), F.count_if(condition).alias(count_col))
        .withColumn(rate_col, rate_pct(count_col, "total_calls"))
        .orderBy(F.desc(rate_col), key)
    )


def language_connect_rates(calls: DataFrame) -> DataFrame:
    """Return the percentage of connected calls per language."""
    return rate_by(
        calls, "language", is_connected(), "connected_calls", "connect_rate_pct"
    )


def hourly_callback_rates(calls: DataFrame) -> DataFrame:
    """Return the callback request rate per IST hour, omitting hours with no calls."""
    return rate_by(
        calls, "call_hour", is_callback(), "callback_calls", "callback_rate_pct"
    )


def peak_callback_hour(calls: DataFrame) -> DataFrame:
    """Return the hour with the highest callback rate, regardless of call volume."""
    return (
        hourly_callback_rates(calls).limit(1).select("call_hour", "callback_rate_pct")
    )


def long_call_figures(calls: DataFrame) -> DataFrame:
    """Return the percentage of long calls and their mean promised amount, with imputed zeros."""
    avg_amount = F.avg(F.when(is_long(), F.col("amount_promised")))
    return calls.agg(
        rate_pct(F.count_if(is_long()), F.count("*")).alias("long_call_pct"),
        F.round(avg_amount, 2).alias("avg_amount_promised_long"),
    )


def busiest_agents(calls: DataFrame, count: int = TOP_AGENT_COUNT) -> DataFrame:
    """Return the top ``count`` agents by call volume, breaking ties by agent ID."""
    totals = calls.groupBy("agent_id").agg(F.count("*").alias("total_calls"))
    return totals.orderBy(F.desc("total_calls"), "agent_id").limit(count)


def calls_of_busiest_agents(
    calls: DataFrame, count: int = TOP_AGENT_COUNT
) -> DataFrame:
    """Return all calls of the top agents. Broadcasts ``count`` IDs to avoid shuffling the calls."""
    top_agents = F.broadcast(busiest_agents(calls, count))
    return calls.join(top_agents, "agent_id", "left_semi").select(*calls.columns)


def busiest_agent_outcomes(calls: DataFrame, count: int = TOP_AGENT_COUNT) -> DataFrame:
    """Count calls by outcome for each top agent, most frequent outcome first."""
    return (
        calls_of_busiest_agents(calls, count)
        .groupBy("agent_id", "call_outcome")
        .agg(F.count("*").alias("calls"))
        .orderBy("agent_id", F.desc("calls"), "call_outcome")
    )


def daily_volume(calls: DataFrame) -> DataFrame:
    """Count calls per IST date, omitting dates with no calls."""
    return (
        calls.groupBy("call_date").agg(F.count("*").alias("calls")).orderBy("call_date")
    )


# Exported reports, keyed by file name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "connect_rate_by_language": language_connect_rates,
    "callback_rate_by_hour": hourly_callback_rates,
    "long_calls_stats": long_call_figures,
    "top3_agents_outcomes": busiest_agent_outcomes,
    "top3_agents_totals": busiest_agents,
    "call_volume_by_date": daily_volume,
}
