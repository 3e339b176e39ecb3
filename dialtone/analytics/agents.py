"""Agent performance metrics.

The automatic dialler counts as an agent and makes a large share of all calls, so ``agent_id`` is
a skewed key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.calls import is_connected, reported_promise_amount
from dialtone.functions.draws import DEFAULT_SEED, ticket
from dialtone.functions.times import exact_seconds
from dialtone.operators.ordered import closest, greatest, ordered_groups
from dialtone.operators.ranking import top_n_per_group
from dialtone.schema import ALLOWED_VALUES
from dialtone.session import materialize


def build_agent_scorecards(calls: DataFrame) -> DataFrame:
    """Return each agent's call volume, rank, outcome counts, talk time and non-imputed promises."""
    talk_time = F.when(is_connected(), F.greatest("call_duration_seconds", F.lit(0)))
    outcomes = ALLOWED_VALUES["call_outcome"]
    scorecards = materialize(
        calls.groupBy("agent_id").agg(
            F.count("*").alias("total_calls"),
            F.count_distinct("customer_phone").alias("customers"),
            *[
                F.count_if(F.col("call_outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ],
            F.count_if("retry_flag").alias("retries"),
            F.zeroifnull(F.sum(talk_time)).alias("talk_seconds"),
            F.count(reported_promise_amount()).alias("promises"),
            F.zeroifnull(F.sum(reported_promise_amount())).alias("promised_total"),
        )
    )
    # Rank the distinct totals instead of the agents. N calls yield at most sqrt(2N) distinct
    # totals, which bounds the size of the unpartitioned window and the broadcast.
    agents_ahead = F.sum("count").over(Window.orderBy(F.desc("total_calls"))) - F.col(
        "count"
    )
    ranks = (
        scorecards.groupBy("total_calls")
        .count()
        .withColumn("volume_rank", agents_ahead + 1)
    )
    return scorecards.join(F.broadcast(ranks), "total_calls").select(
        *scorecards.columns, "volume_rank"
    )


def get_daily_top_agents(calls: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` agents by call volume for each date and language."""
    group_keys = ["call_date", "language"]
    agent_counts = calls.groupBy(*group_keys, "agent_id").agg(
        F.count("*").alias("total_calls"),
        F.count_if(is_connected()).alias("connected_calls"),
    )
    top_agents = top_n_per_group(
        agent_counts, group_keys, [F.desc("total_calls"), "agent_id"], top_n
    )
    return top_agents.select(
        *group_keys, "place", "agent_id", "total_calls", "connected_calls"
    )


def compute_busy_time(calls: DataFrame) -> DataFrame:
    """Return each agent's daily call time and number of overlapping calls.

    ``summed_seconds`` adds up all durations, while ``busy_seconds`` counts overlapping time once.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    group_keys = ["agent_id", "call_date"]
    intervals = calls.filter(end > start).select(*group_keys, "call_id", start, end)
    # In start order, a call contributes only its time past the latest end of all earlier calls.
    added_time = end - F.least(end, F.greatest(start, "busy_until"))
    has_overlap = (F.col("busy_until") > start) | (F.col("next_start") < end)
    return (
        ordered_groups(
            intervals, group_keys, ["start_time", "call_id"], shaped_like=calls
        )
        .before(busy_until=greatest(end))
        .after(next_start=closest(start))
        .rows.groupBy(*group_keys)
        .agg(
            F.count("*").alias("calls"),
            F.sum(exact_seconds(end - start)).cast("double").alias("summed_seconds"),
            F.sum(exact_seconds(added_time)).cast("double").alias("busy_seconds"),
            F.count_if(has_overlap).alias("overlapping_calls"),
        )
    )


def sample_calls_for_review(
    calls: DataFrame, calls_per_week: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible uniform sample of connected calls per agent and week for review."""
    group_keys = ["agent_id", "week_start"]
    week_start = F.date_sub("call_date", F.weekday("call_date"))
    eligible = calls.filter(is_connected()).select(
        "call_id", "agent_id", week_start.alias("week_start")
    )
    sampled = top_n_per_group(
        eligible,
        group_keys,
        [ticket(seed, "review", "call_id"), "call_id"],
        calls_per_week,
    )
    group_sizes = eligible.groupBy(*group_keys).agg(F.count("*").alias("group_calls"))
    return sampled.join(group_sizes, group_keys).select(
        *eligible.columns, "group_calls"
    )
