"""Weekly cohort analysis of customers, grouped by the week of their first call."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.calls import is_connected
from dialtone.session import materialize_table

_COUNT_COLUMNS = ("customers", "calls", "reached", "promised")


def build_weekly_cohorts(calls: DataFrame) -> DataFrame:
    """Return cumulative counts of calls, customers reached and customers who promised to pay.

    Each cohort has a row for its first week and for every later week in which the table has calls.
    """
    increments = materialize_table(_compute_weekly_increments(calls))
    active_weeks = increments.agg(F.collect_set("week_start")).first()[0]
    weeks = F.explode(F.array(*map(F.lit, active_weeks)).cast("array<date>")).alias(
        "week_start"
    )
    cohort_grid = increments.select("cohort_week").distinct().select("*", weeks)
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_start")
    return (
        cohort_grid.filter(F.col("week_start") >= F.col("cohort_week"))
        .join(increments, ["cohort_week", "week_start"], "left")
        .select(
            "cohort_week",
            "week_start",
            (F.datediff("week_start", "cohort_week") / 7)
            .cast("int")
            .alias("weeks_since"),
            *[
                F.sum(name).over(cumulative_window).alias(name)
                for name in _COUNT_COLUMNS
            ],
        )
        .withColumn("promised_pct", 100.0 * F.col("promised") / F.col("customers"))
    )


def _compute_weekly_increments(calls: DataFrame) -> DataFrame:
    """Return the weekly increments to each cohort's counts.

    Calls are pre-aggregated to one row per phone and week before the per-phone window is applied.
    """
    week = F.col("week_start")

    def first_week_where(condition: Column) -> Column:
        return F.min(F.when(condition, week)).over(Window.partitionBy("customer_phone"))

    week_start = F.date_sub("call_date", F.weekday("call_date")).alias("week_start")
    weekly_activity = calls.groupBy("customer_phone", week_start).agg(
        F.count("*").alias("calls"),
        F.bool_or(is_connected()).alias("reached"),
        F.bool_or(F.col("disposition_code") == "PTP").alias("promised"),
    )
    with_first_weeks = weekly_activity.select(
        week,
        "calls",
        first_week_where(F.lit(True)).alias("cohort_week"),
        first_week_where(F.col("reached")).alias("reached_in"),
        first_week_where(F.col("promised")).alias("promised_in"),
    )
    return with_first_weeks.groupBy("cohort_week", week).agg(
        F.count_if(week == F.col("cohort_week")).alias("customers"),
        F.sum("calls").alias("calls"),
        F.count_if(week == F.col("reached_in")).alias("reached"),
        F.count_if(week == F.col("promised_in")).alias("promised"),
    )
