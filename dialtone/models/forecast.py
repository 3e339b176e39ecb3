"""One-week call volume forecast by hour and language, for staffing.

The forecast is each language's weighted average volume for the weekday, extrapolated with the
weekly trend and allocated by its hourly profile. Dates with no calls are treated as outages or
holidays and do not lower the weekday average. The calls are scanned once; all later steps use
hourly counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.session import materialize

_DAYS_PER_WEEK = 7

# At this many calls, a weekday's hourly profile has the same weight as the whole-week prior.
_PROFILE_PRIOR_CALLS = 5000


def backtest_forecast(calls: DataFrame, weekly_decay: float = 0.8) -> DataFrame:
    """Forecast the latest seven days from earlier data and return forecast and actual counts.

    Each week of history is weighted ``weekly_decay`` times as much as the following week.
    """
    grain = ["call_date", "call_hour", "language"]
    hourly = materialize(calls.groupBy(*grain).agg(F.count("*").alias("actual_calls")))
    max_date = F.lit(hourly.agg(F.max("call_date")).first()[0]).cast("date")
    weeks_back = F.floor(F.datediff(max_date, "call_date") / _DAYS_PER_WEEK)
    history = hourly.withColumns(
        {
            "weekday": F.weekday("call_date"),
            "weeks_back": weeks_back,
            "weight": F.pow(weekly_decay, weeks_back),
        }
    ).filter(F.col("weeks_back") >= 1)

    forecast_grid = (
        hourly.select("language")
        .distinct()
        .withColumn(
            "call_date",
            F.explode(F.sequence(F.date_sub(max_date, _DAYS_PER_WEEK - 1), max_date)),
        )
        .withColumn("call_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("weekday", F.weekday("call_date"))
    )
    trend_adjusted = F.col("actual_calls") * F.exp(
        _weekly_growth(history) * F.col("weeks_back")
    )
    weighted_volume = history.groupBy("language", "weekday", "call_hour").agg(
        F.sum(F.col("weight") * trend_adjusted).alias("calls")
    )
    active_days = history.select("call_date", "weekday", "weight").distinct()
    return (
        forecast_grid.join(
            weighted_volume, ["language", "weekday", "call_hour"], "left"
        )
        .join(
            active_days.groupBy("weekday").agg(F.sum("weight").alias("days")),
            "weekday",
            "left",
        )
        .join(hourly, grain, "left")
        .fillna({"calls": 0, "actual_calls": 0})
        .select(*grain, "actual_calls", _allocate_to_hours().alias("forecast_calls"))
    )


def _weekly_growth(history: DataFrame) -> float:
    """Estimate the weekly slope of log volume, controlling for weekday."""
    daily = history.groupBy("weekday", "weeks_back").agg(
        F.log(F.sum("actual_calls")).alias("size")
    )
    per_weekday = daily.groupBy("weekday").agg(
        F.regr_sxy("size", "weeks_back").alias("together"),
        F.regr_sxx("size", "weeks_back").alias("spread"),
    )
    return (
        per_weekday.agg(-F.try_divide(F.sum("together"), F.sum("spread"))).first()[0]
        or 0.0
    )


def _allocate_to_hours() -> Column:
    def sum_calls_by(*keys: str) -> Column:
        return F.sum("calls").over(Window.partitionBy("language", *keys))

    prior_share = F.try_divide(sum_calls_by("call_hour"), sum_calls_by())
    smoothed_share = (F.col("calls") + _PROFILE_PRIOR_CALLS * prior_share) / (
        sum_calls_by("weekday") + _PROFILE_PRIOR_CALLS
    )
    return F.zeroifnull(F.try_divide(sum_calls_by("weekday"), "days") * smoothed_share)
