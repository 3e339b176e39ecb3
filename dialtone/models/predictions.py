"""Predictions of connect probability, best hour to call and promised amount."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.calls import (
    is_connected,
    is_promise_to_pay,
    reported_promise_amount,
)
from dialtone.models.effects import EffectsModel
from dialtone.models.holdout import in_latest_days
from dialtone.operators.ranking import max_row_per_key, invert_order

HOLDOUT_DAYS = 14

# Only features known before dialling, ordered from the coarsest factor to the most granular.
_CONNECT_FACTORS = (
    ("call_hour",),
    ("language", "retry_flag", "is_weekend"),
    ("agent_id",),
    ("customer_phone",),
)
_AMOUNT_FACTORS = (
    ("language", "duration_bucket"),
    ("customer_phone",),
    ("call_outcome", "retry_flag"),
)

# Cap log amounts so that exponentiating them cannot overflow a double.
_MAX_LOG_AMOUNT = 700.0

# Customer time-of-day effects are fitted per day part, since few customers have enough calls for
# hourly estimates.
DAYTIME_PARTS = (range(8, 12), range(12, 17), range(17, 21))
ALL_DAY_PARTS = (*DAYTIME_PARTS, range(21, 24), range(0, 8))


def _clamp(value: Column | str, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def train_connect_model(calls: DataFrame, model_path: str) -> None:
    """Train and save the connect probability model."""
    EffectsModel.fit(calls, is_connected(), _CONNECT_FACTORS, model_path)


def with_connect_probability(calls: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability`` that each call connects."""
    scored = EffectsModel.load(calls.sparkSession, model_path).predict(calls)
    return scored.withColumn("probability", _clamp("prediction", 0.0, 1.0)).drop(
        "prediction"
    )


def backtest_connect_model(calls: DataFrame, model_path: str) -> DataFrame:
    """Train on all but the latest two weeks, and return holdout predictions with actual outcomes."""
    is_holdout = in_latest_days(calls, HOLDOUT_DAYS)
    train_connect_model(calls.filter(~is_holdout), model_path)
    scored = with_connect_probability(calls.filter(is_holdout), model_path)
    return scored.select("call_id", is_connected().alias("connected"), "probability")


def estimate_amounts(calls: DataFrame, model_path: str) -> DataFrame:
    """Predict the promised amounts that cleaning imputed as 0 (role ``fill``), and the known
    amounts from the latest two weeks (role ``test``), which are held out of training.

    Amounts are modelled in log space: effects are multiplicative, and the estimate is a median
    that is robust to a few very large promises.
    """
    is_holdout = in_latest_days(calls, HOLDOUT_DAYS)
    is_known = reported_promise_amount() > 0
    log_amount = _clamp(F.log("amount_promised"), -_MAX_LOG_AMOUNT, _MAX_LOG_AMOUNT)
    EffectsModel.fit(
        calls.filter(is_known & ~is_holdout), log_amount, _AMOUNT_FACTORS, model_path
    )

    to_score = calls.filter(
        (is_known & is_holdout) | (is_promise_to_pay() & F.col("is_amount_imputed"))
    )
    estimate = F.exp(_clamp("prediction", -_MAX_LOG_AMOUNT, _MAX_LOG_AMOUNT))
    return (
        EffectsModel.load(calls.sparkSession, model_path)
        .predict(to_score)
        .select(
            "call_id",
            F.when(is_known, "test").otherwise("fill").alias("role"),
            reported_promise_amount().alias("actual_amount"),
            estimate.alias("predicted_amount"),
        )
    )


def predict_best_hours(
    calls: DataFrame,
    model_path: str,
    day_parts: Sequence[Sequence[int]] = ALL_DAY_PARTS,
) -> DataFrame:
    """Return the dialling hour with the highest connect probability for each customer.

    The probability is the hour's overall rate, adjusted by the customer and customer-by-day-part
    effects. ``is_personal`` flags customers whose best hour differs from the global best hour.
    Only hours within ``day_parts`` are recommended; pass ``DAYTIME_PARTS`` for 08:00 to 21:00.
    """
    hour_to_part = {
        hour: part for part, hours in enumerate(day_parts) for hour in hours
    }
    day_part = F.get(
        F.lit([hour_to_part.get(hour, -1) for hour in range(24)]), "call_hour"
    )
    calls = calls.withColumn("day_part", day_part)
    factors = [("call_hour",), ("customer_phone",), ("customer_phone", "day_part")]
    EffectsModel.fit(calls, is_connected(), factors, model_path)
    model = EffectsModel.load(calls.sparkSession, model_path)

    # Hours within a day part rank the same for every customer, so each part has one candidate.
    hour_effects = dict(model.effects_of("call_hour").filter(day_part >= 0).collect())
    observed_hours = [
        [hour for hour in hours if hour in hour_effects] for hours in day_parts
    ]
    candidate_hours = [
        max(hours, key=hour_effects.get) for hours in observed_hours if hours
    ]
    global_best_hour = max(
        candidate_hours, key=hour_effects.get, default=day_parts[0][0]
    )

    candidates = (
        calls.groupBy("customer_phone")
        .agg(
            F.count("*").alias("past_calls"),
            F.count_if(is_connected()).alias("past_connects"),
        )
        .withColumn(
            "call_hour", F.explode(F.lit(candidate_hours or [global_best_hour]))
        )
        .withColumn("day_part", day_part)
    )
    sort_key = F.struct("prediction", invert_order("call_hour"))
    return max_row_per_key(
        model.predict(candidates, identity=None), ["customer_phone"], sort_key
    ).select(
        "customer_phone",
        F.col("call_hour").alias("best_hour"),
        _clamp("prediction", 0.0, 1.0).alias("connect_probability"),
        (F.col("call_hour") != global_best_hour).alias("is_personal"),
        "past_calls",
        "past_connects",
    )
