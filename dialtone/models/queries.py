"""Model queries over a dataset's stored calls. Each takes a session and the dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from dialtone.models import (
    agent_effects,
    anomalies,
    forecast,
    predictions,
    promise_paths,
    segments,
)
from dialtone.session import scratch_folder
from dialtone.sources.dataset import read_calls


def connect_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the connect probability of each call in the latest two weeks from earlier calls."""
    model_path = scratch_folder(spark, "connect-model")
    return predictions.backtest_connect_model(read_calls(spark, data_dir), model_path)


def promise_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the promised amounts that cleaning imputed as 0, and backtest on known amounts."""
    model_path = scratch_folder(spark, "amount-model")
    return predictions.estimate_amounts(read_calls(spark, data_dir), model_path)


def best_time_to_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hour at which each customer's next call is most likely to connect."""
    return predictions.predict_best_hours(
        read_calls(spark, data_dir), scratch_folder(spark, "hour-model")
    )


def adjusted_agent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agent connect rates, adjusted for customer reachability."""
    return agent_effects.compute_adjusted_rates(read_calls(spark, data_dir))


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four segments by call outcome and duration."""
    return segments.cluster_agents(read_calls(spark, data_dir))


def promise_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each disposition eventually leads to a promise to pay."""
    return promise_paths.compute_promise_probabilities(read_calls(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual call counts by hour and language for the latest week."""
    return forecast.backtest_forecast(read_calls(spark, data_dir))


def unusual_agent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every agent-day against the agent's own history and peers, and flag anomalies."""
    return anomalies.score_agent_days(read_calls(spark, data_dir))
