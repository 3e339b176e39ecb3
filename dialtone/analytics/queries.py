"""Analytics queries on stored calls. Each takes a SparkSession and the dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from dialtone.analytics import agents, cohorts, customers, results, traffic
from dialtone.sources.dataset import read_calls


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by call volume, with outcome counts, talk time and non-imputed promises."""
    return agents.build_agent_scorecards(read_calls(spark, data_dir))


def daily_top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three agents by call volume for each date and language."""
    return agents.get_daily_top_agents(read_calls(spark, data_dir))


def agent_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's daily call time with overlaps merged, and overlapping call counts."""
    return agents.compute_busy_time(read_calls(spark, data_dir))


def review_sample_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five connected calls per agent and week for quality review."""
    return agents.sample_calls_for_review(read_calls(spark, data_dir))


def callback_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each callback request to the next call to that customer and compute the wait time."""
    return customers.match_callback_follow_ups(read_calls(spark, data_dir))


def connect_rate_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connect rate by number of attempts since the customer was last reached."""
    return customers.compute_attempt_connect_rates(read_calls(spark, data_dir))


def calls_after_dnc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls made to customers who had already been marked do-not-call."""
    return customers.find_calls_after_opt_out(read_calls(spark, data_dir))


def customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last outcome, last promise and failed attempts for dialling lists."""
    return customers.get_customer_status(read_calls(spark, data_dir))


def over_dialled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that exceed the limit of seven per customer in a rolling seven-day window."""
    return customers.find_calls_over_limit(read_calls(spark, data_dir))


def retry_flag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of each agent's retry flags against customer call histories."""
    return customers.count_retry_flag_errors(read_calls(spark, data_dir))


def collection_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many customers in each weekly cohort are reached and promise to pay over time."""
    return cohorts.build_weekly_cohorts(read_calls(spark, data_dir))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily volume per language, its 7-day average and week-on-week change."""
    return traffic.compute_volume_trend(read_calls(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent calls per hour, for capacity planning."""
    return traffic.compute_peak_concurrency(read_calls(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers dialled per language over the trailing 1, 7 and 28 days."""
    return traffic.estimate_customer_reach(read_calls(spark, data_dir))


def frequent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones with at least 0.2% of all calls, e.g. placeholders or over-dialled customers."""
    return traffic.find_heavily_dialled_phones(read_calls(spark, data_dir))


def call_rates_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connect, callback and long-call rates cubed by language, hour, weekend and retry."""
    return results.build_rates_cube(read_calls(spark, data_dir))


def outcome_disposition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate outcomes and disposition codes to expose inconsistent combinations."""
    return results.count_outcomes_by_disposition(read_calls(spark, data_dir))


def real_promise_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise promised amounts by language and duration, with and without imputed zeros."""
    return results.compute_promise_stats(read_calls(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 call duration per language and outcome."""
    return results.estimate_duration_quantiles(read_calls(spark, data_dir))
