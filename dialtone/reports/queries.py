"""Standard reports over a dataset's calls. Each takes a session and the dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from dialtone.reports import business
from dialtone.sources.dataset import read_calls
from dialtone.sources.warehouse import Warehouse

DAILY_OVERVIEW = """
    SELECT report_date,
           count_if(is_call) AS calls,
           count_if(NOT is_call) AS runs,
           sum(records_processed) AS records_processed,
           sum(rejected_count) AS rejected_count
    FROM (
        SELECT call_date AS report_date, true AS is_call,
               NULL AS records_processed, NULL AS rejected_count
        FROM calls
        UNION ALL
        SELECT CAST(run_timestamp AS DATE), false, records_processed, rejected_count
        FROM ingestion_log
    )
    GROUP BY report_date
"""


def connect_rate_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of connected calls per language."""
    return business.language_connect_rates(read_calls(spark, data_dir))


def callback_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the callback request rate per IST hour."""
    return business.hourly_callback_rates(read_calls(spark, data_dir))


def best_callback_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the highest callback rate."""
    return business.peak_callback_hour(read_calls(spark, data_dir))


def long_calls_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of long calls and their mean promised amount."""
    return business.long_call_figures(read_calls(spark, data_dir))


def top3_agents_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three agents by call volume."""
    return business.busiest_agents(read_calls(spark, data_dir))


def top3_agents_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by outcome for each of the top three agents."""
    return business.busiest_agent_outcomes(read_calls(spark, data_dir))


def top_agents_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all calls of the top three agents, for review."""
    return business.calls_of_busiest_agents(read_calls(spark, data_dir))


def call_volume_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per IST date."""
    return business.daily_volume(read_calls(spark, data_dir))


def sql_over_tables(
    spark: SparkSession, data_dir: str, query: str = DAILY_OVERVIEW
) -> DataFrame:
    """Run SQL against ``calls`` and ``ingestion_log``. Defaults to a daily overview of both."""
    return Warehouse(spark, data_dir).sql(query)
