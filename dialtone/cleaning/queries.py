"""Cleaning queries on validated records. Each takes a SparkSession and the dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from dialtone.cleaning import checks, stage, versions
from dialtone.sources.dataset import read_calls, read_valid_calls


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each call with its version count."""
    return versions.get_latest_versions(
        read_valid_calls(spark, data_dir), count_as="versions"
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that cleaning reads, keeps, removes and imputes."""
    return stage.summarise_cleaning(read_valid_calls(spark, data_dir))


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned calls per duration bucket: short, medium and long."""
    return stage.count_buckets(read_valid_calls(spark, data_dir))


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call ids whose duplicate records conflict, with the fields that differ."""
    return versions.find_conflicting_versions(read_valid_calls(spark, data_dir))


def same_call_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster calls that were resent under new ids, which deduplication by id misses."""
    return versions.cluster_resent_calls(read_valid_calls(spark, data_dir))


def offset_shifted_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that cleaning shifts by discarding their UTC offset, with corrected times."""
    return checks.find_utc_offset_errors(read_valid_calls(spark, data_dir))


def stored_call_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored calls with invalid timestamps or amounts, or inconsistent derived columns."""
    return checks.run_quality_checks(read_calls(spark, data_dir))
