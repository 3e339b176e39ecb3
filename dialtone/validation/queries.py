"""Data quality queries on the raw feed. Each takes a SparkSession and the dataset path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.lists import format_counts
from dialtone.schema import ALLOWED_VALUES, REQUIRED_FIELDS, TIME_FIELDS
from dialtone.sources.dataset import read_call_logs, read_calls, read_table, spread
from dialtone.validation import profile, rules, verdicts
from dialtone.validation.fields import json_type_of, with_call_fields


def _read_call_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    return with_call_fields(read_call_logs(spark, data_dir), fields)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each required field missing from a raw record."""
    violations = rules.explode_rule_violations(
        _read_call_fields(spark, data_dir, REQUIRED_FIELDS), rules.presence_rules()
    )
    return violations.select("seq", F.col("subject").alias("field"), "reason")


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retry flags and amounts with the wrong JSON type, which a typed read would hide."""
    parsed = _read_call_fields(spark, data_dir, ["amount_promised", "retry_flag"])
    actual_type = F.when(F.col("subject") == "retry_flag", json_type_of("retry_flag"))
    return rules.explode_rule_violations(parsed, rules.type_rules()).select(
        "seq",
        F.col("subject").alias("field"),
        actual_type.otherwise(json_type_of("amount_promised")).alias("json_type"),
        "reason",
    )


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outcomes, languages and disposition codes outside their allowed sets."""
    parsed = _read_call_fields(spark, data_dir, list(ALLOWED_VALUES))
    violations = rules.explode_rule_violations(parsed, rules.category_rules())
    return violations.select("seq", F.col("subject").alias("field"), "reason")


def check_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed start and end times, and calls that do not end after they start."""
    violations = rules.explode_rule_violations(
        _read_call_fields(spark, data_dir, TIME_FIELDS), rules.time_rules()
    )
    return violations.select("seq", F.col("subject").alias("rule"), "reason")


def flag_duplicate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected as duplicates, each with the accepted record it duplicates."""
    return verdicts.find_duplicate_records(read_call_logs(spark, data_dir))


def get_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass validation, with typed columns."""
    return verdicts.get_accepted_calls(read_call_logs(spark, data_dir))


def profile_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, distinct call IDs and duplicate rows before validation."""
    return profile.count_call_ids(_read_call_fields(spark, data_dir, ["call_id"]))


def approx_profile_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct call IDs per input file."""
    return profile.estimate_call_ids_per_file(
        _read_call_fields(spark, data_dir, ["call_id"])
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the raw feed, including when each first appeared."""
    return profile.profile_payload_keys(read_call_logs(spark, data_dir))
