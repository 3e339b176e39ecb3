"""Data quality checks that measure the impact of cleaning assumptions and validate stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.cleaning.enrich import bucket_of, with_calendar, with_duration
from dialtone.cleaning.versions import get_latest_versions
from dialtone.functions.times import (
    minutes,
    utc_to_ist,
    whole_seconds,
    written_clock,
    written_offset,
)
from dialtone.schema import TIME_FIELDS

_DERIVED_COLUMNS = (
    "call_duration_seconds",
    "duration_bucket",
    "call_hour",
    "call_date",
    "is_weekend",
)


def find_utc_offset_errors(records: DataFrame) -> DataFrame:
    """Return calls whose timestamps have a non-zero UTC offset, which cleaning discards.

    Includes the stored and true start time and duration, and flags a wrong date or duration bucket.
    """
    latest_records = get_latest_versions(records.select("seq", "call_id", *TIME_FIELDS))
    start, end = (utc_to_ist(written_clock(F.col(field))) for field in TIME_FIELDS)
    start_offset, end_offset = (written_offset(F.col(field)) for field in TIME_FIELDS)
    true_start = start - start_offset
    true_duration = end - end_offset - true_start
    return latest_records.filter(
        (start_offset != minutes(0)) | (end_offset != minutes(0))
    ).select(
        "call_id",
        start.alias("stored_start"),
        true_start.alias("true_start"),
        whole_seconds(end - start).alias("stored_seconds"),
        whole_seconds(true_duration).alias("true_seconds"),
        (start.cast("date") != true_start.cast("date")).alias("wrong_date"),
        (bucket_of(end - start) != bucket_of(true_duration)).alias("wrong_bucket"),
    )


def run_quality_checks(calls: DataFrame) -> DataFrame:
    """Return the failure count and lowest failing call id for each check, in a single table scan.

    Derived columns are not validated on load, so errors in them would otherwise go undetected.
    """
    amount = F.col("amount_promised")
    duration = F.col("end_time") - F.col("start_time")
    checks: dict[str, Column] = {
        "does not end after its start": duration <= minutes(0),
        "lasts over a day": duration > minutes(24 * 60),
        "amount is null": amount.isNull(),
        "amount is negative": amount < 0,
        "imputed amount is not 0": F.col("is_amount_imputed") & (amount != 0),
        **{
            f"{name} disagrees with the times": ~F.col(name).eqNullSafe(
                F.col("stored")[name]
            )
            for name in _DERIVED_COLUMNS
        },
    }
    findings = [
        F.struct(
            F.lit(name).alias("finding"),
            F.count_if(is_violation).alias("calls"),
            F.min(F.when(is_violation, F.col("call_id"))).alias("first_call_id"),
        )
        for name, is_violation in checks.items()
    ]
    recomputed = with_calendar(
        with_duration(calls.withColumn("stored", F.struct(*_DERIVED_COLUMNS)))
    )
    return recomputed.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )
