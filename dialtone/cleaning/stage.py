"""The cleaning stage and its run metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.cleaning.enrich import enrich
from dialtone.cleaning.versions import get_latest_versions
from dialtone.operators.columns import named
from dialtone.schema import CALL_COLUMNS, DURATION_BUCKETS, TIME_FIELDS


def clean_calls(records: DataFrame) -> DataFrame:
    """Deduplicate by call id and enrich. Return the calls table columns, then any extra columns."""
    extra_columns = [
        named(name) for name in records.columns if name not in ("seq", *CALL_COLUMNS)
    ]
    return enrich(get_latest_versions(records)).select(*CALL_COLUMNS, *extra_columns)


def cleaning_metrics() -> list[Column]:
    """Return clean call aggregates: ``records_out``, ``amounts_imputed`` and a count per bucket."""
    return [
        F.count("*").alias("records_out"),
        F.count_if("is_amount_imputed").alias("amounts_imputed"),
        *[
            F.count_if(F.col("duration_bucket") == name).alias(name)
            for name in DURATION_BUCKETS
        ],
    ]


def _compute_cleaning_metrics(records: DataFrame) -> DataFrame:
    """Compute cleaning metrics for valid records, shuffling only the required columns."""
    projected = records.select("seq", "call_id", *TIME_FIELDS, "amount_promised")
    return enrich(get_latest_versions(projected)).agg(*cleaning_metrics())


def summarise_cleaning(records: DataFrame) -> DataFrame:
    """Count input records, output records, removed duplicates and imputed amounts."""
    records_in = records.agg(F.count("*")).scalar()
    return _compute_cleaning_metrics(records).select(
        records_in.alias("records_in"),
        "records_out",
        (records_in - F.col("records_out")).alias("duplicates_removed"),
        "amounts_imputed",
    )


def count_buckets(records: DataFrame) -> DataFrame:
    """Count cleaned calls per duration bucket, shortest first, including empty buckets."""
    buckets = [
        F.struct(
            F.lit(name).alias("duration_bucket"),
            F.lit(position).alias("position"),
            F.col(name).alias("calls"),
        )
        for position, name in enumerate(DURATION_BUCKETS, start=1)
    ]
    return _compute_cleaning_metrics(records).select(F.inline(F.array(*buckets)))
