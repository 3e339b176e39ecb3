"""Profile the raw feed before any validation rules are applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.json_text import json_type, object_entries
from dialtone.functions.sketches import distinct_sketch
from dialtone.schema import CALL_FIELDS
from dialtone.validation.fields import with_call_fields


def count_call_ids(records: DataFrame) -> DataFrame:
    """Count rows, distinct ``call_id`` values and duplicates. All null IDs count as one value."""
    row_count = F.zeroifnull(F.sum("count"))
    distinct_count = F.count("*")
    return (
        records.groupBy("call_id")
        .count()
        .agg(
            row_count.alias("total_records"),
            distinct_count.alias("unique_call_ids"),
            (row_count - distinct_count).alias("duplicate_rows"),
        )
    )


def estimate_call_ids_per_file(records: DataFrame) -> DataFrame:
    """Estimate distinct call IDs and duplicate rows per file.

    A cheap check for duplicate spikes: only one small HLL sketch per file and task is shuffled.
    """
    estimate = F.least(F.hll_sketch_estimate(distinct_sketch("call_id")), F.count("*"))
    return (
        records.groupBy("input_file")
        .agg(F.count("*").alias("total_records"), estimate.alias("approx_call_ids"))
        .withColumn(
            "approx_duplicate_rows", F.col("total_records") - F.col("approx_call_ids")
        )
    )


def profile_payload_keys(raw: DataFrame) -> DataFrame:
    """Profile schema drift: counts and first/last seen times per top-level key and JSON type."""
    # Pre-aggregate per file to avoid the row expansion of a distinct count.
    per_file = (
        raw.select(
            "*", F.explode(object_entries(F.col("payload"))).alias("field", "value")
        )
        .groupBy("field", json_type(F.col("value")).alias("json_type"), "input_file")
        .agg(
            F.count("*").alias("records"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    is_known = F.col("field").isin(*CALL_FIELDS).alias("is_known")
    return per_file.groupBy("field", "json_type", is_known).agg(
        F.sum("records").alias("records"),
        F.count("*").alias("files"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def profile_record_shapes(records: DataFrame) -> DataFrame:
    """Return the call ID, key count, and amount and flag types per record of a JSON array file."""
    return with_call_fields(
        records, ["call_id", "amount_promised", "retry_flag"]
    ).select(
        "input_file",
        "position",
        "call_id",
        F.array_size(F.json_object_keys("payload")).alias("key_count"),
        F.col("amount_promised_type").alias("amount_type"),
        F.col("retry_flag_type").alias("retry_type"),
    )
