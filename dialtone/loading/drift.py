"""Measure distribution drift between a batch and the stored calls, which row-level checks miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.operators.ranking import max_row_per_key
from dialtone.session import materialize_table

MONITORED_COLUMNS = (
    "agent_id",
    "call_outcome",
    "language",
    "disposition_code",
    "retry_flag",
    "call_hour",
    "duration_bucket",
    "is_amount_imputed",
)


def compute_value_drift(stored_calls: DataFrame, records: DataFrame) -> DataFrame:
    """Compute total variation distance from stored calls per ``load_date`` and monitored column.

    Also counts unseen values and reports the value whose proportion increased most. Proportions sum
    to 1 on both sides, so the distance is the sum of the positive shifts, and values absent from a
    batch need no rows. The result is empty if there are no stored calls to use as a baseline.
    """
    group_keys = ["load_date", "column_name"]
    stored_count = stored_calls.count()
    monitored = records.select("load_date", "call_id", "seq", *MONITORED_COLUMNS)
    latest = max_row_per_key(monitored, ["load_date", "call_id"], "seq")
    batch_counts = materialize_table(_value_counts(latest, "in_batch", "load_date"))
    batch_sizes = batch_counts.groupBy(*group_keys).agg(
        F.sum("in_batch").alias("batch_calls")
    )

    # Scale each shift by both totals to get an integer, so that comparisons are exact.
    stored_total = _to_decimal(F.lit(stored_count))
    batch_total = _to_decimal(F.col("batch_calls"))
    scaled_shift = (
        _to_decimal(F.col("in_batch")) * stored_total
        - _to_decimal(F.zeroifnull("in_store")) * batch_total
    )
    scale = (stored_total * batch_total).cast("double")
    top_increase = F.min(F.struct((-scaled_shift).alias("fall"), "value"))
    return (
        batch_counts.filter(F.lit(stored_count > 0))
        .join(_value_counts(stored_calls, "in_store"), ["column_name", "value"], "left")
        .join(batch_sizes, group_keys)
        .groupBy(*group_keys, "batch_calls")
        .agg(
            (F.sum(F.greatest(scaled_shift, F.lit(0))).cast("double") / scale).alias(
                "distance"
            ),
            F.count_if(F.col("in_store").isNull()).alias("new_values"),
            top_increase["value"].alias("top_value"),
            (F.max(scaled_shift).cast("double") / scale).alias("top_shift"),
        )
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18,0)")


def _value_counts(calls: DataFrame, count_alias: str, *keys: str) -> DataFrame:
    as_strings = calls.select(
        *keys, *[F.col(column).cast("string") for column in MONITORED_COLUMNS]
    )
    unpivoted = as_strings.unpivot(
        list(keys), list(MONITORED_COLUMNS), "column_name", "value"
    )
    return unpivoted.groupBy(*keys, "column_name", "value").agg(
        F.count("*").alias(count_alias)
    )
