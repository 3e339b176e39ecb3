"""Statistics on call outcomes, durations and promised amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.calls import (
    is_callback,
    is_connected,
    is_long,
    percent,
    rate_pct,
    reported_promise_amount,
)
from dialtone.functions.lists import join_matching_names
from dialtone.operators.ordered import ordered_groups, total
from dialtone.session import materialize

_CUBE_DIMENSIONS = ("language", "call_hour", "is_weekend", "retry_flag")

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def build_rates_cube(
    calls: DataFrame, dimensions: Sequence[str] = _CUBE_DIMENSIONS
) -> DataFrame:
    """Return connect, callback and long-call rates for every subset of the dimensions."""
    predicates = {
        "connect_rate_pct": is_connected(),
        "callback_rate_pct": is_callback(),
        "long_call_pct": is_long(),
    }
    # A cube replicates each input row per grouping set, so pre-aggregate to the finest grain.
    base_counts = calls.groupBy(*dimensions).agg(
        F.count("*").alias("calls"),
        *[F.count_if(predicate).alias(name) for name, predicate in predicates.items()],
    )
    cube = base_counts.cube(*dimensions).agg(
        join_matching_names({name: F.grouping(name) == 0 for name in dimensions}).alias(
            "grouped_by"
        ),
        F.sum("calls").alias("total_calls"),
        *[rate_pct(F.sum(name), F.sum("calls")).alias(name) for name in predicates],
    )
    return cube.select("grouped_by", *dimensions, "total_calls", *predicates)


def count_outcomes_by_disposition(calls: DataFrame) -> DataFrame:
    """Cross-tabulate outcomes and disposition codes, which validation does not cross-check."""
    pair_counts = calls.groupBy("call_outcome", "disposition_code").agg(
        F.count("*").alias("calls"),
        F.count(reported_promise_amount()).alias("with_amount"),
    )

    def pct_of_group(key: str):
        return percent("calls", F.sum("calls").over(Window.partitionBy(key)))

    return pair_counts.select(
        "call_outcome",
        "disposition_code",
        "calls",
        pct_of_group("call_outcome").alias("pct_of_outcome"),
        pct_of_group("disposition_code").alias("pct_of_disposition"),
        "with_amount",
    )


def compute_promise_stats(calls: DataFrame) -> DataFrame:
    """Summarise non-imputed promised amounts per language and duration bucket.

    ``avg_with_imputed`` includes the imputed zeros to show how much they lower the average.

    The median is exact. It is computed from per-amount counts by averaging the amounts with at most
    half of the promises on either side, which avoids collecting a group's values in one task.
    """
    group_keys = ["language", "duration_bucket"]
    amount_counts = materialize(
        calls.groupBy(*group_keys, reported_promise_amount().alias("amount")).agg(
            F.count("*").alias("calls"),
            F.count(reported_promise_amount()).alias("promises"),
            F.count("amount_promised").alias("stored_count"),
            F.sum("amount_promised").alias("stored_sum"),
        )
    )
    promises = F.col("promises")
    amount = F.col("amount")
    is_median = F.abs(F.col("below") - F.col("above")) <= promises
    promised_total = F.sum(amount * promises)
    return (
        ordered_groups(amount_counts, group_keys, ["amount"])
        .before(below=total(promises))
        .after(above=total(promises))
        .rows.groupBy(*group_keys)
        .agg(
            F.sum("calls").alias("calls"),
            F.sum(promises).alias("promises"),
            promised_total.alias("promised_total"),
            F.try_divide(promised_total, F.sum(promises)).alias("promised_avg"),
            F.avg(F.when(is_median, amount)).alias("promised_median"),
            F.try_divide(F.sum("stored_sum"), F.sum("stored_count")).alias(
                "avg_with_imputed"
            ),
        )
    )


def estimate_duration_quantiles(
    calls: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate call duration percentiles per language and outcome using mergeable sketches."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx(
        "call_duration_seconds", fractions, _QUANTILE_ACCURACY
    )
    return calls.groupBy("language", "call_outcome").agg(
        F.count("*").alias("calls"),
        *[quantiles[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)],
    )
